"""Key columns of the on-chain tables. Addresses and hashes are unique only within a network."""

TRANSACTION_KEY = ("network", "tx_hash")
# Tokens are keyed by token_address in swaps and prices, and by contract_address in transfers and balances.
TOKEN_KEY = ("network", "token_address")
CONTRACT_KEY = ("network", "contract_address")
PAIR_KEY = ("network", "token_a", "token_b")
HOLDER_KEY = ("network", "user_address")
HOLDING_KEY = (*HOLDER_KEY, "contract_address")

# The sender of minted tokens and the receiver of burned ones.
ZERO_ADDRESS = "0x" + "0" * 40
