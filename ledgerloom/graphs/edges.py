"""Edge definitions for the address graph."""

from pyspark.sql import DataFrame

from ledgerloom.onchain.flows import without_swaps
from ledgerloom.onchain.keys import ZERO_ADDRESS

NODE_KEY = ("address", "network")
IS_HOLDER_TRANSFER = (
    f"from_address != to_address AND '{ZERO_ADDRESS}' NOT IN (from_address, to_address)"
)


def value_flows(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return the non-swap transfers with a positive USD value between two different addresses.

    Mints and burns are excluded, since the zero address would connect otherwise unrelated addresses.
    """
    return without_swaps(
        transfers.filter(f"amount_usd > 0 AND {IS_HOLDER_TRANSFER}"), swaps
    )
