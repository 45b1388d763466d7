"""Wallet inflows and outflows.

A swap exchanges one holding for another and is neither a deposit nor a withdrawal. All transfers in a
transaction that contains a swap are therefore excluded, regardless of which address made the swap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import Frequency, utc_day
from ledgerloom.onchain.keys import TRANSACTION_KEY
from ledgerloom.operators.filters import (
    Addresses,
    normalize_addresses,
    filter_by_network,
    filter_by_address,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import in_order
from ledgerloom.storage.network_store import BUCKET_KEY, is_bucketed


def swap_transactions(swaps: DataFrame) -> DataFrame:
    """Return the distinct keys of transactions that contain a swap."""
    return swaps.filter("tx_hash IS NOT NULL").selectExpr(*TRANSACTION_KEY).distinct()


def filter_priced_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers that have a USD amount and a transaction hash, which is needed to match them to swaps."""
    return transfers.filter("amount_usd IS NOT NULL AND tx_hash IS NOT NULL")


def _join_on_transaction(
    rows: DataFrame, transactions: DataFrame, how: str
) -> DataFrame:
    """Join ``rows`` to distinct ``transactions``, using a shuffle-free bucketed join when both sides are bucketed."""
    if not (is_bucketed(rows) and is_bucketed(transactions)):
        return lookup(rows, transactions, TRANSACTION_KEY, how)
    joined = rows.join(transactions, list(BUCKET_KEY), how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def exclude_swap_transfers(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Keep transfers with a non-null hash whose transaction contains no swap. Swaps with a null hash are ignored."""
    return _join_on_transaction(
        transfers.filter("tx_hash IS NOT NULL"), swap_transactions(swaps), "left_anti"
    )


def without_swaps(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Apply ``exclude_swap_transfers`` to the transfers that have a USD amount."""
    return exclude_swap_transfers(filter_priced_transfers(transfers), swaps)


def _get_swap_networks(swaps: DataFrame) -> DataFrame:
    return swaps.groupBy("network").agg(
        F.expr("bool_or(tx_hash IS NULL) AS lacks_a_hash")
    )


def strictly_without_swaps(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Keep transfers with a USD amount that satisfy SQL's ``tx_hash NOT IN (the network's swap hashes)``.

    SQL null semantics apply: one swap with a null hash excludes its whole network, and a transfer with a null hash
    is kept only if its network has no swaps. Spark's native ``NOT IN`` is avoided because it would broadcast all swaps.
    """
    return (
        lookup(
            transfers.filter("amount_usd IS NOT NULL"),
            _get_swap_networks(swaps),
            ["network"],
            "left",
        )
        .filter("lacks_a_hash IS NULL OR NOT lacks_a_hash AND tx_hash IS NOT NULL")
        .drop("lacks_a_hash")
        .transform(_join_on_transaction, swap_transactions(swaps), "left_anti")
    )


def explode_signed_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into an ``inflow`` for the receiving ``wallet`` and a negative ``outflow`` for the sender."""
    legs_expr = """stack(2, 'inflow', to_address, amount_usd, 'outflow', from_address, 0 - amount_usd)
        AS (transaction_type, wallet, signed_usd)"""
    return transfers.selectExpr("*", legs_expr).filter("wallet IS NOT NULL")


def wallet_flows(
    transfers: DataFrame,
    swaps: DataFrame,
    freq: str = "h",
    network: str | None = None,
    wallet: Addresses | None = None,
    tokens: Addresses | None = None,
    strict_nulls: bool = False,
) -> DataFrame:
    """Return signed USD inflows and outflows, oldest first, with timestamps truncated to the start of the period."""
    frequency = Frequency.parse(freq)
    wallets = normalize_addresses(wallet)
    filtered_transfers = filter_by_address(
        filter_by_network(transfers, network), tokens, "contract_address"
    )
    filtered_transfers = filter_by_address(
        filtered_transfers, wallets, "from_address", "to_address"
    )
    exclude_swaps = strictly_without_swaps if strict_nulls else without_swaps
    non_swap_transfers = in_order(
        exclude_swaps(filtered_transfers, filter_by_network(swaps, network)),
        F.asc("block_timestamp"),
    )
    return (
        filter_by_address(explode_signed_legs(non_swap_transfers), wallets, "wallet")
        .withColumn("dt", frequency.truncate("block_timestamp"))
        .selectExpr(
            "network",
            "wallet",
            "dt",
            "contract_address",
            "symbol",
            "signed_usd AS amount_usd",
            "transaction_type",
        )
    )


def daily_flows(
    transfers: DataFrame, swaps: DataFrame, amount_expr: str = "amount_usd"
) -> DataFrame:
    """Sum ``amount_expr`` into unsigned inflow and outflow totals per wallet and day."""
    return (
        explode_signed_legs(
            without_swaps(transfers, swaps).selectExpr("*", f"{amount_expr} AS counted")
        )
        .withColumn("day", utc_day("block_timestamp"))
        .groupBy("network", "wallet", "day")
        .agg(
            *exprs(
                "sum(if(transaction_type = 'inflow', counted, 0)) AS inflow_usd",
                "sum(if(transaction_type = 'outflow', counted, 0)) AS outflow_usd",
            )
        )
    )


def wallet_net_flows(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compute daily deposits, withdrawals and cumulative net flow per wallet, in exact cents."""
    return (
        daily_flows(transfers, swaps, "cast(amount_usd AS decimal(38, 2))")
        .selectExpr("*", "cast(inflow_usd - outflow_usd AS decimal(38, 2)) AS net_usd")
        .selectExpr(
            "*",
            f"sum(net_usd) {over_clause(['wallet', 'network'], 'day', FRAME_THROUGH_CURRENT_ROW)} AS cumulative_net_usd",
        )
    )


def swap_exclusion_audit(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Count the transfers excluded from wallet flows per network and day, broken down by reason.

    ``kept_strict`` counts the transfers that ``strictly_without_swaps`` would keep.
    """
    swap_flags = swap_transactions(swaps).selectExpr("*", "true AS swapped")
    transactions = (
        transfers.withColumn("day", utc_day("block_timestamp"))
        .groupBy(*TRANSACTION_KEY, "day")
        .agg(*exprs("count(*) AS transfers", "count(amount_usd) AS with_value"))
    )
    is_non_swap = "tx_hash IS NOT NULL AND swapped IS NULL"
    daily_counts = (
        _join_on_transaction(transactions, swap_flags, "left")
        .groupBy("network", "day")
        .agg(
            *exprs(
                "sum(transfers) AS transfers",
                "sum(if(tx_hash IS NULL, transfers, 0)) AS no_hash",
                "sum(if(swapped, transfers, 0)) AS in_swap",
                f"sum(if({is_non_swap}, transfers - with_value, 0)) AS no_value",
                f"sum(if({is_non_swap}, with_value, 0)) AS kept",
                "sum(with_value) AS with_value",
            )
        )
    )
    return (
        daily_counts.join(_get_swap_networks(swaps), "network", "left")
        .selectExpr(
            "*",
            "CASE WHEN lacks_a_hash THEN 0 WHEN NOT lacks_a_hash THEN kept ELSE with_value END AS kept_strict",
        )
        .drop("with_value", "lacks_a_hash")
    )
