"""Streaming hourly order statistics per token, with redelivered swaps deduplicated."""

from pyspark.sql import DataFrame

from ledgerloom.functions.periods import Frequency
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.trading import (
    ORDER_SUMMARY_SCHEMA,
    combine_summaries,
    orders,
    summarize_orders,
)
from ledgerloom.storage.merge import insert_if_absent
from ledgerloom.storage.tables import SummaryTable, Table, TableStore, partition_by_day

SEEN_SWAPS = Table(
    "seen_swaps",
    """tx_hash string, swap_id string, network string, event_index int, block_number bigint, block_timestamp timestamp,
        pool_address string, origin_from_address string, token_in string, token_out string, amount_in double,
        amount_out double""",
    partition_by_day("block_timestamp"),
)
HOURLY_STATS = SummaryTable(
    "hourly_stats",
    f"network string, token_address string, dt timestamp, {ORDER_SUMMARY_SCHEMA}",
    partition_by_day("dt"),
    combine=lambda stats: combine_summaries(stats, [*TOKEN_KEY, "dt"]),
)


def update_dex_stats(store: TableStore, swaps: DataFrame) -> None:
    """Add unseen swaps to the hourly stats. Duplicates share a timestamp, so only that day's partition is checked."""
    new_swaps, _ = insert_if_absent(store, SEEN_SWAPS, swaps)
    hourly_orders = orders(new_swaps).withColumn(
        "dt", Frequency.HOUR.truncate("block_timestamp")
    )
    store.append(HOURLY_STATS, summarize_orders(hourly_orders, [*TOKEN_KEY, "dt"]))
