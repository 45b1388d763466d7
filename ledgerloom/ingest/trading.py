"""Incremental daily trading statistics that handle late-arriving swaps without rescanning history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import utc_day
from ledgerloom.ingest.loads import load_date_filter
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.trading import (
    ORDER_STATISTICS,
    ORDER_SUMMARY_SCHEMA,
    ORDER_TOTALS,
    ORDER_TOTALS_SCHEMA,
    combine_summaries,
    orders,
    summarize_orders,
)
from ledgerloom.storage.tables import Table, TableStore

# ``shares`` holds each load's partial aggregates, so a reprocessed load replaces its previous contribution.
DAILY_STATS = Table(
    "daily_stats",
    f"""network string, token_address string, day date, {ORDER_SUMMARY_SCHEMA}, last_load date,
        shares array<struct<load date, {ORDER_TOTALS_SCHEMA}>>""",
    lambda: F.col("day"),
)

_TOKEN_DAY_KEY = (*TOKEN_KEY, "day")


def merge_swaps(store: TableStore, rows: DataFrame, days: Sequence[date]) -> None:
    """Merge a batch of swaps into the statistics, rewriting only the affected day partitions."""
    swaps = rows.withColumn("day", utc_day("block_timestamp"))
    partitions_by_load = dict(
        swaps.groupBy("load").agg(F.expr("collect_set(string(day))")).collect()
    )
    affected_partitions = set()
    for load_date in days:
        # Retract the load's contribution from every partition it wrote before, even if it has no rows there now.
        progress_key = f"days of {load_date}"
        load_partitions = sorted(partitions_by_load.get(load_date, []))
        affected_partitions.update(
            store.progress.get(progress_key, []), load_partitions
        )
        store.progress[progress_key] = load_partitions
    retained_totals = _explode_shares(
        store.read(DAILY_STATS, affected_partitions)
    ).filter(f"NOT {load_date_filter(days)}")
    new_totals = summarize_orders(orders(swaps), [*_TOKEN_DAY_KEY, "load"]).selectExpr(
        *retained_totals.columns
    )
    shares_sql = (
        f"sort_array(collect_list(struct(load, {', '.join(ORDER_TOTALS)}))) AS shares"
    )
    store.replace(
        DAILY_STATS,
        combine_summaries(
            retained_totals.union(new_totals),
            _TOKEN_DAY_KEY,
            "max(load) AS last_load",
            shares_sql,
        ),
        affected_partitions,
    )


def daily_stats(store: TableStore) -> DataFrame:
    """Read the stored statistics, including the latest load that contributed to each row."""
    return store.read(DAILY_STATS).selectExpr(
        *_TOKEN_DAY_KEY, *ORDER_STATISTICS, "last_load"
    )


def _explode_shares(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(*_TOKEN_DAY_KEY, "inline(shares)")
