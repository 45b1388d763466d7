"""History of each yield pool's attributes, stored as a Type 2 slowly changing dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import FRAME_THROUGH_CURRENT_ROW, over_clause
from ledgerloom.offchain.yields import get_latest_listings
from ledgerloom.sources.responses import RECORD_ORDER
from ledgerloom.storage.merge import KeyedTable, upsert
from ledgerloom.storage.tables import Table, TableStore

_ATTRIBUTE_COLUMNS = ("project", "symbol", "stablecoin")
_ATTRIBUTE_SCHEMA = "project string, symbol string, stablecoin boolean"

DAILY_RECORDS = KeyedTable(
    "daily_records",
    f"pool string, day date, {_ATTRIBUTE_SCHEMA}, fetched_at timestamp, response_id bigint, position int",
    lambda: F.col("day"),
    key=("pool", "day"),
    precedence="fetched_at DESC, response_id DESC, position DESC",
)
# Partitioned by end date. Open versions use the maximum date, so their partition sorts last.
HISTORY = Table(
    "history",
    f"pool string, valid_from date, valid_to date, {_ATTRIBUTE_SCHEMA}, days_seen bigint",
    lambda: F.expr(f"coalesce(valid_to, DATE '{date.max}')"),
)


def merge_listings(
    store: TableStore, responses: DataFrame, days: Sequence[date]
) -> None:
    """Merge the listings for ``days`` into the history.

    A late-arriving listing can split a version, which can only be detected from the daily records. The history is
    therefore truncated at the earliest of ``days`` and rebuilt from the records since then. Earlier records, and
    versions that ended before that day, are neither read nor written.
    """
    first_day = str(min(days))

    def read_recent_records() -> DataFrame:
        return store.read(
            DAILY_RECORDS,
            [day for day in store.partitions(DAILY_RECORDS) if day >= first_day],
        )

    counted_days = (
        read_recent_records().groupBy("pool").agg(F.expr("collect_list(day) AS days"))
    )
    _, changed_partitions = upsert(
        store,
        DAILY_RECORDS,
        get_latest_listings(responses, ["day"], [*_ATTRIBUTE_COLUMNS, *RECORD_ORDER]),
    )
    if not changed_partitions:
        return
    retracted_days_sql = "coalesce(array_size(filter(days, day -> valid_to IS NULL OR day < valid_to)), 0)"
    # In a store partitioned by numbered hash buckets, any bucket can contain versions from any day.
    affected_partitions = [
        partition
        for partition in store.partitions(HISTORY)
        if partition >= first_day or partition.isdigit()
    ]
    truncated_versions = (
        store.read(HISTORY, affected_partitions)
        .filter(f"valid_from < DATE '{first_day}'")
        .join(counted_days, "pool", "left")
        .selectExpr(
            "pool",
            "valid_from",
            *_ATTRIBUTE_COLUMNS,
            f"days_seen - {retracted_days_sql} AS days_seen",
        )
    )
    intervals = truncated_versions.union(
        read_recent_records().selectExpr("pool", "day", *_ATTRIBUTE_COLUMNS, "1L")
    )
    store.replace(
        HISTORY,
        _merge_version_intervals(intervals),
        [*affected_partitions, str(date.max)],
    )


def _merge_version_intervals(intervals: DataFrame) -> DataFrame:
    """Merge consecutive intervals in which a pool's attributes are unchanged."""
    attributes_sql = f"struct({', '.join(_ATTRIBUTE_COLUMNS)})"
    pool_window = over_clause(["pool"], "valid_from")
    return (
        intervals.selectExpr(
            "*",
            f"{attributes_sql} IS DISTINCT FROM lag({attributes_sql}) {pool_window} AS changed",
        )
        .withColumn(
            "valid_from",
            F.expr(
                f"max(if(changed, valid_from, NULL)) {over_clause(['pool'], 'valid_from', FRAME_THROUGH_CURRENT_ROW)}"
            ),
        )
        .groupBy("pool", "valid_from", *_ATTRIBUTE_COLUMNS)
        .agg(F.expr("sum(days_seen) AS days_seen"))
        .selectExpr("*", f"lead(valid_from) {pool_window} AS valid_to")
    )
