"""Daily activity report per network, computed from the stored chain tables and exported as CSV."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.functions.periods import Instant, TimeRange, to_utc, utc_day
from ledgerloom.onchain.keys import TRANSACTION_KEY
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.csv_files import export_rows
from ledgerloom.storage.folders import PARTITION_VALUE_SQL, decode_partition_value
from ledgerloom.storage.versions import WRITE_OPTIONS, get_current_version_path

SOURCE_TABLES = ("token_transfers", "dex_swaps")
REPORT_SCHEMA = """network string, day date, transactions bigint, active_addresses bigint, swap_orders bigint,
    swap_usd double, flow_usd double"""


def _inclusive_time_range(start: Instant | None, end: Instant | None) -> TimeRange:
    """Build a time range that includes both bounds. ``end`` defaults to now."""
    end_utc = datetime.now(timezone.utc) if end is None else to_utc(end)
    start_sql = None if start is None else f"TIMESTAMP '{to_utc(start).isoformat()}'"
    return TimeRange(
        start_sql,
        f"timestamp_micros(unix_micros(TIMESTAMP '{end_utc.isoformat()}') + 1)",
    )


def _transaction_totals(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Aggregate by network and day. A swap with a null ``day`` is not counted, but still flags its transaction."""
    events = transfers.select(*TRANSACTION_KEY, "day", "amount_usd").unionByName(
        swaps.selectExpr(*TRANSACTION_KEY, "day", "swap_id", "true AS is_swap"),
        allowMissingColumns=True,
    )
    return (
        events.groupBy(*TRANSACTION_KEY, "day")
        .agg(
            *exprs(
                "sum(amount_usd) AS usd",
                "count(swap_id) AS orders",
                "count(is_swap) AS swaps",
            )
        )
        .selectExpr("*", f"sum(swaps) {over_clause(TRANSACTION_KEY)} > 0 AS swapped")
        .filter("day IS NOT NULL")
        .groupBy("network", "day")
        .agg(
            *exprs(
                "count(tx_hash) AS transactions",
                "sum(orders) AS swap_orders",
                "coalesce(sum(usd) FILTER (WHERE tx_hash IS NOT NULL AND swapped), 0) AS swap_usd",
                "coalesce(sum(usd) FILTER (WHERE tx_hash IS NOT NULL AND NOT swapped), 0) AS flow_usd",
            )
        )
    )


def daily_activity(
    spark: SparkSession,
    store_dir: str,
    network: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Return one row per network and UTC day with a transfer or swap from ``start`` through ``end`` (default: now).

    A transfer's value counts as ``swap_usd`` if its transaction has a swap on any day, even outside the range, and as
    ``flow_usd`` otherwise. Transfers without a transaction hash are excluded from both. Rows are not deduplicated.
    """
    time_range = _inclusive_time_range(start, end)
    day = utc_day("block_timestamp")
    transfers = read_table(
        spark, store_dir, "token_transfers", network, time_range
    ).withColumn("day", day)
    swaps = read_table(spark, store_dir, "dex_swaps", network)
    swaps = swaps.withColumn("day", F.when(time_range.covers("block_timestamp"), day))
    address_counts = (
        transfers.selectExpr(
            "network",
            "day",
            "explode(array(origin_from_address, origin_to_address)) AS address",
        )
        .groupBy("network", "day")
        .agg(F.expr("count(DISTINCT address) AS addresses"))
    )
    return (
        _transaction_totals(transfers, swaps)
        .join(address_counts, ["network", "day"], "left")
        .selectExpr("*", "coalesce(addresses, 0) AS active_addresses")
        .select(
            "network",
            "day",
            "transactions",
            "active_addresses",
            "swap_orders",
            "swap_usd",
            "flow_usd",
        )
    )


def export_report(report: DataFrame, export_dir: str) -> str:
    """Publish ``report`` as the current version of ``export_dir``, one CSV file per network, and return its path."""
    return export_rows(
        report.withColumn("chain", F.col("network")), "chain", ["day"], export_dir
    )


def read_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export, adding each row's ``csv_file`` path relative to ``export_dir``."""
    reader = spark.read.schema(REPORT_SCHEMA).options(
        **WRITE_OPTIONS["csv"], multiLine=True, recursiveFileLookup=True
    )
    # Take the network from the partition path, because the CSV reader would turn an empty name into null.
    path_columns = {
        "network": decode_partition_value(PARTITION_VALUE_SQL),
        "csv_file": F.substring_index("_metadata.file_path", "/", -3),
    }
    return reader.csv(get_current_version_path(spark, export_dir)).withColumns(
        path_columns
    )
