"""Runtime scan pruning based on the contents of another table.

The bounds are scalar subqueries. Spark evaluates them just before starting the scan, then uses their values to prune
partitions and row groups as it would with literals. Nothing is written or collected to plan the query, and unlike
join-based dynamic partition pruning, this does not require the other table to be small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.storage.folders import encode_partition_value
from ledgerloom.storage.network_store import (
    DAY_PARTITION_COLUMN,
    NETWORK_PARTITION_COLUMN,
)

# In epoch seconds, long after the year 9999.
FAR_FUTURE_SECONDS = 10**12
# Networks are hashed into this many slots, which caps the subquery result size however many networks are requested.
_NUM_HASH_SLOTS = 4096
_SECONDS_PER_DAY = 86_400


def prune_by_network(facts_df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Prune the partitions of a store table to the ``network`` values in ``filter_df``. Extra rows may remain."""
    if NETWORK_PARTITION_COLUMN not in facts_df.columns:
        return facts_df
    return facts_df.filter(_aggregate_per_network(filter_df, "count(*)") > 0)


def prune_by_time_range(
    facts_df: DataFrame, timestamp_col: str, ranges_df: DataFrame
) -> DataFrame:
    """Prune ``facts_df`` to the ``[since, until)`` ranges of each ``network`` in ``ranges_df``. Extra rows may remain.

    The bounds are epoch seconds. Any Parquet table skips the row groups outside the global bounds, and a store table
    also skips the day partitions outside each network's own bounds.
    """
    since = _global_time_bound(ranges_df, "since", ascending=True)
    until = _global_time_bound(ranges_df, "until", ascending=False)
    facts_df = facts_df.filter(
        (F.col(timestamp_col) >= since) & (F.col(timestamp_col) < until)
    )
    if DAY_PARTITION_COLUMN not in facts_df.columns:
        return facts_df
    network_bounds = _aggregate_per_network(
        ranges_df, "struct(min(since) AS since, max(until) AS until)"
    )
    day_start = F.unix_date(DAY_PARTITION_COLUMN).cast("bigint") * _SECONDS_PER_DAY
    return facts_df.filter(
        (day_start + _SECONDS_PER_DAY > network_bounds["since"])
        & (day_start < network_bounds["until"])
    )


def _global_time_bound(ranges_df: DataFrame, bound_col: str, ascending: bool) -> Column:
    """Return the minimum (if ``ascending``) or maximum of ``bound_col`` as a timestamp scalar subquery.

    Empty input yields a sentinel that matches no rows, because Parquet cannot filter on a null bound.
    """
    sentinel_df = ranges_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{FAR_FUTURE_SECONDS if ascending else -FAR_FUTURE_SECONDS}L"
    )
    bounds_df = (
        ranges_df.select(bound_col)
        .union(sentinel_df)
        .select(F.timestamp_seconds(bound_col).alias(bound_col))
    )
    return bounds_df.orderBy(bound_col, ascending=ascending).limit(1).scalar()


def _aggregate_per_network(filter_df: DataFrame, agg_expr: str) -> Column:
    """Aggregate ``filter_df`` by network hash slot and look up the value for each fact's partition (null if absent)."""
    slots_df = (
        filter_df.groupBy(_hash_slot(encode_partition_value(F.col("network"))))
        .agg(F.expr(agg_expr))
        .toDF("slot", "value")
    )
    value_by_slot = slots_df.selectExpr(
        "map_from_entries(collect_list(struct(slot, value)))"
    ).scalar()
    return F.try_element_at(value_by_slot, _hash_slot(F.col(NETWORK_PARTITION_COLUMN)))


def _hash_slot(partition_value: Column) -> Column:
    return F.pmod(F.xxhash64(partition_value), _NUM_HASH_SLOTS)
