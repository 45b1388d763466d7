"""Streaming jobs that consume files as they land in the source tables of a data directory.

Each job resumes from the checkpoint in ``store_dir``, processes all available files and returns the stored result.
If ``every`` is set to a trigger interval, such as ``"1 minute"``, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.trading import ORDER_STATISTICS
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.sources.tables import read_table_stream
from ledgerloom.storage.tables import TableStore
from ledgerloom.streaming import activity, flows, holders, prices, trading, yields
from ledgerloom.streaming.runner import BatchUpdateFn, start


def _run_stream(
    stream_df: DataFrame,
    update_fn: BatchUpdateFn,
    store_dir: str | None,
    trigger_interval: str | None,
    layout: int = 1,
) -> TableStore:
    """Run a stream and return its store. Bump the ``layout`` version on any backward-incompatible table change."""
    store = TableStore(
        stream_df.sparkSession,
        store_dir or new_scratch_path(stream_df.sparkSession, "stream"),
    )
    if not store.progress:
        with store.transaction():
            store.progress["layout"] = layout
    if store.progress.get("layout", 1) != layout:
        raise ValueError(
            f"{store_dir} has the tables of another release; replay the feeds into a new folder"
        )
    query = start(stream_df, update_fn, store, trigger_interval)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store


def stream_dex_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream hourly buy and sell statistics per token, deduplicating redelivered swaps."""
    store = _run_stream(
        read_table_stream(spark, data_dir, "dex_swaps"),
        trading.update_dex_stats,
        store_dir,
        every,
    )
    return store.read(trading.HOURLY_STATS).selectExpr(
        *TOKEN_KEY, "dt", *ORDER_STATISTICS
    )


def stream_active_addresses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream hourly active address counts per token, accepting rows up to one day late."""
    store = _run_stream(
        read_table_stream(spark, data_dir, "token_transfers"),
        activity.update_active_addresses,
        store_dir,
        every,
    )
    return store.read(activity.HOURLY_COUNTS)


def stream_wallet_flows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream hourly non-swap inflows and outflows per wallet. Transfers and swaps may arrive in any order."""
    stream_df = flows.build_flow_stream(
        read_table_stream(spark, data_dir, "token_transfers"),
        read_table_stream(spark, data_dir, "dex_swaps"),
    )
    return flows.hourly_flows(
        _run_stream(stream_df, flows.update_wallet_flows, store_dir, every, layout=2)
    )


def stream_holder_values(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the USD value held by each pool and tracked wallet."""
    stream_df = holders.build_holder_stream(
        read_table_stream(spark, data_dir, "balance_deltas"),
        read_table_stream(spark, data_dir, "prices_hourly"),
    )
    store = _run_stream(
        stream_df, holders.update_holder_values, store_dir, every, layout=2
    )
    return store.read(holders.HOLDER_VALUES).drop("revision")


def stream_token_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream daily mean and closing prices per token, applying price revisions."""
    store = _run_stream(
        read_table_stream(spark, data_dir, "prices_hourly"),
        prices.update_daily_prices,
        store_dir,
        every,
    )
    return store.read(prices.DAILY_PRICES).drop("in_force")


def stream_pool_yields(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream each pool's yield data points, upserted from overlapping history responses."""
    stream_df = yields.build_yield_point_stream(
        read_table_stream(spark, data_dir, "yield_responses")
    )
    return (
        _run_stream(stream_df, yields.update_points, store_dir, every)
        .read(yields.YIELD_POINTS)
        .drop("response_id", "position")
    )
