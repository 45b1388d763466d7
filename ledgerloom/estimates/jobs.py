"""Jobs that compute approximate aggregations from a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.estimates import addresses, orders
from ledgerloom.ingest.loads import apply_loads, loads_from_landed_files
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.storage.tables import TableStore


def approx_active_addresses(
    spark: SparkSession,
    data_dir: str,
    frequencies: Iterable[str] = ("d", "w", "m"),
    store_dir: str | None = None,
) -> DataFrame:
    """Store a small sketch per token and day, and roll them up to estimate active addresses per period.

    Reruns with the same ``store_dir`` are incremental and read only transfers loaded since the previous run.
    """
    store = TableStore(spark, store_dir or new_scratch_path(spark, "address-sketches"))
    apply_loads(
        store,
        loads_from_landed_files(store, data_dir, "token_transfers"),
        addresses.merge_sketches,
    )
    return addresses.estimate_active_addresses(
        store.read(addresses.SKETCHES), frequencies
    )


def approx_shared_users(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Estimate how many users the two tokens of every traded pair have in common."""
    return addresses.estimate_shared_users(
        *read_tables(spark, data_dir, "dex_swaps", "token_transfers", network=network)
    )


def approx_busiest_addresses(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    network: str | None = None,
) -> DataFrame:
    """Find each network's heavy hitters, such as routers, exchanges and bots, without counting every address."""
    return addresses.find_frequent_addresses(
        read_table(spark, data_dir, "token_transfers", network), min_share
    )


def approx_order_size_quantiles(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Estimate the median and tail percentiles of buy and sell order sizes for each token."""
    return orders.order_size_quantiles(
        read_table(spark, data_dir, "dex_swaps", network)
    )
