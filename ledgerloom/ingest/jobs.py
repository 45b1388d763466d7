"""Ingestion jobs. Pass a job the same ``store_dir`` on every run; without one it creates a new store in scratch."""

from collections.abc import Iterable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import Instant
from ledgerloom.ingest import (
    adhoc,
    balances,
    listings,
    network_report,
    networks,
    prices,
    trading,
    transfers,
)
from ledgerloom.ingest.loads import (
    LOADS_PER_COMMIT,
    apply_loads,
    loads_from_json,
    loads_from_landed_files,
)
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.sources.schemas import CHAIN_SCHEMAS
from ledgerloom.sources.tables import read_tables, read_with_partition_columns
from ledgerloom.storage.network_store import NetworkStore
from ledgerloom.storage.parquet import ROW_GROUP_BYTES
from ledgerloom.storage.tables import TableStore


def network_tables_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int = 0,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Store the chain tables partitioned by network and day, and audit the stored row counts.

    Batch jobs over the chain tables accept ``store_dir`` as their data directory, and read only the networks, days
    and addresses they need. With ``buckets``, transfers and swaps are bucketed by transaction into that many files per
    day, so excluding swaps needs no shuffle and runs as one task per bucket. Subsequent runs incrementally add newly
    landed files.
    """
    store_dir = store_dir or new_scratch_path(spark, "networks")
    networks.store_by_network(
        spark, data_dir, store_dir, buckets=buckets, row_group_bytes=row_group_bytes
    )
    return networks.audit_row_counts(networks.read_network_tables(spark, store_dir))


def network_report_export(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    store_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Store transfers and swaps by network and day, export each network's daily activity as CSV, and read it back.

    ``end`` defaults to now, and the report supersedes the previous one in ``export_dir``. The store holds only these
    two tables, so it must not share a directory with ``network_tables_load``. Unchanged inputs are not rewritten. If
    ``store_dir`` is omitted and ``data_dir`` is already a store, it is read directly.
    """
    export_dir = export_dir or new_scratch_path(spark, "network-report")
    if store_dir is None and all(
        NetworkStore.holding(spark, data_dir, name)
        for name in network_report.SOURCE_TABLES
    ):
        store_dir = data_dir
    else:
        store_dir = store_dir or new_scratch_path(spark, "feeds")
        networks.store_by_network(
            spark, data_dir, store_dir, network_report.SOURCE_TABLES
        )
    network_report.export_report(
        network_report.daily_activity(spark, store_dir, network, start, end), export_dir
    )
    return network_report.read_report(spark, export_dir)


def adhoc_sql_run(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    named_networks: Iterable[str] = (),
    runs_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run an ad hoc query over the chain tables and persist its full result under a run ID.

    The query can reference the five tables by name, and ``<network>_<table>`` for each of ``named_networks``.
    ``sql`` defaults to a daily overview of every network.
    """
    if sql is None:
        sql = (
            resources.files(__package__)
            .joinpath("sql/network_overview.sql")
            .read_text(encoding="utf-8")
        )
    runs_dir = runs_dir or new_scratch_path(spark, "sql-runs")
    tables = adhoc.with_network_aliases(
        {
            name: read_with_partition_columns(spark, data_dir, name)
            for name in CHAIN_SCHEMAS
        },
        named_networks,
    )
    return adhoc.read_run(
        spark, runs_dir, adhoc.run_sql(spark, sql, tables, runs_dir, run_id)
    )


def transfers_merge(
    spark: SparkSession,
    loads_dir: str,
    store_dir: str | None = None,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> DataFrame:
    """Merge daily JSON Lines loads from ``load=YYYY-MM-DD`` directories into a deduplicated transfers table."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "transfers"))
    loads = loads_from_json(spark, loads_dir, CHAIN_SCHEMAS["token_transfers"])
    apply_loads(store, loads, transfers.merge_transfers, loads_per_commit)
    return store.read(transfers.TRANSFER_VALUES)


def prices_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> DataFrame:
    """Upsert late-arriving and revised prices, keeping the latest price per token and hour."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "prices"))
    apply_loads(
        store,
        loads_from_landed_files(store, data_dir, "prices_hourly"),
        prices.merge_prices,
        loads_per_commit,
    )
    return store.read(prices.PRICES)


def current_balances_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> DataFrame:
    """Apply balance changes to the holdings snapshot and revalue it at the latest prices."""
    snapshot, hourly_prices = read_tables(
        spark, data_dir, "current_balances", "prices_hourly"
    )
    store = TableStore(spark, store_dir or new_scratch_path(spark, "holdings"))
    balances.merge_snapshot(store, snapshot)
    apply_loads(
        store,
        loads_from_landed_files(store, data_dir, "balance_deltas"),
        balances.merge_changes,
        loads_per_commit,
    )
    return balances.revalue_holdings(store, hourly_prices)


def dex_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> DataFrame:
    """Incrementally refresh daily trading statistics, correcting earlier days for late-arriving swaps."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "dex-stats"))
    apply_loads(
        store,
        loads_from_landed_files(store, data_dir, "dex_swaps"),
        trading.merge_swaps,
        loads_per_commit,
    )
    return trading.daily_stats(store)


def pool_listing_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> DataFrame:
    """Merge daily listings into an SCD Type 2 history of each pool's project, symbol and stablecoin flag."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "pool-listings"))
    loads = loads_from_landed_files(store, data_dir, "yield_responses", "fetched_at")
    apply_loads(store, loads, listings.merge_listings, loads_per_commit)
    return store.read(listings.HISTORY)
