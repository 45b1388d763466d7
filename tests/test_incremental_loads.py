"""Test that incremental loads do work proportional to the new data and match a full reload."""

import dataclasses
import math
import os
import random
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import get_all_jobs, load_sql_statements
from ledgerloom.ingest import listings
from ledgerloom.ingest.increments import Files, plan_next_increment
from ledgerloom.ingest.jobs import pool_listing_history
from ledgerloom.ingest.networks import store_by_network
from ledgerloom.onchain.flows import without_swaps
from ledgerloom.sources.schemas import CHAIN_SCHEMAS
from ledgerloom.sources.tables import (
    SchemaMismatchError,
    read_table,
    read_tables,
    get_table_paths,
)
from ledgerloom.storage.tables import TableStore, partition_by_hash
from ledgerloom.storage.versions import get_current_version_path, list_stale_versions
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    at,
    land,
    response,
    unreadable,
)

JOBS, SQL = get_all_jobs(), load_sql_statements()
SOURCE_TABLES = ["token_transfers", "dex_swaps"]


def list_parquet_files(*directories: object) -> list[Path]:
    return [
        file
        for directory in directories
        for file in Path(directory).rglob("*.parquet")
        if file.is_file()
    ]


def write_file_with_mtime(
    mtime: int, data_dir: Path, table_name: str, rows: object
) -> Path:
    """Add a Parquet file to a table, set its modification time and return its path."""
    existing_files = list_parquet_files(data_dir / f"{table_name}.parquet")
    land(data_dir, table_name, rows)
    (file,) = set(list_parquet_files(data_dir / f"{table_name}.parquet")).difference(
        existing_files
    )
    os.utime(file, (mtime, mtime))
    return file


class SwapLoadHarness:
    """Writes synthetic swap files and loads them into a store."""

    def __init__(self, spark, data_dir: Path):
        self.spark = spark
        self.folder = data_dir
        self.store = str(data_dir / "store")

    def land(self, mtime: int, num_rows: int) -> Path:
        return write_file_with_mtime(
            mtime,
            self.folder,
            "dex_swaps",
            [{"swap_id": f"{mtime}-{n}"} for n in range(num_rows)],
        )

    def load(self) -> list[int]:
        """Run a load, assert that the store matches the source, and return the row count of each increment."""
        store_by_network(self.spark, str(self.folder), self.store, ["dex_swaps"])
        assert_matches_sql(
            read_table(self.spark, self.store, "dex_swaps"),
            "FROM dex_swaps",
            self.folder,
        )
        increment_paths = get_table_paths(self.spark, self.store, "dex_swaps")
        return [
            sum(pq.read_metadata(file).num_rows for file in list_parquet_files(path))
            for path in increment_paths
        ]


@pytest.fixture
def feed(spark, tmp_path) -> SwapLoadHarness:
    harness = SwapLoadHarness(spark, tmp_path)
    harness.land(100, 20_000)
    assert harness.load() == [20_000]
    return harness


def test_loads_new_file_without_reading_existing_files(spark, feed):
    existing_files = list_parquet_files(feed.folder)
    feed.land(200, 3)
    with unreadable(existing_files):
        store_by_network(spark, str(feed.folder), feed.store, ["dex_swaps"])
    small_version_path = get_current_version_path(spark, feed.store)
    assert feed.load() == [20_000, 3]
    assert get_current_version_path(
        spark, feed.store
    ) == small_version_path and not list_stale_versions(spark, feed.store)

    feed.land(300, 4)
    assert feed.load() == [20_000, 7]
    assert list_stale_versions(spark, feed.store) == [small_version_path]


def test_detects_replaced_deleted_and_backdated_files(feed):
    new_file = feed.land(200, 3)
    assert feed.load() == [20_000, 3]
    pq.write_table(pq.read_table(new_file).slice(1), new_file)
    assert feed.load() == [20_000, 2]
    new_file.unlink()
    assert feed.load() == [20_000]
    feed.land(100, 1)
    assert feed.load() == [20_001]


def test_failed_load_is_atomic_and_corrupt_increment_is_rebuilt(spark, feed):
    with unreadable([feed.land(200, 3)]), pytest.raises(
        Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE"
    ):
        store_by_network(spark, str(feed.folder), feed.store, ["dex_swaps"])
    assert read_table(spark, feed.store, "dex_swaps").count() == 20_000
    assert feed.load() == [20_000, 3]
    list_parquet_files(get_current_version_path(spark, feed.store))[0].unlink()
    assert feed.load() == [20_000, 3]


def test_rejects_new_file_with_missing_column(feed):
    file = feed.land(200, 3)
    pq.write_table(pq.read_table(file).drop_columns("amount_in"), file)
    with pytest.raises(
        SchemaMismatchError, match="amount_in should be double but is missing"
    ):
        feed.load()


@pytest.mark.parametrize(
    "sizes",
    [[1] * 1000, range(1000, 0, -1), random.Random(1).choices([1, 5, 900], k=1000)],
)
def test_compaction_bounds_increment_count_and_write_amplification(sizes):
    increments, written_size, total_size = [], 0, 0
    for mtime, size in enumerate(sizes, start=1):
        plan = plan_next_increment(increments, [*increments, Files(size, mtime, mtime)])
        increments = [*increments[: plan.kept], plan.files]
        written_size = written_size + plan.files.size
        total_size = total_size + size
        assert reduce(Files.plus, increments).size == total_size
        assert len(increments) <= 1 + math.log2(total_size)
    assert written_size <= total_size * math.log(len(sizes), 1.5)
    assert plan_next_increment(increments, [*increments, Files()]) is None


@pytest.fixture(scope="module")
def grown(spark, own_catalog, awkward_dir, tmp_path_factory) -> tuple[str, str]:
    """Build an unbucketed and a bucketed store of the edge-case tables, each from one large and one small load."""
    data_dir = tmp_path_factory.mktemp("grown")
    unbucketed_dir = str(data_dir / "plain")
    bucketed_dir = str(data_dir / "bucketed")
    for mtime, row_slice in [(100, slice(15, None)), (200, slice(15))]:
        for name in CHAIN_SCHEMAS:
            write_file_with_mtime(
                mtime,
                data_dir,
                name,
                pq.read_table(f"{awkward_dir}/{name}.parquet")[row_slice],
            )
        store_by_network(spark, str(data_dir), unbucketed_dir)
        store_by_network(spark, str(data_dir), bucketed_dir, SOURCE_TABLES, buckets=3)
    assert {
        len(get_table_paths(spark, store_dir, name))
        for store_dir in (unbucketed_dir, bucketed_dir)
        for name in SOURCE_TABLES
    } == {2}
    land(
        Path(unbucketed_dir),
        "report_requests",
        pq.read_table(f"{awkward_dir}/report_requests.parquet"),
    )
    return unbucketed_dir, bucketed_dir


@pytest.mark.parametrize("name", ["token_dex_stats", "pool_tvl", "wallet_flows"])
def test_network_filter_prunes_partitions_in_every_increment(
    spark, awkward_dir, grown, name
):
    north_sql = (
        f"FROM ({SQL[name].strip().removesuffix(';')}\n) WHERE network = 'north'"
    )
    with unreadable(
        [
            file
            for file in list_parquet_files(grown[0])
            if "chain=north" not in file.parts
        ]
    ):
        assert_matches_sql(
            JOBS[name](spark, grown[0], network="north"), north_sql, awkward_dir
        )


def test_requests_prune_scan_of_every_increment(spark, awkward_dir, empty_dir, grown):
    job = JOBS["requested_dex_stats"]
    assert_matches_sql(job(spark, grown[0]), SQL["requested_dex_stats"], awkward_dir)
    with unreadable(list_parquet_files(grown[0])):
        assert_rows_approx_equal(job(spark, empty_dir, chain_dir=grown[0]), [])


def test_bucketed_increments_join_without_shuffle(
    spark, awkward_dir, grown, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for network in (None, "north"):
        non_swap_df = without_swaps(
            *read_tables(spark, grown[1], *SOURCE_TABLES, network=network)
        )
        assert_rows_approx_equal(
            non_swap_df,
            as_tuples(
                without_swaps(
                    *read_tables(spark, awkward_dir, *SOURCE_TABLES, network=network)
                )
            ),
        )
        # Each of the two transfer increments is joined with both swap increments, giving six bucketed scans.
        assert (
            "Exchange" not in plan_of(non_swap_df)
            and plan_of(non_swap_df).count("Bucketed: true") == 6
        )


@pytest.mark.parametrize(
    "name", ["wallet_flows", "swap_exclusion_audit", "transactions_over_time"]
)
def test_jobs_match_sql_on_bucketed_increments(spark, awkward_dir, grown, name):
    assert_matches_sql(JOBS[name](spark, grown[1]), SQL[name], awkward_dir)


def test_store_with_multiple_increments_is_valid_load_source(
    spark, awkward_dir, grown, tmp_path
):
    store_by_network(spark, grown[0], str(tmp_path), ["dex_swaps"])
    assert_matches_sql(
        read_table(spark, str(tmp_path), "dex_swaps"), "FROM dex_swaps", awkward_dir
    )


def load_pool_listings(spark, data_dir: Path, symbols_by_day: dict[int, str]) -> None:
    """Load one listing per day, using the ``n``-th character of that day's string as the symbol of pool ``n``."""
    pools_by_day = {
        day: [{"pool": str(n), "symbol": s} for n, s in enumerate(symbols)]
        for day, symbols in symbols_by_day.items()
    }
    rows = [
        response("pools", "all", {"data": pools}, fetched_at=at(day=day))
        for day, pools in pools_by_day.items()
    ]
    land(data_dir, "yield_responses", rows)
    pool_listing_history(spark, str(data_dir), str(data_dir / "store"))


def assert_history_matches_sql(spark, data_dir: Path) -> None:
    history_df = TableStore(spark, str(data_dir / "store")).read(listings.HISTORY)
    assert_matches_sql(history_df, SQL["pool_listing_history"], data_dir)


def test_listing_load_skips_versions_closed_earlier(spark, tmp_path):
    load_pool_listings(spark, tmp_path, {1: "aaa", 2: "baa", 4: "bba", 6: "bbc"})
    store = TableStore(spark, str(tmp_path / "store"))
    closed_version_files = list_parquet_files(
        *map(
            store.folder.path_of,
            store.partitions(listings.HISTORY)[str(at(day=2).date())],
        )
    )
    # A new day, a late-arriving day that splits a version, and a restated day that reopens a version closed on that day.
    for symbols_by_day in ({7: "bcc"}, {5: "xba"}, {4: "baa"}):
        with unreadable(closed_version_files):
            load_pool_listings(spark, tmp_path, symbols_by_day)
        assert_history_matches_sql(spark, tmp_path)


def test_listing_load_supports_existing_hash_partitioned_history(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            listings,
            "HISTORY",
            dataclasses.replace(
                listings.HISTORY, partitioner=partition_by_hash("pool")
            ),
        )
        load_pool_listings(spark, tmp_path, {1: "a" * 20, 2: "ab" * 10, 3: "b" * 20})
    load_pool_listings(spark, tmp_path, {5: "bc" * 10})
    assert_history_matches_sql(spark, tmp_path)
