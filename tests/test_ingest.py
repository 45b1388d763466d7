"""Tests for out-of-order, repeated and interrupted loads, and for ad hoc SQL over the stored tables."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from ledgerloom.catalog import load_sql_statements
from ledgerloom.ingest import (
    adhoc,
    balances,
    jobs,
    networks,
    prices,
    trading,
    transfers,
)
from ledgerloom.ingest.loads import apply_loads, loads_from_dataframe
from ledgerloom.sources.tables import (
    SchemaMismatchError,
    read_validated_table,
    read_table,
)
from ledgerloom.storage.tables import TableStore
from tests.support import (
    make_arrow_table,
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    at,
    land,
    table,
    unreadable,
)

INGEST_SOURCES = {
    "prices_upsert": ("prices_hourly", "inserted_at"),
    "current_balances_upsert": ("balance_deltas", "inserted_at"),
    "dex_stats_refresh": ("dex_swaps", "inserted_at"),
    "pool_listing_history": ("yield_responses", "fetched_at"),
}


def make_buy(day: int, load_day: int, amount: float = 1.0) -> dict:
    return {
        "swap_id": "s",
        "token_out": "a",
        "amount_out": amount,
        "block_timestamp": at(day=day),
        "inserted_at": at(day=load_day),
    }


@pytest.mark.parametrize("name", INGEST_SOURCES)
def test_loads_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path, name):
    source_table, ingest_time_col = INGEST_SOURCES[name]
    for table_dir in Path(awkward_dir).iterdir():
        rows = pq.read_table(table_dir)
        if table_dir.stem == source_table:
            rows = rows.filter(
                pc.is_in(pc.day(rows[ingest_time_col]), pa.array(range(0, 32, 2)))
            )
        land(tmp_path / "even-days", table_dir.stem, rows)

    job = getattr(jobs, name)
    store_dir = str(tmp_path / "store")
    for data_dir in (str(tmp_path / "even-days"), awkward_dir, awkward_dir):
        result_df = job(spark, data_dir, store_dir)
    assert_matches_sql(result_df, load_sql_statements()[name], awkward_dir)


def test_failure_between_write_and_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    def merge_then_fail(store, df, load_dates):
        trading.merge_swaps(store, df, load_dates)
        if load_dates == [date(2024, 1, 2)]:
            raise OSError("lost the cluster")

    loads = loads_from_dataframe(
        table(spark, "dex_swaps", [make_buy(1, 1), make_buy(1, 2), make_buy(1, 3)])
    )
    with pytest.raises(OSError):
        apply_loads(
            TableStore(spark, str(tmp_path)), loads, merge_then_fail, loads_per_commit=1
        )
    store = TableStore(spark, str(tmp_path))
    assert_rows_approx_equal(trading.daily_stats(store).select("buy_orders"), [(1,)])
    assert apply_loads(store, loads, trading.merge_swaps) == [
        date(2024, 1, 2),
        date(2024, 1, 3),
    ]
    assert_rows_approx_equal(
        trading.daily_stats(store).select("buy_orders", "last_load"),
        [(3, date(2024, 1, 3))],
    )


def test_late_arriving_swap_rewrites_only_its_day_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    apply_loads(
        store,
        loads_from_dataframe(
            table(spark, "dex_swaps", [make_buy(1, 1), make_buy(2, 2), make_buy(3, 3)])
        ),
        trading.merge_swaps,
    )
    files_before = set(store.read(trading.DAILY_STATS).inputFiles())
    apply_loads(
        store,
        loads_from_dataframe(table(spark, "dex_swaps", [make_buy(2, 4, 3.0)])),
        trading.merge_swaps,
    )
    (rewritten_file,) = files_before - set(store.read(trading.DAILY_STATS).inputFiles())
    assert "2024-01-02" in rewritten_file
    assert_rows_approx_equal(
        trading.daily_stats(store).selectExpr("day(day)", "average_buy"),
        [(1, 1.0), (2, 2.0), (3, 1.0)],
    )


def test_changed_load_replaces_its_previous_aggregates(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for swaps in (
        [make_buy(1, 5), make_buy(2, 5), make_buy(2, 6)],
        [make_buy(2, 5), make_buy(2, 5), make_buy(3, 5)],
    ):
        apply_loads(
            store,
            loads_from_dataframe(table(spark, "dex_swaps", swaps)),
            trading.merge_swaps,
        )
    assert_rows_approx_equal(
        trading.daily_stats(store).selectExpr("day(day)", "buy_orders"),
        [(2, 3), (3, 1)],
    )


def test_reprocesses_modified_file_and_skips_unchanged_file(spark, tmp_path):
    def refresh_volumes() -> list[tuple]:
        return sorted(
            as_tuples(
                jobs.dex_stats_refresh(
                    spark, str(tmp_path), str(tmp_path / "store")
                ).select("buying_volume")
            )
        )

    land(tmp_path, "dex_swaps", [make_buy(1, 1, 10.0)])
    assert refresh_volumes() == [(10.0,)]
    (file,) = tmp_path.glob("dex_swaps.parquet/*")
    pq.write_table(make_arrow_table("dex_swaps", [make_buy(1, 1, 99.0)]), file)
    os.utime(file, (2e9, 2e9))
    assert refresh_volumes() == [(99.0,)]
    with unreadable([file]):
        assert refresh_volumes() == [(99.0,)]
        land(tmp_path, "dex_swaps", [make_buy(2, 2, 5.0)])
        assert refresh_volumes() == [(5.0,), (99.0,)]


def test_small_load_does_not_read_or_rewrite_existing_holdings(spark, tmp_path):
    def load_balances(day: int, num_holders: int) -> None:
        change = {
            "current_bal": float(day),
            "block_number": day,
            "inserted_at": at(day=day),
        }
        deltas_df = table(
            spark,
            "balance_deltas",
            [change | {"user_address": f"w{i}"} for i in range(num_holders)],
        )
        apply_loads(store, loads_from_dataframe(deltas_df), balances.merge_changes)

    store = TableStore(spark, str(tmp_path))
    load_balances(1, 2000)
    files_before = set(store.read(balances.HOLDINGS).inputFiles())
    with unreadable(tmp_path.glob("holdings/*/*/*.parquet")):
        load_balances(2, 100)
    assert files_before < set(store.read(balances.HOLDINGS).inputFiles())
    assert_rows_approx_equal(
        store.read(balances.HOLDINGS).groupBy("current_bal").count(),
        [(1.0, 1900), (2.0, 100)],
    )


def test_invalid_prices_are_quarantined_once_and_not_upserted(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    for day, price in [(1, 2.0), (2, 0.0), (2, None)]:
        land(
            tmp_path,
            "prices_hourly",
            [
                {
                    "token_address": "a",
                    "price_hour": at(),
                    "price": price,
                    "inserted_at": at(day=day),
                }
            ],
        )
        stored_df = jobs.prices_upsert(spark, str(tmp_path), store_dir)
    assert_rows_approx_equal(stored_df.select("price"), [(2.0,)])
    assert_rows_approx_equal(
        TableStore(spark, store_dir).read(prices.QUARANTINE).select("reason"),
        [("no_price",), ("not_positive",)],
    )


def write_load(loads_dir: Path, day: int, *rows: dict | str) -> None:
    defaults = {
        "network": "net",
        "event_index": 0,
        "contract_address": "a",
        "block_timestamp": "2024-01-01T00:00:00Z",
    }
    defaults["inserted_at"] = f"2024-01-{day:02d}T00:00:00Z"
    partition_dir = loads_dir / f"load=2024-01-{day:02d}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "rows.json").write_text(
        "\n".join(
            row if isinstance(row, str) else json.dumps(defaults | row) for row in rows
        )
    )


@pytest.mark.parametrize("order", [(1, 5), (5, 1)])
def test_correction_replaces_transfer_even_when_its_day_changes(spark, tmp_path, order):
    # The truncated JSON line is synthetic test data.
    loads = {
        1: [
            {"tx_hash": "moved", "amount_usd": 9.0},
            {"tx_hash": "kept", "symbol": "A"},
            {"amount_usd": 1.0},
            '{"tx_hash": "cu',
        ],
        5: [
            {"tx_hash": "moved", "block_timestamp": "2024-01-03T00:00:00Z"},
            {"tx_hash": "nowhere", "network": None},
        ],
    }
    store_dir = str(tmp_path / "store")
    for day in order:
        write_load(tmp_path / "loads", day, *loads[day])
        with unreadable(tmp_path.glob("store/transfers/*/*/*.parquet")):
            jobs.transfers_merge(spark, str(tmp_path / "loads"), store_dir)
    store = TableStore(spark, store_dir)
    assert_rows_approx_equal(
        store.read(transfers.TRANSFERS).select(
            "tx_hash", "block_timestamp", "amount_usd", "symbol"
        ),
        [("moved", at(day=3), None, None), ("kept", at(), None, "A")],
    )
    assert_rows_approx_equal(
        store.read(transfers.QUARANTINE).select("reason"),
        [("no_hash",), ("malformed",), ("incomplete",)],
    )


def test_transfer_merge_shuffles_payload_once(spark, tmp_path, shuffled_bytes):
    symbol = "A" * 10_000
    tx_hashes = [f"t{i}" for i in range(50)]
    for day in (1, 2):
        write_load(
            tmp_path / "loads",
            day,
            *(
                {"tx_hash": tx_hash, "symbol": symbol, "amount_usd": day}
                for tx_hash in tx_hashes
            ),
        )
    result_df = jobs.transfers_merge(
        spark, str(tmp_path / "loads"), str(tmp_path / "store"), loads_per_commit=1
    )
    assert 1 < shuffled_bytes(result_df) / (2 * len(tx_hashes) * len(symbol)) < 1.2
    assert_rows_approx_equal(
        result_df.select("tx_hash", "amount_usd"),
        [(tx_hash, 2.0) for tx_hash in tx_hashes],
    )
    stored_df = TableStore(spark, str(tmp_path / "store")).read(transfers.TRANSFERS)
    assert_rows_approx_equal(
        stored_df.select("tx_hash", "symbol"),
        [(tx_hash, symbol) for tx_hash in tx_hashes],
    )


def test_reads_only_requested_network_partition_after_repeated_load(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        jobs.network_tables_load(spark, awkward_dir, str(tmp_path))
    for file in tmp_path.glob("*/dex_swaps/chain=north/day=*/*.parquet"):
        file.write_text("made up for the test: unreadable")
    for network in ("süd/2", ""):
        expected = [
            row
            for row in as_tuples(read_table(spark, awkward_dir, "dex_swaps"))
            if row[1] == network
        ]
        assert_rows_approx_equal(
            networks.read_network_tables(spark, str(tmp_path), network)["dex_swaps"],
            expected,
        )


def test_network_store_can_be_used_as_data_dir(spark, awkward_dir, tmp_path):
    jobs.network_tables_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        jobs.adhoc_sql_run(spark, str(tmp_path)),
        load_sql_statements()["network_overview"],
        awkward_dir,
    )


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    rows = make_arrow_table("prices_hourly", [{"token_address": "a"}]).drop_columns(
        ["symbol", "price"]
    )
    land(tmp_path, "prices_hourly", rows.append_column("price", pa.array(["1.5"])))
    with pytest.raises(
        SchemaMismatchError,
        match="symbol should be string but is missing; price should be double but is string",
    ):
        read_validated_table(spark, str(tmp_path), "prices_hourly")


def test_default_query_matches_duckdb(spark, data_dir):
    assert_matches_sql(
        jobs.adhoc_sql_run(spark, data_dir),
        load_sql_statements()["network_overview"],
        data_dir,
    )


def test_query_resolves_network_aliases_and_persists_result(spark, tmp_path):
    swaps_df = table(
        spark,
        "dex_swaps",
        [{"network": "north"}, {"network": "north"}, {"network": "south"}],
    )
    tables = adhoc.with_network_aliases({"dex_swaps": swaps_df}, ["north"])
    runs_dir = str(tmp_path)
    sql = """WITH counted AS (SELECT count(*) AS n FROM north_dex_swaps)
        SELECT n, '{braces}' AS n, (SELECT count(*) FROM dex_swaps) FROM counted ORDER BY 1 -- comment
        ;"""
    run_id = adhoc.run_sql(spark, sql, tables, runs_dir)
    assert adhoc.run_sql(spark, sql, {}, runs_dir, run_id) == run_id
    stored_df = adhoc.read_run(spark, runs_dir, run_id)
    assert stored_df.columns[:2] == ["n", "n"] and tuple(stored_df.first()) == (
        2,
        "{braces}",
        3,
    )
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="another query"):
        adhoc.run_sql(spark, "SELECT 1", tables, runs_dir, run_id)


def test_stored_result_preserves_sort_order(spark, awkward_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = jobs.adhoc_sql_run(
        spark, awkward_dir, "SELECT block_number FROM dex_swaps ORDER BY 1 DESC"
    ).collect()
    assert rows == sorted(rows, reverse=True)


@pytest.mark.parametrize(
    "sql", ["DROP TABLE dex_swaps", "INSERT INTO dex_swaps SELECT * FROM dex_swaps"]
)
def test_rejects_ddl_and_dml_statements(spark, empty_dir, tmp_path, sql):
    with pytest.raises(ParseException):
        jobs.adhoc_sql_run(
            spark, empty_dir, sql, runs_dir=str(tmp_path), run_id="failed"
        )
    with pytest.raises(KeyError):
        adhoc.read_run(spark, str(tmp_path), "failed")


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        adhoc.read_run(spark, str(tmp_path), "../elsewhere")
