"""Test that two-source streams are correct after every batch and that small batches read only their keys' buckets."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgerloom.functions.periods import Span
from ledgerloom.operators.signed_sums import aggregate_sum_parts, to_sum_parts
from ledgerloom.storage import tables
from ledgerloom.storage.tables import Table, TableStore, partition_by_lookup_key
from ledgerloom.streaming import flows, holders
from ledgerloom.streaming.runner import apply_batch_once
from tests.support import (
    as_tuples,
    assert_rows_approx_equal,
    at,
    make_df,
    land,
    count_scanned_rows,
    table,
    unreadable,
)


def apply_flow_batch(
    store: TableStore, transfers: list[dict] = (), swaps: list[dict] = ()
) -> None:
    batch_df = flows.build_flow_stream(
        table(store.spark, "token_transfers", transfers),
        table(store.spark, "dex_swaps", swaps),
    )
    apply_batch_once(
        store, flows.update_wallet_flows, batch_df, store.progress.get("batch", -1) + 1
    )


def apply_holder_batch(
    store: TableStore, balances: list[dict] = (), prices: list[dict] = ()
) -> None:
    source_dfs = table(store.spark, "balance_deltas", balances), table(
        store.spark, "prices_hourly", prices
    )
    apply_batch_once(
        store,
        holders.update_holder_values,
        holders.build_holder_stream(*source_dfs),
        store.progress.get("batch", -1) + 1,
    )


def list_unrelated_bucket_files(
    table_dir: Path, column: str, *values: str
) -> list[Path]:
    """Return the table's Parquet files from buckets that contain none of ``values`` in ``column``."""
    files = list(table_dir.glob("*/part=*/*.parquet"))
    matching_buckets = {
        file.parent.name
        for file in files
        if set(pq.ParquetFile(file).read()[column].to_pylist()) & set(values)
    }
    unrelated_files = [
        file for file in files if file.parent.name not in matching_buckets
    ]
    assert len(unrelated_files) > len(files) / 2
    return unrelated_files


def test_retractions_are_exact_at_any_magnitude(spark):
    rng = random.Random(1)
    edge_values = [
        0.0,
        5e-324,
        2.0**-10,
        2.0**30,
        math.nextafter(2.0**30, 0),
        1.7e308,
        -1.7e308,
    ]
    values = edge_values + [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-40, 80) for _ in range(100)
    ]
    retained_rows = [(key, value, 1) for key, value in enumerate(values)]
    offsetting_rows = [
        (key, value, sign)
        for key in range(-1, len(values))
        for value in values
        for sign in (1, -1)
    ]
    terms_df = make_df(
        spark,
        "key int, value double, direction int",
        rng.sample(
            retained_rows + offsetting_rows, len(retained_rows + offsetting_rows)
        ),
    )
    totals_df = aggregate_sum_parts(
        to_sum_parts(terms_df.repartition(5), ["key"], "value", "direction"),
        ["key"],
        "terms",
        "total",
    )
    assert sorted(as_tuples(totals_df.drop("parts"))) == [
        (key, 1, value) for key, value in enumerate(values)
    ]


def test_corrections_are_applied_once_per_transaction(spark, tmp_path):
    def make_outflow_row(tx_hash: str, amount_usd: float, day: int = 1) -> dict:
        return {
            "tx_hash": tx_hash,
            "from_address": "w",
            "amount_usd": amount_usd,
            "block_timestamp": at("00:30", day),
        }

    store = TableStore(spark, str(tmp_path))
    apply_flow_batch(
        store,
        [
            make_outflow_row("late", 5.0),
            make_outflow_row("plain", 0.1),
            make_outflow_row("free", 0.0, day=3),
        ],
        [{"tx_hash": "early"}],
    )
    # One transfer is added and one is retracted, so the hourly amount changes but the count does not.
    swaps = [{"tx_hash": "late", "block_timestamp": at(day=60)}] * 2 + [
        {"tx_hash": "plain", "network": "other"},
        {},
    ]
    apply_flow_batch(
        store,
        [
            make_outflow_row("early", 7.0),
            make_outflow_row("late", 9.0),
            make_outflow_row("plain", 0.1),
        ],
        swaps,
    )
    apply_flow_batch(store, swaps=swaps)
    first_day_row = ("net", "w", at(), "outflow", 2, -0.2)
    third_day_row = ("net", "w", at(day=3), "outflow", 1, 0.0)
    assert repr(sorted(as_tuples(flows.hourly_flows(store)))) == repr(
        [first_day_row, third_day_row]
    )
    with unreadable(
        file
        for file in tmp_path.rglob("*.parquet")
        if "part=2024-01-03" not in file.parts
    ):
        assert_rows_approx_equal(
            flows.hourly_flows(
                store, Span.between("2024-01-02 23:00", "2024-01-03 00:00")
            ),
            [third_day_row],
        )


def test_late_swap_reads_only_its_transaction_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    transfers = [
        {"tx_hash": f"t{i}", "to_address": "w", "amount_usd": 1.0} for i in range(100)
    ]
    apply_flow_batch(store, transfers, [{"tx_hash": f"t{i}"} for i in range(50)])
    unrelated_buckets = {
        file.parent.name
        for file in list_unrelated_bucket_files(tmp_path / "counted", "tx_hash", "t77")
    }
    with unreadable(
        file
        for file in tmp_path.rglob("*.parquet")
        if {*unrelated_buckets, "hourly_flows"} & set(file.parts)
    ):
        apply_flow_batch(store, swaps=[{"tx_hash": "t77"}])
    assert_rows_approx_equal(
        flows.hourly_flows(store), [("net", "w", at(), "inflow", 49, 49.0)]
    )


def test_batch_reads_stored_swaps_once_and_skips_lookup_of_its_own_swaps(
    spark, tmp_path, monkeypatch
):
    tables_read = []
    original_read = TableStore.read_unfolded
    monkeypatch.setattr(
        TableStore,
        "read_unfolded",
        lambda *args: tables_read.append(args[1].name) or original_read(*args),
    )
    store = TableStore(spark, str(tmp_path))
    transfers = [
        {"tx_hash": tx_hash, "to_address": "w", "amount_usd": 1.0}
        for tx_hash in ("early", "late", "plain")
    ]
    apply_flow_batch(store, transfers, [{"tx_hash": "early"}])
    assert not tables_read
    apply_flow_batch(store, transfers, [{"tx_hash": "late"}])
    assert sorted(tables_read) == ["counted", "swapped"]
    assert_rows_approx_equal(
        flows.hourly_flows(store), [("net", "w", at(), "inflow", 2, 2.0)]
    )


@pytest.mark.parametrize("pushed_keys", [2000, 0])
def test_handles_null_keys_duplicate_rows_and_empty_batches(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(tables, "MAX_PUSHED_KEYS", pushed_keys)
    store = TableStore(spark, str(tmp_path))
    keys = [
        {"network": network, "tx_hash": tx_hash}
        for network in ("net", None)
        for tx_hash in ("a", "b", None)
    ]
    transfers = [
        key | {"to_address": "w", "amount_usd": 2.0**i} for i, key in enumerate(keys)
    ]
    swaps = [{"network": None, "tx_hash": "a"}, {"tx_hash": None}] * 2
    apply_flow_batch(store, transfers * 2, swaps)
    apply_flow_batch(store)
    apply_flow_batch(store, transfers, [*swaps, {"tx_hash": "b"}, {"tx_hash": "b"}])
    assert_rows_approx_equal(
        flows.hourly_flows(store),
        [("net", "w", at(), "inflow", 3, 3.0), (None, "w", at(), "inflow", 3, 48.0)],
    )
    assert_rows_approx_equal(
        store.read(flows.SWAP_TRANSACTIONS), [(None, "a"), ("net", "b")]
    )


def test_price_update_reads_only_affected_token_and_holder_buckets(spark, tmp_path):
    def make_holding_row(
        holder: str, token: str, balance: float, block: int = 1
    ) -> dict:
        return {
            "user_address": holder,
            "contract_address": token,
            "current_bal": balance,
            "block_number": block,
        }

    store = TableStore(spark, str(tmp_path))
    balances = [
        *(make_holding_row(f"h{i}", f"t{i}", 2.0) for i in range(60)),
        make_holding_row("h7", "t8", 10.0),
    ]
    prices = [
        {"token_address": f"t{i}", "price_hour": at(), "price": 1.0} for i in range(60)
    ]
    apply_holder_batch(
        store, [*balances, make_holding_row("sold out", "t7", 4.0)], prices
    )
    apply_holder_batch(store, [make_holding_row("sold out", "t7", 0.0, block=2)])
    unrelated_files = [
        *list_unrelated_bucket_files(
            tmp_path / "balances_by_token", "contract_address", "t7"
        ),
        *list_unrelated_bucket_files(tmp_path / "balances", "user_address", "h7"),
        *list_unrelated_bucket_files(
            tmp_path / "prices", "contract_address", "t7", "t8", "t9"
        ),
        *tmp_path.glob("holder_values/*/*/*.parquet"),
    ]
    next_hour = {"price_hour": at("01:00")}
    with unreadable(unrelated_files):
        apply_holder_batch(
            store,
            prices=[prices[7] | next_hour | {"price": 3.0}, prices[9] | next_hour],
        )
    assert_rows_approx_equal(
        store.read(holders.HOLDER_VALUES).filter("revision = 3"),
        [("net", "h7", 2, 0, 16.0, 1, 3)],
    )


def test_search_skips_bucket_files_without_matching_keys(spark, tmp_path, configure):
    configure({tables.BUCKETS_SETTING: "1", "spark.sql.adaptive.enabled": "false"})
    hashes_table = Table("hashes", "tx_hash string", partition_by_lookup_key("tx_hash"))
    store = TableStore(spark, str(tmp_path))
    edge_case_keys_df = make_df(
        spark, "tx_hash string", [(None,), ("",), ("it's \\ É",)]
    )
    with store.transaction():
        store.append(hashes_table, edge_case_keys_df)
        for start in range(0, 20_000, 5000):
            store.append(
                hashes_table,
                spark.range(start, start + 5000, 1, 1).selectExpr(
                    "md5(string(id)) AS tx_hash"
                ),
            )
    lookup_keys_df = spark.range(5000, 5030).selectExpr("md5(string(id)) AS tx_hash")
    assert (
        count_scanned_rows(store.search(hashes_table, lookup_keys_df), "hashes") == 5000
    )
    assert_rows_approx_equal(
        store.search(hashes_table, lookup_keys_df.union(edge_case_keys_df)),
        as_tuples(lookup_keys_df.union(edge_case_keys_df)),
    )
