"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ledgerloom.sources.tables import read_table_stream
from ledgerloom.storage import tables
from ledgerloom.storage.tables import TableStore
from ledgerloom.streaming import activity, jobs, prices, runner, trading
from tests.support import assert_rows_approx_equal, at, land, table, unreadable

SOURCE_TABLES_BY_JOB = {
    "stream_dex_stats": ["dex_swaps"],
    "stream_active_addresses": ["token_transfers"],
    "stream_wallet_flows": ["token_transfers", "dex_swaps"],
    "stream_holder_values": ["prices_hourly", "balance_deltas"],
    "stream_token_prices": ["prices_hourly"],
    "stream_pool_yields": ["yield_responses"],
}
BASE_SWAP = {"swap_id": "s", "token_out": "a", "amount_out": 2.0}


def test_compaction_preserves_price_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    store = TableStore(spark, str(tmp_path))
    for batch_id, (time_of_day, price, inserted_day) in enumerate(
        [("00:00", 9.0, 2), ("00:00", 1.0, 3), ("01:00", 3.0, 1), ("00:00", 7.0, 1)]
    ):
        price_row = {
            "token_address": "a",
            "price_hour": at(time_of_day),
            "price": price,
            "inserted_at": at(day=inserted_day),
        }
        runner.apply_batch_once(
            store,
            prices.update_daily_prices,
            table(spark, "prices_hourly", [price_row]),
            batch_id,
        )
    assert_rows_approx_equal(
        store.read(prices.DAILY_PRICES).select("hours", "mean_price", "close_price"),
        [(2, 2.0, 3.0)],
    )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    land(tmp_path, "dex_swaps", [BASE_SWAP])
    jobs.stream_dex_stats(spark, str(tmp_path), store_dir)
    land(tmp_path, "dex_swaps", [BASE_SWAP | {"swap_id": "restored from a backup"}])
    os.utime(max(tmp_path.glob("dex_swaps.parquet/*")), (1e9, 1e9))
    assert_rows_approx_equal(
        jobs.stream_dex_stats(spark, str(tmp_path), store_dir).select("buy_orders"),
        [(2,)],
    )


def test_batch_that_fails_before_commit_is_applied_on_restart(spark, tmp_path):
    def update_then_fail(store, swaps_df):
        trading.update_dex_stats(store, swaps_df)
        raise OSError("lost the cluster")

    land(tmp_path, "dex_swaps", [BASE_SWAP])
    store_dir = str(tmp_path / "store")
    query = runner.start(
        read_table_stream(spark, str(tmp_path), "dex_swaps"),
        update_then_fail,
        TableStore(spark, store_dir),
    )
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        query.awaitTermination()
    assert TableStore(spark, store_dir).read(trading.HOURLY_STATS).isEmpty()
    assert_rows_approx_equal(
        jobs.stream_dex_stats(spark, str(tmp_path), store_dir),
        [("net", "a", at(), 2.0, 0.0, 1, 0, 2.0, 0.0)],
    )


def test_replaying_committed_batch_is_idempotent(spark, tmp_path):
    late_df = table(
        spark, "token_transfers", [{"contract_address": "a", "inserted_at": at(day=9)}]
    )
    for _ in range(2):
        runner.apply_batch_once(
            TableStore(spark, str(tmp_path)),
            activity.update_active_addresses,
            late_df,
            batch_id=0,
        )
    assert TableStore(spark, str(tmp_path)).read(activity.LATE_TRANSFERS).count() == 1


def test_rows_over_one_day_late_are_quarantined(spark, tmp_path):
    inserted_at = {"in time": at(day=2), "too late": at("00:00:00.000001", day=2)}
    land(
        tmp_path,
        "token_transfers",
        [
            {
                "contract_address": "a",
                "origin_to_address": key,
                "inserted_at": inserted_at[key],
            }
            for key in inserted_at
        ],
    )
    store_dir = str(tmp_path / "store")
    assert_rows_approx_equal(
        jobs.stream_active_addresses(spark, str(tmp_path), store_dir),
        [("net", "a", at(), 1)],
    )
    assert_rows_approx_equal(
        TableStore(spark, store_dir)
        .read(activity.LATE_TRANSFERS)
        .select("origin_to_address"),
        [("too late",)],
    )


def test_late_swap_retracts_its_transfers_without_rounding_error(spark, tmp_path):
    transfers = [
        {"tx_hash": "swap", "to_address": "w", "amount_usd": 1e30},
        {
            "tx_hash": "swap",
            "to_address": "only-swapped",
            "amount_usd": 5.0,
            "block_timestamp": at(day=3),
        },
        {"tx_hash": "gift", "to_address": "w", "amount_usd": 0.1},
    ]
    land(tmp_path, "token_transfers", transfers)
    land(tmp_path, "dex_swaps", [])
    store_dir = str(tmp_path / "store")
    assert jobs.stream_wallet_flows(spark, str(tmp_path), store_dir).count() == 2
    land(tmp_path, "dex_swaps", [{"tx_hash": "swap", "block_timestamp": at(day=400)}])
    hourly_flow_files = list(tmp_path.glob("store/hourly_flows/*/*/*.parquet"))
    assert len(hourly_flow_files) == 2
    with unreadable(hourly_flow_files):
        flows_df = jobs.stream_wallet_flows(spark, str(tmp_path), store_dir)
    assert_rows_approx_equal(flows_df, [("net", "w", at(), "inflow", 1, 0.1)])


def test_stale_price_writes_nothing_and_new_price_revalues_only_affected_holders(
    spark, tmp_path
):
    def ingest_price(time_of_day: str, price: float) -> set[Path]:
        existing_files = set(tmp_path.glob("store/*/*/*/*.parquet"))
        land(
            tmp_path,
            "prices_hourly",
            [{"token_address": "a", "price_hour": at(time_of_day), "price": price}],
        )
        jobs.stream_holder_values(spark, str(tmp_path), str(tmp_path / "store"))
        return set(tmp_path.glob("store/*/*/*/*.parquet")) - existing_files

    balances = [
        {
            "user_address": f"holds {token}",
            "contract_address": token,
            "current_bal": 2.0,
        }
        for token in "ab"
    ]
    land(tmp_path, "balance_deltas", balances)
    ingest_price("05:00", 1.0)
    assert not ingest_price("04:00", 9.0)
    (holder_values_file,) = [
        file for file in ingest_price("06:00", 3.0) if "prices" not in file.parts
    ]
    assert_rows_approx_equal(
        spark.read.parquet(str(holder_values_file)).select("user_address", "value_usd"),
        [("holds a", 6.0)],
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    land(tmp_path, "dex_swaps", [BASE_SWAP])
    store = TableStore(spark, str(tmp_path / "store"))
    query = runner.start(
        read_table_stream(spark, str(tmp_path), "dex_swaps"),
        trading.update_dex_stats,
        store,
        "200 milliseconds",
    )
    try:
        query.processAllAvailable()
        land(
            tmp_path,
            "dex_swaps",
            [
                BASE_SWAP | {"inserted_at": at(day=50)},
                BASE_SWAP | {"swap_id": "t", "amount_out": 4.0},
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_approx_equal(
        store.read(trading.HOURLY_STATS).select("buy_orders", "average_buy"), [(2, 3.0)]
    )


def test_rejects_store_from_incompatible_release(spark, empty_dir, tmp_path):
    legacy_store = TableStore(spark, str(tmp_path))
    with legacy_store.transaction():
        legacy_store.progress["batch"] = 0
    with pytest.raises(ValueError, match="another release"):
        jobs.stream_wallet_flows(spark, empty_dir, str(tmp_path))
