"""Tests for on-chain analyses and their arguments, using hand-computed cases."""

from decimal import Decimal

import pytest

from ledgerloom.catalog import load_sql_statements
from ledgerloom.functions.periods import Span
from ledgerloom.onchain import (
    activity,
    flows,
    holdings,
    jobs,
    overviews,
    pools,
    prices,
    trading,
)
from ledgerloom.onchain.reconciliation import balance_reconciliation
from ledgerloom.sources.tables import read_tables
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    at,
    table,
)

THREE_HOUR_SPAN = Span.between("2024-01-01 00:00:00", "2024-01-01 02:30:00")


def make_row_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_dex_stats_for_single_token(spark):
    swaps = make_row_dicts(
        "swap_id block_timestamp token_in token_out amount_in amount_out",
        ("s1", at("00:10"), "a2", "a1", 20.0, 10.0),
        ("s2", at("00:50"), "a2", "a1", 60.0, 30.0),
        ("s3", at("02:05"), "a1", "a2", 5.0, 10.0),
        ("s4", at("02:20"), "a1", "a2", None, 4.0),
    )
    stats = trading.token_dex_stats(
        table(spark, "dex_swaps", swaps), THREE_HOUR_SPAN, "net", "A1"
    )
    assert as_tuples(stats.drop("network", "token_address")) == [
        (at("02:00"), 0, 5, 0, 2, 0, 5),
        (at("01:00"), 0, 0, 0, 0, 0, 0),
        (at("00:00"), 40, 0, 2, 0, 20, 0),
    ]


@pytest.mark.parametrize(
    "job", [jobs.token_dex_stats, jobs.active_addresses, jobs.transactions_over_time]
)
def test_unknown_token_returns_zero_filled_series(spark, awkward_dir, job):
    rows = as_tuples(
        job(spark, awkward_dir, "2024-01-03", "2024-01-08", "W", "north", "0x'Unknown")
    )
    assert sorted(row[:3] for row in rows) == [
        ("north", "0x'unknown", at()),
        ("north", "0x'unknown", at(day=8)),
    ]
    assert {value for row in rows for value in row[3:]} == {0}


def test_activity_counts_senders_and_receivers_and_ignores_nulls(spark):
    rows = make_row_dicts(
        "tx_hash block_timestamp origin_from_address origin_to_address",
        ("t1", at("00:05"), "A", "B"),
        ("t2", at("00:15"), "A", "C"),
        ("t3", at("01:05"), "A", "B"),
        ("t4", at("01:10"), "A", None),
    )
    transfers = table(
        spark, "token_transfers", [row | {"contract_address": "a1"} for row in rows]
    )
    address_counts = activity.active_addresses(transfers, THREE_HOUR_SPAN).selectExpr(
        "hour(dt)", "active_addresses"
    )
    assert_rows_approx_equal(address_counts, [(0, 3), (1, 2), (2, 0)])
    tx_counts = activity.transactions_over_time(transfers, THREE_HOUR_SPAN)
    assert_rows_approx_equal(
        tx_counts.selectExpr("hour(dt)", "distinct_side_counts", "transactions"),
        [(0, 2, 2), (1, 1, 2), (2, 0, 0)],
    )


def test_price_start_is_truncated_to_period_boundary(spark):
    hourly_prices = make_row_dicts(
        "token_address price_hour price",
        ("a", at("00:00"), 1.0),
        ("a", at("01:00"), 2.0),
        ("a", at("02:00"), 9.0),
    )
    quotes = table(
        spark,
        "prices_hourly",
        [*hourly_prices, hourly_prices[0] | {"token_address": "b"}],
    )
    mean_prices = prices.token_prices(
        quotes, "2024-01-01 01:30:00", ["D", "h"], "net", ["A", "a"]
    )
    assert_rows_approx_equal(
        mean_prices.select("freq", "mean_price"), [("d", 4.0), ("h", 2.0), ("h", 9.0)]
    )
    assert_rows_approx_equal(
        prices.token_median_prices(quotes, "m").select("token_address", "median_price"),
        [("a", 2.0), ("b", 1.0)],
    )
    assert prices.token_prices(quotes, at(), tokens=[]).isEmpty()


@pytest.mark.parametrize(
    "start",
    ["2024-01-01", "2024-01-01T00:00:00", "2024-1-1 00:00:00", "2024-02-30 00:00:00"],
)
def test_token_prices_rejects_invalid_start_timestamp(spark, empty_dir, start):
    with pytest.raises(ValueError):
        jobs.token_prices(spark, empty_dir, start)


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_dex_stats,
        jobs.active_addresses,
        jobs.transactions_over_time,
        jobs.pool_tvl,
        jobs.wallet_flows,
    ],
)
def test_unknown_frequency_is_rejected(spark, empty_dir, job):
    with pytest.raises(ValueError, match="frequency"):
        job(spark, empty_dir, freq="min")


def test_daily_report_rejects_hourly_span(spark):
    with pytest.raises(ValueError, match="frequency d"):
        holdings.balance_panel(table(spark, "balance_deltas", []), THREE_HOUR_SPAN)


def test_tvl_for_single_pool(spark):
    def add_pool_columns(rows):
        return [
            row | {"user_address": "pool", "symbol": row["contract_address"].upper()}
            for row in rows
        ]

    current_balances = make_row_dicts(
        "contract_address usd_value_now",
        ("a", 100.0),
        ("b", 50.0),
        ("c", 10.0),
        ("d", None),
    )
    deltas = make_row_dicts(
        "contract_address block_timestamp current_bal",
        ("a", at("00:10"), 10.0),
        ("a", at("00:40"), 20.0),
        ("b", at("23:00", day=0), 7.0),
        ("b", at("01:30"), 4.0),
        ("c", at("00:00"), 1.0),
    )
    quotes = [
        {
            "token_address": token,
            "symbol": token.upper(),
            "price_hour": at(f"0{hour}:00"),
            "price": price,
        }
        for token, hourly_prices in {
            "a": [2.0, 3.0, 4.0],
            "b": [10.0, 10.0],
            "c": [1.0],
        }.items()
        for hour, price in enumerate(hourly_prices)
    ]
    tvl_df = pools.pool_tvl(
        table(spark, "dex_swaps", []),
        table(spark, "current_balances", add_pool_columns(current_balances)),
        table(spark, "balance_deltas", add_pool_columns(deltas)),
        table(spark, "prices_hourly", quotes),
        THREE_HOUR_SPAN,
        pool="POOL",
    )
    assert_rows_approx_equal(
        tvl_df.selectExpr("hour(dt)", "symbol", "current_bal", "tvl", "total_tvl"),
        [
            (2, "A", 15.0, 60.0, 60.0),
            (1, "A", 15.0, 45.0, 85.0),
            (1, "B", 4.0, 40.0, 85.0),
            (0, "A", 15.0, 30.0, 30.0),
            (0, "B", None, None, 30.0),
        ],
    )


def test_flows_for_single_wallet(spark):
    transfers = make_row_dicts(
        "tx_hash from_address to_address contract_address amount_usd",
        ("t1", "x", "w", "a1", 100.0),
        ("t2", "w", "y", "a1", 30.0),
        ("swap", "x", "w", "a1", 50.0),
        ("t4", "x", "w", "a1", None),
        ("t5", "w", "w", "a1", 5.0),
        ("t6", "x", "w", "a2", 9.0),
        ("t7", "w", "x", "a1", 0.0),
        (None, "x", "w", "a1", 1.0),
    )
    swaps = table(
        spark,
        "dex_swaps",
        [{"tx_hash": "swap"}, {"tx_hash": None}, {"tx_hash": "t1", "network": "other"}],
    )
    flows_df = flows.wallet_flows(
        table(spark, "token_transfers", transfers), swaps, "y", "net", "W", ["A1"]
    )
    assert sorted(repr(row.amount_usd) for row in flows_df.collect()) == [
        "-30.0",
        "-5.0",
        "0.0",
        "100.0",
        "5.0",
    ]


def test_strict_nulls_matches_sql_not_in_semantics(spark, awkward_dir):
    inflows = jobs.wallet_flows(spark, awkward_dir, strict_nulls=True).filter(
        "transaction_type = 'inflow'"
    )
    not_in_sql = """SELECT network, to_address AS wallet, amount_usd FROM token_transfers t
        WHERE to_address IS NOT NULL AND amount_usd IS NOT NULL
            AND tx_hash NOT IN (SELECT s.tx_hash FROM dex_swaps s WHERE s.network = t.network)"""
    assert_matches_sql(
        inflows.select("network", "wallet", "amount_usd"), not_in_sql, awkward_dir
    )


def test_price_spikes_flags_outlier_but_not_level_shift(spark):
    hourly_prices = [1.0] * 8 + [5.0] + [1.0] * 15 + [10.0] * 24
    quotes = [
        {
            "token_address": "a",
            "price_hour": at(f"{hour % 24:02d}:00", 1 + hour // 24),
            "price": price,
        }
        for hour, price in enumerate(hourly_prices)
    ]
    assert_rows_approx_equal(
        prices.price_spikes(table(spark, "prices_hourly", quotes)),
        [("net", "a", at("08:00"), 5.0, 1.0, 5.0)],
    )


@pytest.mark.parametrize("freq", "hdwmqy")
def test_total_volume_is_independent_of_frequency(spark, awkward_dir, freq):
    stats = jobs.token_dex_stats(
        spark, awkward_dir, "2023-11-01", "2024-03-31", freq, "north", ["0xA1", "0xa2"]
    )
    buy_volume_sql = "SELECT sum(amount_out) AS total FROM dex_swaps WHERE network = 'north' AND token_out IN ('0xa1', '0xa2')"
    assert_matches_sql(
        stats.selectExpr("sum(buying_volume) AS total"), buy_volume_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "job, newest_first",
    [(jobs.token_dex_stats, True), (jobs.pool_tvl, True), (jobs.wallet_flows, False)],
)
def test_series_are_sorted_by_time(spark, awkward_dir, job, newest_first):
    timestamps = job(spark, awkward_dir).toArrow()["dt"].to_pylist()
    assert timestamps == sorted(timestamps, reverse=newest_first)


def test_prices_are_sorted_by_time_descending_then_symbol(spark, awkward_dir):
    rows = [row[2:4] for row in as_tuples(jobs.token_prices(spark, awkward_dir))]
    assert rows == sorted(rows, key=lambda row: (at() - row[0], row[1] is None, row[1]))


def test_usd_amounts_use_decimal_half_up_rounding(spark):
    transfers = [
        {"tx_hash": "t", "to_address": "w", "amount_usd": usd}
        for usd in (1.005, 2.675, 0.004, 1e15)
    ]
    net_flows = flows.wallet_net_flows(
        table(spark, "token_transfers", transfers), table(spark, "dex_swaps", [])
    )
    assert net_flows.first().cumulative_net_usd == Decimal("1000000000000003.69")


def test_raw_amount_sum_is_exact_beyond_256_bits(spark):
    amounts = [2**256 - 1] * 1500 + [10**20 - 1, 10**40 - 1, 10**60 - 1, 1]
    transfers = table(
        spark,
        "token_transfers",
        [{"contract_address": "a", "raw_amount": str(amount)} for amount in amounts],
    )
    volume = overviews.exact_token_volume(transfers).first()
    assert (volume.raw_total, volume.raw_max) == (str(sum(amounts)), str(max(amounts)))


def test_majority_requires_strictly_more_than_half(spark):
    balances = [
        {
            "contract_address": f"{num_holders} of {balance}",
            "user_address": str(holder),
            "current_bal": balance,
        }
        for balance in (0.1, 0.7, 1 / 3, 1e70)
        for num_holders in range(1, 15)
        for holder in range(num_holders)
    ]
    concentration = holdings.holder_concentration(
        table(spark, "current_balances", balances)
    ).collect()
    assert len(concentration) == 56 and all(
        row.majority_holders == row.holders // 2 + 1 for row in concentration
    )


def test_concentration_is_independent_of_range_partitioning(spark, data_dir, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_sql(
        jobs.holder_concentration(spark, data_dir),
        load_sql_statements()["holder_concentration"],
        data_dir,
    )


@pytest.mark.parametrize("blocks_per_stretch", [1, 4, 1000])
def test_large_transfer_causes_no_precision_loss_in_later_blocks(
    spark, blocks_per_stretch
):
    balances_by_block = {1: 5.0, 3: 1e70, 6: 0.0, 7: 2.0, 17: 3.0, 18: 9.0, 19: 9.0}
    transfers = [
        (1, "x", "w", 5.0),
        (2, "x", "w", 1e70),
        (5, "w", "x", 1e70),
        (7, "x", "w", 2.0),
        (7, "x", "w", 2.0),
    ]
    transfers += [
        (9, "x", "w", 4.0),
        (13, "w", "x", 3.0),
        (19, "w", "w", 1.0),
        (25, "x", "w", 8.0),
    ]
    deltas = [
        {"user_address": "w", "block_number": block, "current_bal": balance}
        for block, balance in balances_by_block.items()
    ]
    reconciliation_df = balance_reconciliation(
        table(
            spark, "balance_deltas", [row | {"contract_address": "a"} for row in deltas]
        ),
        table(
            spark,
            "token_transfers",
            [
                row | {"contract_address": "a"}
                for row in make_row_dicts(
                    "block_number from_address to_address amount", *transfers
                )
            ],
        ),
        blocks_per_stretch=blocks_per_stretch,
    )
    assert_rows_approx_equal(reconciliation_df, [("net", "w", "a", 6, 1, 18)])


@pytest.mark.parametrize("blocks_per_stretch", [1, 300_000])
def test_reconciliation_is_independent_of_block_range_size(
    spark, awkward_dir, blocks_per_stretch
):
    tables = read_tables(spark, awkward_dir, "balance_deltas", "token_transfers")
    reconciliation_df = balance_reconciliation(
        *tables, blocks_per_stretch=blocks_per_stretch
    )
    assert_matches_sql(
        reconciliation_df, load_sql_statements()["balance_reconciliation"], awkward_dir
    )
