"""Tests for on-chain jobs using small synthetic tables and hand-computed expected results."""

import random
from datetime import date, timedelta

from ledgerloom.operators.events import add_next_event
from tests.support import assert_rows_approx_equal, at, make_df

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2024, 1, day) for day in (1, 2, 3, 4))


def make_signed_transfer(
    signer: str | None, callee: str | None, day: int, token: str = "a"
) -> dict:
    addresses = {"origin_from_address": signer, "origin_to_address": callee}
    return addresses | {"contract_address": token, "block_timestamp": at(day=day)}


def make_price(
    token: str, price: float | None, day: int = 1, hour: int = 0, **columns: object
) -> dict:
    return {
        "token_address": token,
        "price": price,
        "price_hour": at(day=day) + timedelta(hours=hour),
    } | columns


def holding(holder: str, token: str | None, **columns: object) -> dict:
    return {"user_address": holder, "contract_address": token} | columns


def make_balance_delta(
    holder: str, token: str, balance: float | None, day: int
) -> dict:
    return holding(holder, token, current_bal=balance, block_timestamp=at(day=day))


def test_rollup_counts_distinct_addresses_at_each_grain(run):
    transfers = [
        *[make_signed_transfer("x", "y", 1)] * 2,
        make_signed_transfer("y", None, 2),
        make_signed_transfer("x", "z", 8, "b"),
    ]
    result_df = (
        run("active_addresses_rollup", token_transfers=transfers)
        .filter("freq IN ('w', 'm')")
        .drop("network")
    )
    weekly_rows = [("w", token, at(), 2, 2, 1) for token in ("a", None)] + [
        ("w", key, at(day=8), 2, 1, 1) for key in ("b", None)
    ]
    assert_rows_approx_equal(
        result_df,
        [
            *weekly_rows,
            ("m", "a", at(), 2, 2, 1),
            ("m", "b", at(), 2, 1, 1),
            ("m", None, at(), 3, 2, 2),
        ],
    )


def test_address_expires_from_rolling_week_on_eighth_day(run):
    transfers = [
        make_signed_transfer("old", None, -99),
        make_signed_transfer("old", "x", 1),
        make_signed_transfer("x", "x", 2),
        make_signed_transfer("x", "x", 2),
    ]
    result_df = run("rolling_active_addresses", token_transfers=transfers).filter(
        "dayofyear(day) IN (1, 2, 7, 8, 9)"
    )
    expected = [
        (1, 2, 2, 1, 2),
        (2, 1, 2, 0, 2),
        (7, 0, 2, 0, 2),
        (8, 0, 1, 0, 2),
        (9, 0, 0, 0, 2),
    ]
    assert_rows_approx_equal(
        result_df.selectExpr("day(day)", *result_df.columns[3:]), expected
    )


def test_cohort_retention_includes_addresses_returning_after_inactive_week(run):
    transfers = [
        make_signed_transfer("x", "y", 7),
        make_signed_transfer("x", "x", 1),
        make_signed_transfer("z", None, 8),
        make_signed_transfer("x", "z", 15),
    ]
    week_1, week_2 = DAY_1, date(2024, 1, 8)
    expected = [
        (week_1, 0, 2, 2, 1.0),
        (week_1, 2, 1, 2, 0.5),
        (week_2, 0, 1, 1, 1.0),
        (week_2, 1, 1, 1, 1.0),
    ]
    assert_rows_approx_equal(
        run("address_retention", token_transfers=transfers).drop(
            "network", "contract_address"
        ),
        expected,
    )


def test_prices_are_forward_filled_but_not_backfilled(run):
    prices = [
        make_price("a", 2.0, hour=1),
        make_price("a", 3.0, hour=1),
        make_price("a", 0.0, hour=2),
        make_price("b", None),
    ]
    prices += [
        make_price("a", 9.0, hour=3),
        make_price("a", 4.0, hour=3, inserted_at=at(day=2)),
    ]
    result_df = run("prices_gap_filled", prices_hourly=prices).filter(
        "dt BETWEEN '2024-01-01' AND '2024-01-01 03:00'"
    )
    expected = [
        ("a", 0, None, None),
        ("a", 1, 3.0, 0),
        ("a", 2, 3.0, 1),
        ("a", 3, 4.0, 0),
    ]
    assert_rows_approx_equal(
        result_df.selectExpr("token_address", "hour(dt)", "price", "age_hours"),
        expected,
    )


def test_usd_backfill_never_uses_future_prices(run):
    unpriced = [
        {"contract_address": "a", "amount": 2.0, "block_timestamp": at("00:59", day)}
        for day in (1, 3, 3)
    ]
    transfers = [
        *unpriced,
        unpriced[1] | {"amount_usd": 1.0},
        unpriced[1] | {"amount": None},
    ]
    prices = [
        make_price("a", 4.0, hour=1),
        make_price("a", 5.0, hour=1),
        make_price("a", 0.0, day=3),
        make_price("a", 9.0, day=3, hour=1),
    ]
    result_df = run(
        "transfer_usd_backfill", token_transfers=transfers, prices_hourly=prices
    )
    assert_rows_approx_equal(
        result_df.select("price_hour", "filled_usd"),
        [(None, None), *[(at("01:00"), 10.0)] * 2],
    )


def test_exclusion_audit_counts_transfer_under_first_matching_reason(run):
    cases = [
        (None, 1.0),
        ("swap", None),
        ("swap", 1.0),
        ("gift", None),
        ("gift", 1.0),
        ("gift", 1.0),
    ]
    transfers = [
        {"network": network, "tx_hash": tx, "amount_usd": usd}
        for network in "abc"
        for tx, usd in cases
    ]
    swaps = [
        {"network": "a", "tx_hash": "swap"},
        {"network": "b", "tx_hash": "swap"},
        {"network": "b"},
    ]
    expected = [
        ("a", 6, 1, 2, 1, 2, 2),
        ("b", 6, 1, 2, 1, 2, 0),
        ("c", 6, 1, 0, 2, 3, 4),
    ]
    assert_rows_approx_equal(
        run("swap_exclusion_audit", token_transfers=transfers, dex_swaps=swaps).drop(
            "day"
        ),
        expected,
    )


def test_top_holdings_breaks_ties_by_contract_and_ranks_duplicates_separately(run):
    values = [
        ("x", None, 3.0),
        ("x", "b", 3.0),
        ("x", "b", 3.0),
        ("x", "a", 1.0),
        ("x", "c", None),
        ("y", "a", 0.0),
    ]
    result_df = run(
        "top_holdings",
        current_balances=[holding(*key, usd_value_now=usd) for *key, usd in values],
    )
    assert_rows_approx_equal(
        result_df.drop("network", "symbol"),
        [("x", 1, "b", 3.0, 0.3), ("x", 2, "b", 3.0, 0.3), ("y", 1, "a", 0.0, None)],
    )


def test_pool_opening_balance_is_latest_prior_balance(run):
    result_df = run(
        "pool_tvl_opening_balances",
        dex_swaps=[{}],
        current_balances=[
            holding("pool", token, usd_value_now=5.0) for token in "aabc"
        ],
        balance_deltas=[
            make_balance_delta("pool", "a", *row)
            for row in [(9.0, -5), (1.0, -2), (None, -1), (2.0, 2), (4.0, 2)]
        ],
        prices_hourly=[
            make_price("a", 2.0),
            make_price("b", 7.0),
            make_price("c", 7.0),
            make_price("a", 8.0, 2, 5),
            make_price("a", 3.0, 3),
        ],
    )
    expected = [
        (DAY_1, "a", 1.0, 2.0, 2.0, 2.0),
        (DAY_1, "b", None, 7.0, None, 2.0),
        (DAY_3, "a", 3.0, 3.0, 9.0, 9.0),
    ]
    assert_rows_approx_equal(result_df.drop("network", "pool_address"), expected)


def test_network_tvl_sums_value_of_positive_pool_balances(run):
    balances = [
        ("p", "a", 3.0, 2),
        ("p", "a", 3.0, 2),
        ("q", "a", 1.0, 2),
        ("q", "b", 5.0, 2),
        ("p", "a", 0.0, 3),
    ]
    result_df = run(
        "network_tvl",
        dex_swaps=[{"pool_address": pool} for pool in "pq"],
        balance_deltas=[
            make_balance_delta(*row) for row in [*balances, ("wallet", "a", 99.0, 1)]
        ],
        prices_hourly=[
            make_price("a", 2.0, -99),
            make_price("a", 0.0, 2),
            make_price("a", 10.0, 3, 23),
        ],
    )
    expected = [
        (DAY_1, 0.0, 0, 0, None),
        (DAY_2, 8.0, 2, 1, 0.75),
        (DAY_3, 10.0, 1, 1, 1.0),
    ]
    assert_rows_approx_equal(
        result_df.filter("dayofyear(day) <= 3").drop("network"), expected
    )


def test_daily_summary_compares_only_consecutive_days(run):
    result_df = run(
        "token_daily_summary",
        dex_swaps=[
            {"token_in": "a", "amount_in": 1.0, "token_out": "a", "amount_out": 2.0}
        ]
        * 2,
        token_transfers=[
            make_signed_transfer("x", "y", 2) | {"tx_hash": "t"},
            make_signed_transfer("x", None, 2),
        ],
        prices_hourly=[
            make_price("a", 1.0),
            make_price("a", 3.0),
            make_price("a", None),
            make_price("a", 5.0, 2),
            make_price("a", 7.0, 4),
        ],
    )
    expected = [
        (DAY_1, 4.0, 2.0, 0, 0, 2.0, 12.0, None),
        (DAY_2, 0.0, 0.0, 2, 1, 5.0, 0.0, 2.5),
    ]
    assert_rows_approx_equal(
        result_df.drop("network", "token_address"),
        [*expected, (DAY_4, 0.0, 0.0, 0, 0, 7.0, 0.0, None)],
    )


def test_symbol_collisions_marks_contract_with_most_transfers_as_primary(run):
    token_symbols = [
        ("c", "USD"),
        ("c", "USD"),
        ("b", "USD"),
        ("b", "USD"),
        ("d", "usd"),
        ("e", None),
        ("f", None),
    ]
    transfers = [
        {"contract_address": token, "symbol": symbol} for token, symbol in token_symbols
    ]
    result_df = run(
        "symbol_collisions",
        token_transfers=transfers,
        prices_hourly=[make_price("a", 1.0, symbol="USD")],
    )
    assert_rows_approx_equal(
        result_df.drop("network", "symbol"),
        [("a", 3, 0, 1, False), ("b", 3, 2, 0, True), ("c", 3, 2, 0, False)],
    )


def test_value_at_risk_includes_zero_return_days_and_offsetting_positions(run):
    # With 21 scenarios, the tail is the worst two. Token a drops 50% and then 25%; b doubles during the first drop.
    prices = [make_price("flat", 1.0, day) for day in range(1, 23)] + [
        make_price("b", 1.0),
        make_price("b", 2.0, 2),
    ]
    prices += [
        make_price("a", 8.0),
        make_price("a", 4.0, 2),
        make_price("a", 3.0, 3),
        make_price("a", 0.0, 3, 5),
        make_price("a", 10.0, 9),
    ]
    positions = [
        ("long", "a", 2.0),
        ("long", "a", 2.0),
        ("long", "new", 1.0),
        ("hedged", "a", 2.0),
        ("hedged", "b", 5.0),
    ]
    balances = [
        holding(*key, current_bal=balance)
        for *key, balance in [*positions, ("out", "a", 9.0), ("coin", None, 1.0)]
    ]
    balances += [
        holding("out", "a", current_bal=0.0, block_number=2),
        holding("far", "a", current_bal=1.0, network="x"),
    ]
    expected = [
        ("long", 2, 1, 20.0, 5.0, 7.5),
        ("hedged", 2, 0, 30.0, 0.0, 2.5),
        ("far", 1, 1, 0.0, None, None),
    ]
    assert_rows_approx_equal(
        run(
            "portfolio_value_at_risk", current_balances=balances, prices_hourly=prices
        ).drop("network"),
        expected,
    )


def test_depeg_ends_only_when_price_is_within_recovery_threshold(run):
    price_by_hour = {
        0: 0.99,
        1: 0.9,
        2: 0.994,
        3: 0.0,
        5: 1.02,
        6: 0.995,
        7: 1.01,
        **dict.fromkeys(range(8, 25), 1.0),
        25: 1.5,
    }
    prices = [
        make_price(token, price, hour=hour)
        for hour, price in price_by_hour.items()
        for token in ("usd", "young")
    ]
    prices.remove(make_price("young", 1.0, hour=9))
    timestamps = [
        at("00:59"),
        at("01:00"),
        at("01:00"),
        at("05:59:59"),
        at("06:00"),
        at(day=900),
    ]
    swaps = [
        {"token_in": "usd", "amount_in": 2.0, "block_timestamp": ts}
        for ts in timestamps
    ]
    swaps += [
        {"token_out": "usd", "amount_out": amount, "block_timestamp": at("03:00")}
        for amount in (7.0, None)
    ]
    expected = [
        (at("01:00"), at("06:00"), 3, 0.9, 1.02, 6.0, 7.0),
        (at("01:00", 2), None, 1, 1.5, 1.5, 2.0, 0.0),
    ]
    result_df = run("stablecoin_depegs", prices_hourly=prices, dex_swaps=swaps)
    assert_rows_approx_equal(
        result_df, [("net", "usd", *episode) for episode in expected]
    )


def test_airdrop_recipients_are_classified_by_first_week_activity(run):
    def make_transfer(
        sender: str, receiver: str, day: int, tx_hash: str = "other"
    ) -> dict:
        addresses = {"from_address": sender, "to_address": receiver}
        return addresses | {
            "contract_address": "a",
            "amount": 1.0,
            "tx_hash": tx_hash,
            "block_timestamp": at(day=day),
        }

    airdrop = [make_transfer("team", receiver, 2, "drop") for receiver in "vwxyz"]
    below_threshold = [
        make_transfer("team", receiver, 20, "small") for receiver in [*"ghij", "team"]
    ]
    other_transfers = [
        make_transfer("q", "z", 1),
        make_transfer("v", "q", 3),
        make_transfer("x", "q", 9),
        make_transfer("y", "q", 2),
    ]
    sales = [
        ("v", at("00:01", 2), 1.0),
        ("v", at(day=4), 1.0),
        ("w", at(day=9), 1.0),
        ("x", at(day=3), 0.0),
    ]
    sales += [("y", at("00:00:01", 9), 1.0), ("z", at(day=2), 1.0)]
    result_df = run(
        "airdrop_outcomes",
        token_transfers=[
            *airdrop,
            airdrop[0] | {"amount_usd": 5.0},
            airdrop[0] | {"event_index": 1},
            *below_threshold,
            *other_transfers,
        ],
        dex_swaps=[
            dict(
                zip(["origin_from_address", "block_timestamp", "amount_in"], sale),
                token_in="a",
            )
            for sale in sales
        ],
    )
    assert_rows_approx_equal(
        result_df,
        [
            (
                "net",
                "a",
                "drop",
                "team",
                at(day=2),
                6.0,
                5,
                4,
                2,
                1,
                2,
                (60 + 604_800) / 2,
            )
        ],
    )


def test_add_next_event_matches_within_and_across_hours(spark):
    rng = random.Random(1)
    rows, events = (
        [
            (
                rng.choice(["a", "b", None, unmatched_key]),
                at() + timedelta(minutes=10 * rng.randrange(200)),
            )
            for _ in range(300)
        ]
        for unmatched_key in ("only asked", "only happened")
    )
    result_df = add_next_event(
        *(make_df(spark, "key string, at timestamp", data) for data in (rows, events)),
        ["key"],
        "at",
        "next",
    )
    later_event_times = [
        [
            event_ts
            for event_key, event_ts in events
            if event_key == key and event_ts > ts
        ]
        for key, ts in rows
    ]
    assert_rows_approx_equal(
        result_df,
        [
            (*row, min(times, default=None))
            for row, times in zip(rows, later_event_times)
        ],
    )
