"""Test realized gains against a worked example and a FIFO reference implementation using exact arithmetic."""

from collections import defaultdict, deque
from fractions import Fraction

import pytest

from ledgerloom.onchain import jobs
from ledgerloom.onchain.gains import realized_gains
from tests.support import as_tuples, assert_rows_approx_equal, at, expected_rows, table


def compute_fifo_gains(trades: list[tuple]) -> list[float]:
    lots, proceeds, cost, unmatched = deque(), 0, 0, 0
    for _, is_sale, amount, price in sorted(trades):
        amount, price = Fraction(amount), Fraction(price)
        if not is_sale:
            lots.append((amount, price))
            continue
        while amount and lots:
            lot_amount, lot_price = lots.popleft()
            matched = min(lot_amount, amount)
            amount, proceeds, cost = (
                amount - matched,
                proceeds + matched * price,
                cost + matched * lot_price,
            )
            if matched < lot_amount:
                lots.appendleft((lot_amount - matched, lot_price))
        unmatched += amount
    remaining = sum(lot_amount for lot_amount, _ in lots), sum(
        lot_amount * lot_price for lot_amount, lot_price in lots
    )
    return [
        float(value)
        for value in (proceeds, cost, proceeds - cost, unmatched, *remaining)
    ]


def test_gains_match_fifo_reference(spark, data_dir):
    trades_by_position = defaultdict(list)
    for trade in expected_rows("priced_trades", data_dir):
        trades_by_position[trade[:3]].append(trade[3:])
    actual_rows = as_tuples(jobs.trader_realized_gains(spark, data_dir))
    assert sorted(row[:3] for row in actual_rows) == sorted(trades_by_position)
    for row in actual_rows:
        trades = trades_by_position[row[:3]]
        priced_trades = [trade for trade in trades if trade[3] is not None]
        assert row[3:5] == (len(trades), len(trades) - len(priced_trades))
        token_tol = 1e-12 * sum(trade[2] for trade in priced_trades)
        usd_tol = token_tol * max((trade[3] for trade in priced_trades), default=0)
        for actual, expected, tol in zip(
            row[5:],
            compute_fifo_gains(priced_trades),
            (usd_tol, usd_tol, usd_tol, token_tol, token_tol, usd_tol),
        ):
            assert actual == pytest.approx(expected, rel=0, abs=tol), row


def test_sales_match_only_prior_purchases_in_fifo_order(spark):
    def make_swap(time_of_day: str, amount: float) -> dict:
        side = "out" if amount > 0 else "in"
        swap = {"origin_from_address": "ada", "block_timestamp": at(time_of_day)}
        return swap | {f"token_{side}": "gem", f"amount_{side}": abs(amount)}

    trades = [
        ("00:30", 50),
        ("01:10", -3),
        ("01:20", 10),
        ("02:00", -12),
        ("02:00", 6),
        ("03:30", -1),
    ]
    swaps = [make_swap(*trade) for trade in trades] + [
        make_swap("01:20", 10) | {"inserted_at": at(day=2)}
    ]
    prices = [
        {"token_address": "gem", "price_hour": at(time_of_day), "price": price}
        for time_of_day, price in [
            ("01:00", 2.0),
            ("02:00", 5.0),
            ("03:00", 0.0),
            ("04:00", 9.0),
        ]
    ]
    gains_df = realized_gains(
        table(spark, "dex_swaps", swaps), table(spark, "prices_hourly", prices)
    )
    assert_rows_approx_equal(
        gains_df, [("net", "ada", "gem", 6, 1, 65.0, 35.0, 30.0, 3.0, 3.0, 15.0)]
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.trader_realized_gains(spark, empty_dir).isEmpty()
