"""Test that daily portfolio valuation does not shuffle one row per day. All wallets and prices are synthetic."""

from ledgerloom.functions.periods import Span
from ledgerloom.onchain.holdings import wallet_returns
from tests.support import assert_rows_approx_equal, at, table


def test_unchanged_balance_is_not_shuffled_once_per_day(spark, shuffled_bytes):
    wallet, days = "w" * 10_000, range(1, 101)
    balance_by_day = {-3: 1.0, 32: 2.0, 33: 3.0, 70: 4.0}
    price_by_day = {2: 10.0, 64: 20.0, 65: 30.0, 100: 40.0}
    holding = {"user_address": wallet, "contract_address": "a"}
    balances = [
        holding | {"block_timestamp": at(day=day), "current_bal": amount}
        for day, amount in balance_by_day.items()
    ]
    balances.append(holding | {"contract_address": "unpriced", "current_bal": 7.0})
    prices = [
        {"token_address": "a", "price_hour": at(day=day), "price": price}
        for day, price in price_by_day.items()
    ]
    result_df = wallet_returns(
        table(spark, "balance_deltas", balances),
        table(spark, "prices_hourly", prices),
        table(
            spark,
            "token_transfers",
            [{"tx_hash": "t", "to_address": "untracked", "amount_usd": 1.0}],
        ),
        table(spark, "dex_swaps", []),
        Span.between("2024-01-01", "2024-04-09", "d"),
    )

    def get_value_as_of(series: dict[int, float], day: int) -> float:
        return series.get(
            max(
                (observed_day for observed_day in series if observed_day <= day),
                default=None,
            ),
            0.0,
        )

    expected = [
        (
            at(day=day).date(),
            get_value_as_of(balance_by_day, day) * get_value_as_of(price_by_day, day),
        )
        for day in days
    ]
    assert_rows_approx_equal(result_df.select("day", "value_usd"), expected)
    assert 0 < shuffled_bytes(result_df) < len(days) * len(wallet) / 2
