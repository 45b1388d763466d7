"""Tests for sandwich attack detection and the interval decomposition it uses. All swaps are synthetic."""

from ledgerloom.onchain.sandwiches import sandwich_attacks
from ledgerloom.operators.intervals import explode_cells
from tests.support import as_tuples, assert_rows_approx_equal, at, make_df, table

SANDWICH_COLUMNS = (
    "tx_index",
    "victim",
    "attacker",
    "front_tx_index",
    "back_tx_index",
    "attacker_net",
    "attackers",
)


def make_buy(
    trader: str | None,
    tx_index: int | None,
    amount_in: float | None = 1.0,
    **columns: object,
) -> dict:
    swap = {
        "origin_from_address": trader,
        "tx_index": tx_index,
        "token_in": "usd",
        "token_out": "gem",
    }
    return swap | {"amount_in": amount_in} | columns


def make_sell(trader: str, tx_index: int, amount_out: float | None = 1.0) -> dict:
    return make_buy(
        trader, tx_index, token_in="gem", token_out="usd", amount_out=amount_out
    )


def detect_sandwiches(spark, swaps: list[dict]):
    return sandwich_attacks(table(spark, "ordered_swaps", swaps)).select(
        *SANDWICH_COLUMNS
    )


def test_cells_cover_each_integer_in_interval_exactly_once(spark):
    bounds = [(low, high) for low in range(-9, 18) for high in range(-9, 18)]
    covered = {interval: [] for interval in bounds}
    for low, high, level, cell in as_tuples(
        explode_cells(make_df(spark, "low int, high int", bounds), "low", "high")
    ):
        covered[low, high] += range(cell << level, (cell + 1) << level)
    assert all(
        sorted(numbers) == list(range(low, high + 1))
        for (low, high), numbers in covered.items()
    )


def test_reports_innermost_sandwich_by_another_trader(spark):
    outer_swaps = [make_buy("outer", 1, None), make_sell("outer", 20)]
    inner_swaps = [
        make_buy("inner", 3, 10.0),
        make_buy("inner", 3, 8.0),
        make_sell("inner", 9, 11.0),
        make_sell("inner", 9, None),
    ]
    victim_swaps = [
        make_buy("prey", 4),
        make_buy("prey", 5),
        make_buy("prey", 5, inserted_at=at(day=3)),
        make_sell("prey", 6),
    ]
    unrelated_swaps = [
        make_buy(None, 5),
        make_buy("lost", None),
        make_buy("away", 5, pool_address="other"),
        make_buy("late", 20),
    ]
    expected = [
        *[(3, "inner", "outer", 1, 20, None, 1)] * 2,
        (4, "prey", "inner", 3, 9, 3.0, 2),
        (5, "prey", "inner", 3, 9, 3.0, 2),
    ]
    assert_rows_approx_equal(
        detect_sandwiches(
            spark, outer_swaps + inner_swaps + victim_swaps + unrelated_swaps
        ),
        expected,
    )


def test_tx_index_supports_full_int32_range(spark):
    min_index, max_index = -(2**31), 2**31 - 1
    swaps = [
        make_buy("bot", min_index),
        make_buy("prey", 0),
        make_buy("prey", max_index - 1),
        make_sell("bot", max_index),
    ]
    assert_rows_approx_equal(
        detect_sandwiches(spark, swaps),
        [
            (tx_index, "prey", "bot", min_index, max_index, 0.0, 1)
            for tx_index in (0, max_index - 1)
        ],
    )


def test_handles_thousands_of_nested_sandwiches(spark):
    num_traders = 5_000
    swaps = [
        swap
        for n in range(num_traders)
        for swap in (make_buy(f"t{n}", n), make_sell(f"t{n}", 2 * num_traders - n))
    ]
    expected = [
        (n, f"t{n}", f"t{n - 1}", n - 1, 2 * num_traders - n + 1, 0.0, n)
        for n in range(1, num_traders)
    ]
    assert_rows_approx_equal(detect_sandwiches(spark, swaps), expected)
