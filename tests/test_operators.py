"""Test DataFrame operators against plain Python references, using small chunks so that groups span many of them."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.periods import Frequency, Span
from ledgerloom.operators.joins import fan_out_join, lookup
from ledgerloom.operators.paging import follow_page_links, replay_pagination
from ledgerloom.operators.ranking import keep_latest, top_k
from ledgerloom.operators.running import add_exclusive_prefix_sums
from ledgerloom.operators.series import (
    as_of_join,
    forward_fill,
    explode_range,
    fill_with_zeros,
)
from tests.support import assert_rows_approx_equal, make_df

PERIODS = Span(Frequency.DAY, 10, 13)
SERIES_SCHEMA = "key string, period bigint, value int"


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("a", 1, 5), ("a", 2, None), (None, None, 7), (None, 0, 8)],
    )
    assert_rows_approx_equal(
        keep_latest(df, ["key"], ["period"], ["value"]), [("a", None), (None, 8)]
    )


def test_top_k_ranks_rows_within_each_group(spark):
    df = make_df(
        spark, SERIES_SCHEMA, [("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 1, None)]
    )
    assert_rows_approx_equal(
        top_k(df, ["key"], "value DESC, period", 2).drop("value"),
        [("a", 3, 1), ("a", 1, 2), ("b", 1, 1)],
    )


def test_lookup_is_null_safe(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("",)])
    names_df = make_df(
        spark, "key string, name string", [("a", "first"), (None, "none")]
    )
    assert_rows_approx_equal(
        lookup(df, names_df, ["key"], "left"),
        [("a", "first"), (None, "none"), ("", None)],
    )
    assert_rows_approx_equal(lookup(df, names_df, ["key"], "left_anti"), [("",)])


def test_fan_out_join_emits_each_matching_pair_once(spark):
    rows = [("a", period % 40, 1) for period in range(50)] + [("b", None, 2)]
    subscribers = [("a", subscriber_id) for subscriber_id in range(100)] + [
        ("b", 3),
        ("b", 3),
        ("c", 4),
    ]
    joined_df = fan_out_join(
        make_df(spark, SERIES_SCHEMA, rows),
        make_df(spark, "key string, id int", subscribers),
        ["key"],
    )
    assert_rows_approx_equal(
        joined_df,
        [
            (*row, subscriber_id)
            for row in rows
            for key, subscriber_id in subscribers
            if key == row[0]
        ],
    )


def test_forward_fill_uses_rows_before_span_and_never_backfills(spark):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        [
            ("a", 1, 1),
            ("a", 5, 2),
            ("a", 12, 3),
            ("a", 99, 4),
            ("b", 13, 5),
            ("c", 14, 6),
        ],
    )
    filled_df = forward_fill(series_df, ["key"], PERIODS).select(
        "key", "period", "value"
    )
    assert_rows_approx_equal(
        filled_df,
        [("a", 10, 2), ("a", 11, 2), ("a", 12, 3), ("a", 13, 3), ("b", 13, 5)],
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.integers(7, 16)),
        st.none() | st.integers(0, 9),
    )
)
def test_forward_fill_matches_reference_implementation(spark, values):
    expected = [
        (key, period, values[max(prior_points)])
        for key in "ab"
        for period in range(PERIODS.first, PERIODS.last + 1)
        if (
            prior_points := [
                point for point in values if point[0] == key and point[1] <= period
            ]
        )
    ]
    series_df = make_df(
        spark, SERIES_SCHEMA, [(*point, value) for point, value in values.items()]
    )
    assert_rows_approx_equal(
        forward_fill(series_df, ["key"], PERIODS).select("key", "period", "value"),
        expected,
    )


def test_fill_with_zeros_includes_keys_seen_only_outside_span(spark):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        [("a", 11, 7), ("a", 9, 1), ("before", 1, 1), (None, 50, 1)],
    )
    expected = [
        (key, period, 7 * ((key, period) == ("a", 11)))
        for key in ("a", "before", None)
        for period in range(10, 14)
    ]
    assert_rows_approx_equal(
        fill_with_zeros(series_df, ["key"], PERIODS, ["value"]), expected
    )


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges_df = make_df(spark, "low bigint, high bigint", [(-3, 10_000), (5, 4)])
    assert_rows_approx_equal(
        explode_range(ranges_df, "low", "high", "n").select("n"),
        [(number,) for number in range(-3, 10_001)],
    )


def test_as_of_join_matches_latest_row_at_or_before_each_fact(spark):
    rng = random.Random(1)
    series = {
        (key, rng.randrange(30)): rng.choice([1, 2, 3, None]) for key in "aabb" * 4
    }
    facts = [(rng.choice("abc"), rng.randrange(-2, 33)) for _ in range(200)]

    def get_value_as_of(key, period):
        return series.get(
            max(
                (point for point in series if point[0] == key and point[1] <= period),
                default=None,
            )
        )

    joined_df = as_of_join(
        make_df(spark, "key string, period bigint", facts),
        make_df(
            spark, SERIES_SCHEMA, [(*point, value) for point, value in series.items()]
        ),
        ["key"],
        ["value"],
    )
    assert_rows_approx_equal(
        joined_df, [(*fact, get_value_as_of(*fact)) for fact in facts]
    )


def test_exclusive_prefix_sums_accumulate_across_chunks(spark):
    rng = random.Random(2)
    rows = [
        (key, period, rng.choice([None, 1, 5]))
        for key in "ab"
        for period in rng.sample(range(90), 30)
    ]
    result_df = add_exclusive_prefix_sums(
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "period",
        "period DIV 4",
        {"total": "value"},
    )
    assert_rows_approx_equal(
        result_df,
        [
            (
                *row,
                sum(
                    value or 0
                    for key, period, value in rows
                    if key == row[0] and period < row[1]
                ),
            )
            for row in rows
        ],
    )


def test_pagination_stops_at_first_missing_unreadable_or_empty_page(spark):
    downloads = {
        "empty": {1: 2, 2: 1, 3: 0, 4: 1},
        "missing": {0: 9, 1: 2, 3: 1},
        "failed": {1: None, 2: 4},
        "late": {2: 1},
    }
    rows = [
        (key, page, record_count)
        for key, pages in downloads.items()
        for page, record_count in pages.items()
    ]
    result_df = replay_pagination(
        make_df(spark, "key string, page int, record_count int", rows),
        ["key"],
        pages_per_block=2,
    )
    assert_rows_approx_equal(
        result_df.filter("reached").select("key", "page", "records_before"),
        [
            ("empty", 1, 0),
            ("empty", 2, 2),
            ("empty", 3, 3),
            ("missing", 1, 0),
            ("failed", 1, 0),
        ],
    )


@pytest.mark.parametrize("pages_per_block", [3, 1000])
def test_page_links_are_followed_across_blocks(spark, pages_per_block):
    rng = random.Random(4)
    steps = [1] * 60 + [2, 3, 7, 0, -1]
    links = {
        (call, page): page + rng.choice(steps)
        for call in range(12)
        for page in range(-1, 70)
        if rng.random() > 0.02
    }
    links |= {(12, 0): 500, (13, 0): None, (13, 1): 2}
    expected = []
    for call in range(14):
        page = 0
        while (call, page) in links:
            expected.append((call, page, links[call, page]))
            page = links[call, page] if (links[call, page] or 0) > page else None
    pages_df = make_df(
        spark,
        "call int, page int, next_page int",
        [(*page, next_page) for page, next_page in links.items()],
    )
    assert_rows_approx_equal(
        follow_page_links(pages_df, ["call"], pages_per_block), expected
    )
