"""Tests that histogram-based top-k selection produces the same ranking as sorting all scores."""

import random

import numpy as np
import pytest

from ledgerloom.llm.search import inner_products, quantize, find_top_k_matches
from tests.llm import brute_force
from tests.llm.support import assert_rows_equal
from tests.support import make_df


def vectors(spark, rows):
    return make_df(spark, "vec_id bigint, vector array<bigint>", rows).selectExpr(
        "*", "1 AS block", "'x' AS score"
    )


def assert_matches_brute_force(spark, queries, candidates, k, **block_sizes):
    actual_df = find_top_k_matches(
        vectors(spark, queries), vectors(spark, candidates), k, **block_sizes
    )
    assert_rows_equal(actual_df, brute_force.find_top_matches(queries, candidates, k))


@pytest.mark.parametrize(
    "spread", [1, 40, 10**5], ids=["many-ties", "typical", "beyond-single-precision"]
)
def test_matches_brute_force_across_blocks(spark, spread):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(6)])
        for vec_id in range(-20, 180)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 300)] + [
        rows[20],
        (20, [0] * 6),
        (300, [1]),
        (320, []),
    ]
    assert_matches_brute_force(
        spark,
        [row for row in rows if row[0] % 20 == 0],
        rows,
        20,
        query_block=7,
        candidate_block=50,
    )


def test_fewer_candidates_than_k(spark):
    rows = [(0, [0, 0]), (1, [0, 0]), (2, [0, 0])]
    assert_matches_brute_force(spark, rows[:1], rows, 20)


def test_no_queries_or_no_other_candidates(spark):
    assert_matches_brute_force(spark, [], [], 20)
    assert_matches_brute_force(spark, [(0, [3])], [(0, [3])], 20)


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (None, [1.0]),
    ]
    embeddings_df = make_df(
        spark,
        "vec_id bigint, embedding array<float>",
        [(0, [0.5, -0.001, 0.02]), (5, []), *invalid_rows],
    )
    assert_rows_equal(
        quantize(embeddings_df.selectExpr("*", "0 AS vector")),
        [(0, [32, -1, 1]), (5, [])],
    )


def test_scores_are_exact_across_full_int64_range(spark):
    extremes = [
        2**63 - 1,
        2**63 - 2,
        6_900_000_000_000_000_001,
        5_800_000_000_000_000_000,
        0,
        -(2**63) + 1,
        -(2**63),
    ]
    for k in (2, 20):
        assert_matches_brute_force(
            spark,
            [(100, [1])],
            [(-vec_id, [x]) for vec_id, x in enumerate(extremes)],
            k,
            candidate_block=3,
        )


def test_int64_overflow_raises_unless_score_is_ignored():
    queries = np.array([[2**30 + 1], [2**62]])
    candidates = np.array([[2**30 + 1], [-2]])
    with pytest.raises(OverflowError, match="does not fit"):
        inner_products(queries, candidates)
    scores = inner_products(
        queries, candidates, ignored=np.array([[False, False], [True, False]])
    )
    assert scores.tolist() == [[(2**30 + 1) ** 2, -(2**31) - 2], [0, -(2**63)]]


def test_high_dimensional_vectors_are_not_truncated(spark):
    rows = [(vec_id, [0] * 100_000 + [vec_id + 1]) for vec_id in range(4)]
    assert_matches_brute_force(spark, rows[:1], rows, 2)
