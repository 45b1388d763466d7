"""Tests that pigeonhole blocking yields the same connected components as comparing all fingerprint pairs."""

import random

import pyarrow as pa
import pytest

from ledgerloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from ledgerloom.plans.scratch import ScratchSpace
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    documents,
    make_random_text,
    make_overlapping_corpus,
)
from tests.support import as_tuples, make_df


def assert_matches_brute_force(spark, docs):
    groups_df = find_near_duplicate_groups(documents(spark, docs))
    actual_df = groups_df.selectExpr(
        "doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id"
    )
    assert_rows_equal(actual_df, brute_force.find_near_duplicates(docs))


def test_matches_brute_force(spark):
    rng = random.Random(1)
    words = make_random_text(rng, 600).split()
    sliding_window_docs = [
        (3000 + step, " ".join(words[3 * step : 3 * step + 400])) for step in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [
            *make_overlapping_corpus(1),
            *sliding_window_docs,
            (4000, make_random_text(rng, 70_000)),
            (4001, "ONE Two"),
            (None, "alone"),
        ],
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 512), (3, 40), (0, 512), (5, 512)]
)
def test_edges_yield_same_components_regardless_of_bucket_splits(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    values = set()
    for center in (rng.getrandbits(64), 0, 2**64 - 1):
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            for _ in range(150)
        }
    values = [value - 2**64 * (value >> 63) for value in values]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    components = {value: {value} for value in values}
    for src, dst in as_tuples(
        find_near_duplicate_edges(
            fingerprints_df, distance, bucket_size, ScratchSpace(spark, "links")
        )
    ):
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, brute_force.cluster_fingerprints(values, distance))
    )


def test_tied_bit_resolves_to_zero():
    combined, first, second = fingerprints(
        3, pa.array([b"a b c d", b"a b c", b"b c d"])
    ).tolist()
    assert combined == first & second


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (3, "other"),
        (8, None),
        (9, ""),
        (None, "z"),
        (None, "z"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(3, "A  b c"), (3, "other"), (8, None), (None, "z")]
    assert_rows_equal(
        deduped_df.filter("document = 'document'").select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_is_independent_of_join_strategy(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        (1, "a b c", "y"),
        (1, "a b c", "x"),
        (2, "a b c", "w"),
        (2, "a b c", "w"),
        (0, "z", None),
        (None, "z", "v"),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, stays string", [*rows, (None, "alone", "u")]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(1, "a b c", "x"), (0, "z", None), (None, "alone", "u")],
    )


def test_dropping_few_duplicates_does_not_shuffle_documents(spark, plan_of):
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "concat('text ', id % 45) AS text"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(45))
    assert "hashpartitioning" not in plan_of(deduped_df)
