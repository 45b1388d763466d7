"""Tests that the partitioned suffix array finds the same repeats as a brute-force comparison of all substrings."""

import hashlib
import random

import pytest

from ledgerloom.llm import repeats
from ledgerloom.llm.repeats import (
    BUCKET_BYTES,
    find_maximal_repeats,
    find_repeated_spans,
)
from ledgerloom.llm.suffix_array import find_maximal_intervals
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    documents,
    make_random_text,
    make_overlapping_corpus,
)
from tests.support import as_tuples


def assert_matches_brute_force(spark, docs, length, bucket_bytes=BUCKET_BYTES):
    actual_df = find_repeated_spans(documents(spark, docs), length, bucket_bytes)
    assert_rows_equal(
        actual_df.drop("document"), brute_force.find_repeated_bytes(docs, length)
    )


@pytest.mark.parametrize(
    "length, vocabulary, bucket_bytes",
    [
        (400, 5000, BUCKET_BYTES),
        (30, 3, BUCKET_BYTES),
        (50, 5000, 40_000),
        (50, 5000, 0),
    ],
    ids=["production", "few-words", "some-buckets-crowded", "all-buckets-crowded"],
)
def test_matches_brute_force(spark, length, vocabulary, bucket_bytes):
    assert_matches_brute_force(
        spark, make_overlapping_corpus(length, vocabulary), length, bucket_bytes
    )


def test_length_threshold_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    at_threshold = make_random_text(rng, 99)[:400]
    below_threshold = make_random_text(rng, 99)[:399]
    split_text = make_random_text(rng, 150)
    long_text = make_random_text(rng, 60_000)
    texts = [
        f"a{at_threshold}b",
        f"c{at_threshold}d",
        f"a{below_threshold}b",
        f"c{below_threshold}d",
        split_text[:300],
        split_text[300:600],
        split_text,
    ]
    assert_matches_brute_force(
        spark,
        list(
            enumerate(
                [
                    *texts,
                    "z" * 401,
                    "y" * 400,
                    long_text + long_text[70_000:70_500],
                    "ab" * 9000,
                ]
            )
        ),
        400,
    )


@pytest.mark.parametrize(
    "alphabet, length, bucket_bytes",
    [
        ("ab", 10, BUCKET_BYTES),
        ("abc", 1, BUCKET_BYTES),
        ("ab", 10, 30_000),
        ("abc", 2, 0),
    ],
)
def test_finds_all_occurrences_of_each_maximal_repeat(
    spark, monkeypatch, alphabet, length, bucket_bytes
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 5000)
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(70))) for _ in range(14)]
    docs = list(
        enumerate([*texts, texts[0], texts[1] + texts[2], texts[1][5:], "a" * 30, None])
    )
    expected = [
        (hashlib.md5(substring).hexdigest(), len(substring), *occurrence)
        for substring, occurrences in brute_force.maximal_repeats(docs, length).items()
        for occurrence in occurrences
    ]
    assert_rows_equal(
        find_maximal_repeats(documents(spark, docs), length, bucket_bytes), expected
    )


def test_passage_shared_by_many_documents_is_one_maximal_repeat(spark):
    passage = make_random_text(random.Random(2), 120)[:600]
    docs = [(doc_id, f"{doc_id:04d}{passage}{doc_id:04d}") for doc_id in range(5000)]
    actual_df = find_maximal_repeats(documents(spark, docs)).filter("length <= 600")
    assert sorted(as_tuples(actual_df)) == [
        (hashlib.md5(passage.encode()).hexdigest(), 600, doc_id, 4)
        for doc_id, _ in docs
    ]


def test_skips_intervals_that_are_not_left_maximal():
    # Sorted suffixes of "banana": a, ana, anana, banana, na, nana. "na" is always preceded by "a", so it is not left-maximal.
    intervals = find_maximal_intervals([1, 3, 0, 0, 2], [*b"nnb", None, *b"aa"], 1)
    assert list(intervals) == [(3, 1, 3), (1, 0, 3)]


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 400)
