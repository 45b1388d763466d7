"""Tests that recompression finds exactly the windows that also occur in an earlier document."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import mix64
from ledgerloom.llm.passages import (
    _compute_window_cores,
    _compute_window_digests,
    drop_duplicate_passages,
    find_duplicate_passages,
)
from ledgerloom.llm.recompression import (
    iter_compression_levels,
    compute_window_core_ids,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    documents,
    make_random_text,
    make_overlapping_corpus,
)

SMALL_VOCAB_WORDS = st.lists(st.integers(1, 3), max_size=40)


def assert_matches_brute_force(spark, docs, window=13):
    actual_df = find_duplicate_passages(
        documents(spark, docs), window, keep_spacing=False
    )
    assert_rows_equal(
        actual_df.drop("document"), brute_force.earlier_passages(docs, window)
    )


@pytest.mark.parametrize(
    "vocabulary, window", [(5000, 13), (2, 13), (3, 50), (5000, 1)]
)
def test_matches_brute_force(spark, vocabulary, window):
    assert_matches_brute_force(
        spark, make_overlapping_corpus(window, vocabulary), window
    )


@settings(deadline=None)
@given(SMALL_VOCAB_WORDS, SMALL_VOCAB_WORDS.filter(len), SMALL_VOCAB_WORDS)
def test_window_interior_is_independent_of_context(prefix, window, suffix):
    def compute_interiors(words, start):
        hashes = mix64(np.array(words, np.uint64))
        levels = iter_compression_levels(hashes, np.array([start]), len(window))
        return [
            level.names[level.low[0] : level.high[0]].tolist()
            for level in levels
            if len(level.windows)
        ]

    assert compute_interiors(
        prefix + window + suffix, len(prefix)
    ) == compute_interiors(window, 0)


def test_adjacent_windows_share_multi_word_cores():
    hashes = np.random.default_rng(1).integers(0, 2**64, 10_012, np.uint64)
    core_ids = compute_window_core_ids(hashes, np.arange(10_000), 13)
    assert len(set(core_ids.tolist())) < 4000 and np.median(core_ids >> 56) >= 5


def test_finds_passage_at_end_of_long_text(spark):
    text = make_random_text(random.Random(3), 80_000)
    assert_matches_brute_force(spark, [(2, text), (1, text[-100:])])


def test_finds_passages_across_blocks_within_batch(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.passages._BLOCK_BYTES", 4000)
    assert_matches_brute_force(spark, make_overlapping_corpus(7))


def test_removes_all_repeats_of_line_first_seen_in_another_block(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.passages._BLOCK_BYTES", 1)
    rng = random.Random(5)
    line = make_random_text(rng, 20)
    texts = [
        " ".join(f"{line} {make_random_text(rng, 3)}" for _ in range(40))
        for _ in range(4)
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (0, f"{line} x {line}"),
            (7, "la " * 5000),
            (8, "di " + "la " * 5000),
        ],
    )


def test_highly_repeated_line_does_not_create_hot_key():
    texts = [f"text{i} {'a b c ' * 1000}".encode() for i in range(5)]
    spans = [[{"start": 0, "stop": 2989}]] * 5
    block = pa.record_batch(
        {"text_id": range(5), "first_id": range(5), "text": texts, "spans": spans}
    )
    for compute_keyed_rows in (_compute_window_cores, _compute_window_digests):
        ((keys, *_),) = compute_keyed_rows(13, block)
        assert np.unique(keys, return_counts=True)[1].max() == 1


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_deduplication_preserves_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, " a b c "),
        (2, "Title\n\na  b\nc end.\tFin"),
        (3, "a b c"),
        (4, " a b c "),
        (5, None),
        (6, " "),
        (7, "x a b c\n"),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "a b c")]).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    deduped_df = drop_duplicate_passages(docs_df, window=3)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, " a b c ", -1)] * 2 + [
        (2, "Title\n\nend.\tFin", 15),
        (5, None, -1),
        (6, " ", -1),
        (7, "x", 1),
    ]
    assert_rows_equal(
        deduped_df.filter("document = 'document'").select("doc_id", "text", "n_chars"),
        [*expected, (None, "a b c", -1)],
    )
