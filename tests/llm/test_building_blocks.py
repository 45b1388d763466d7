"""Test the vectorized helpers against simple reference implementations."""

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import sliding_window_argmin, xxh64
from ledgerloom.llm.batches import chunk_slices
from ledgerloom.llm.corpus import merge_spans
from ledgerloom.llm.words import split_words
from tests.llm.support import assert_rows_equal, positions_to_spans
from tests.support import make_df


def test_xxh64_matches_reference_for_all_lengths_and_alignments():
    data = np.random.default_rng(1).bytes(80)
    slices = [(start, stop) for start in range(81) for stop in range(start, 81)]
    actual = xxh64(data, *np.array(slices).T, seed=42)
    assert actual.tolist() == [
        xxhash.xxh64_intdigest(data[start:stop], 42) for start, stop in slices
    ]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 12))
def test_sliding_window_argmin_returns_leftmost_minimum(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    actual = sliding_window_argmin(np.array(values, np.uint64) << 32, width)
    assert actual.tolist() == [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("ab é\n\t\x0b\x00\x85", max_size=12), min_size=1, max_size=4))
def test_split_words_splits_on_ascii_whitespace(texts):
    expected = [text.encode().split() for text in texts]
    words = split_words([text.encode() for text in texts])
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == [
        word.decode() for doc_words in expected for word in doc_words
    ]
    assert words.single_spaced().data == b"".join(
        word + b" " for doc_words in expected for word in doc_words
    )


def test_chunk_slices_never_splits_a_row():
    assert list(chunk_slices(np.array([4, 4, 4, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(chunk_slices(np.array([], int), 10)) == []


def test_merges_adjacent_nested_and_duplicate_spans(spark):
    ranges = [
        (0, 9),
        (0, 2),
        (0, 2),
        (3, 4),
        (9, 10),
        (12, 13),
        (12, 20),
        (14, 15),
        (21, 22),
    ]
    merged_df = merge_spans(
        make_df(spark, "key int, start int, stop int", [(1, *span) for span in ranges]),
        "key",
    )
    assert_rows_equal(
        merged_df,
        [
            (
                1,
                positions_to_spans(
                    position for span in ranges for position in range(*span)
                ),
            )
        ],
    )
