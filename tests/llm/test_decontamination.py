"""Tests that winnowing finds exactly the same benchmark windows as a brute-force search."""

import random

import numpy as np
import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from ledgerloom.plans.scratch import ScratchSpace
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    documents,
    make_random_text,
    make_overlapping_corpus,
)
from tests.support import as_tuples, make_df


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items).selectExpr(
        "*", "1 AS size", "'x' AS words"
    )


def assert_matches_brute_force(spark, docs, items, window=10):
    actual_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), window
    )
    assert_rows_equal(
        actual_df.drop("digest"), brute_force.contamination(docs, items, window)
    )


@pytest.mark.parametrize("vocabulary, window", [(5000, 10), (3, 7)])
def test_matches_brute_force(spark, vocabulary, window):
    corpus = make_overlapping_corpus(1, vocabulary)
    items = [
        *corpus[:8],
        corpus[0],
        (corpus[1][0], "ONE"),
        (None, "one, two!"),
        (7, None),
        (8, "?!"),
        (9, "x x x"),
    ]
    assert_matches_brute_force(spark, corpus[4:], items, window)


def test_matching_ignores_case_and_punctuation_and_requires_full_window(spark):
    items = [(10, "a b c d e f g h i j k"), (9, "Émile Zola")]
    docs = [
        (1, "z A,b;C\nd-e f g h i J z"),
        (2, "a b c d e f g h i"),
        (3, "j k émile zola Émile_ZOLA"),
    ]
    actual_df = find_contamination(
        documents(spark, docs), benchmark(spark, items)
    ).drop("digest")
    assert_rows_equal(
        actual_df,
        [
            (1, 12, [{"start": 1, "stop": 11}], [10]),
            (2, 9, [], []),
            (3, 6, [{"start": 4, "stop": 6}], [9]),
        ],
    )


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_ADDRESS_BITS", 6)
    corpus = make_overlapping_corpus(2)
    assert_matches_brute_force(spark, corpus[10:], corpus[:10])


def test_finds_passage_at_end_of_long_text(spark):
    text = make_random_text(random.Random(3), 100_000)
    assert_matches_brute_force(spark, [(1, text)], [(1, text[-90:])])


def test_shared_preamble_is_not_materialized_per_document_item_pair(spark, monkeypatch):
    row_counts, original_save = [], ScratchSpace.save

    def save_and_count(*args, **kwargs):
        saved_df = original_save(*args, **kwargs)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(ScratchSpace, "save", save_and_count)
    preamble = make_random_text(random.Random(4), 30)
    assert_matches_brute_force(
        spark,
        *(
            [(i, f"{preamble} {kind}{i}") for i in range(200)]
            for kind in ("document", "item")
        ),
    )
    assert max(row_counts) == 200 * 22


def test_winnow_selects_far_fewer_fingerprints_than_windows():
    hashes = np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64)
    assert len(set(winnow(hashes, 10).tolist())) < 3100


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")])
    assert_matches_brute_force(spark, [(1, "a b"), (2, None)], [])


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark,
        [(1, "a b c"), (1, "clean"), (None, "A B"), (2, None), (3, "b a"), (3, "b a")],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "a b")]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        clean_df, [row for row in as_tuples(docs_df) if row[1] not in ("a b c", "A B")]
    )
