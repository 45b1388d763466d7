"""Tests that the string kernel matches its definition and the model classifies synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerloom.llm.language import (
    fit_language_model,
    identify_languages,
    build_landmark_index,
)
from tests.llm.support import assert_rows_equal, documents
from tests.support import as_tuples, make_df

SYLLABLES = {
    "aa": "ka ri to mu".split(),
    "bb": "ak ir ot um".split(),
    "cc": "жа ли 語 本".split(),
}


def make_sentence(rng, language, word_count):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(word_count)
    )


def make_examples_df(spark, rows):
    return make_df(spark, "text string, lang string", rows).selectExpr(
        "*", "1 AS draw", "2 AS place"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (make_sentence(rng, language, 12), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    edge_cases = [(None, "aa"), ("123", "digits"), ("kari", None), *[rows[0]] * 100]
    return fit_language_model(
        make_examples_df(spark, rows + edge_cases),
        examples_per_language=40,
        landmarks=30,
    )


def compute_dense_kernel(texts, landmarks):
    def extract_ngrams(text):
        padded = f" {text.lower()} ".encode()
        return {
            padded[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(padded) - size + 1)
        }

    return np.array(
        [
            [
                len(a & b) / (len(a) * len(b)) ** 0.5
                for b in map(extract_ngrams, landmarks)
            ]
            for a in map(extract_ngrams, texts)
        ]
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    landmarks = ["Banana", "nähe an", "x"]
    texts = ["ananas ananas", "NÄHE", "q", ""]
    assert np.allclose(
        build_landmark_index(pa.array(landmarks)).kernel(pa.array(texts)),
        compute_dense_kernel(texts, landmarks),
    )


def test_predictions_match_dense_nystroem_solution(spark):
    def sampling_key(text):
        return xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63

    rng = random.Random(3)
    texts_by_language = {
        language: [make_sentence(rng, language, rng.randrange(1, 9)) for _ in range(80)]
        for language in SYLLABLES
    }
    samples = [
        sorted(set(texts), key=sampling_key)[:20]
        for texts in texts_by_language.values()
    ]
    landmarks = [
        text
        for sample in samples
        for text in sorted(sample, key=lambda text: max(len(text.encode()), 30))[:4]
    ]
    kernel = compute_dense_kernel(
        [text for sample in samples for text in sample], landmarks
    )
    penalty = 0.03 * (compute_dense_kernel(landmarks, landmarks) + 1e-3 * np.eye(12))
    dual_coef = np.linalg.solve(
        kernel.T @ kernel + penalty, kernel.T @ np.repeat(np.eye(3), 20, axis=0)
    )
    mixed_texts = [
        " ".join(make_sentence(rng, rng.choice(list(SYLLABLES)), 2) for _ in range(3))
        for _ in range(30)
    ]
    scores = np.maximum(compute_dense_kernel(mixed_texts, landmarks) @ dual_coef, 0)

    rows = [
        (text, language)
        for language, texts in texts_by_language.items()
        for text in texts
    ]
    model = fit_language_model(
        make_examples_df(spark, rows),
        examples_per_language=20,
        landmarks=12,
        landmark_bytes=30,
    )
    predictions = sorted(
        as_tuples(
            identify_languages(documents(spark, enumerate(mixed_texts)), model).drop(
                "document"
            )
        )
    )
    assert [row[1] for row in predictions] == [
        list(SYLLABLES)[best_index] for best_index in scores.argmax(axis=1)
    ]
    assert [row[2] for row in predictions] == pytest.approx(
        scores.max(axis=1) / scores.sum(axis=1), abs=1e-4
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (language, word_count)
        for language in SYLLABLES
        for word_count in (3, 30, 50_000)
    ]
    docs_df = documents(
        spark,
        [(doc_id, make_sentence(rng, *case)) for doc_id, case in enumerate(cases)],
    )
    predictions = sorted(as_tuples(identify_languages(docs_df, model).drop("document")))
    assert model.languages == list(SYLLABLES)
    assert [row[1] for row in predictions] == [language for language, _ in cases]
    assert all(0.5 < row[2] <= 1 for row in predictions)


def test_long_texts_are_not_truncated_and_texts_without_letters_are_undetermined(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "1 " * 200_000 + "жали語 本жали"),
        (5, "karito"),
        (5, "karito"),
    ]
    actual_df = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score = 0"
    )
    assert_rows_equal(
        actual_df,
        [
            *((doc_id, "und", True) for doc_id in (1, 2, 3)),
            (None, "cc", False),
            *[(5, "aa", False)] * 2,
        ],
    )


def test_text_labeled_with_two_languages_scores_a_tie(spark):
    model = fit_language_model(make_examples_df(spark, [("same", "y"), ("same", "x")]))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "same")]), model).drop("document"),
        [(1, "x", 0.5)],
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_model = fit_language_model(make_examples_df(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), untrained_model).drop(
            "document"
        ),
        [(1, "und", 0.0)],
    )
