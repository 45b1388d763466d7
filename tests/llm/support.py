"""Small synthetic corpora and assertion helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import as_tuples, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document digest spans score result fingerprint leader key start text_id first_id kept_text length".split()

DocumentRow = tuple[int | None, str | None]


def documents(spark: SparkSession, rows: Iterable[DocumentRow]) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with an extra column per name in ``CONFLICTING_COLUMNS``."""
    docs_df = make_df(spark, "doc_id bigint, text string", list(rows)).repartition(3)
    return docs_df.withColumns(
        {
            name: F.lit(None if index % 2 else name).cast("string")
            for index, name in enumerate(CONFLICTING_COLUMNS)
        }
    )


def make_random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Return ``num_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_overlapping_corpus(
    seed: int, vocab_size: int = 5000, num_docs: int = 60
) -> list[DocumentRow]:
    """Generate documents that share passages of varying lengths.

    Includes exact and near duplicates, repetitive text, irregular whitespace, nulls and duplicate ids.
    """
    rng = random.Random(seed)
    sources = [make_random_text(rng, 200, vocab_size).split() for _ in range(3)] + [
        ["ä", "Ü", "語"] * 70,
        ["x"] * 250,
    ]
    texts = []
    for _ in range(num_docs):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(sources)
            start = rng.randrange(150)
            words += source[start : start + rng.choice([3, 9, 10, 12, 13, 14, 30, 120])]
            words += make_random_text(rng, rng.choice([0, 1, 20]), vocab_size).split()
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", " \t\x0b "], [200, 1, 1])[0]
                for word in words
            )
        )
    long_text = make_random_text(rng, 150, vocab_size)
    texts += [
        long_text,
        long_text,
        long_text + " end",
        "start " + long_text,
        None,
        None,
        "",
        " \n",
        "one",
        "one two",
    ]
    ids = rng.sample(range(-5, 1000), len(texts))
    duplicate_text = make_random_text(rng, 100, vocab_size)
    null_id_text = make_random_text(rng, 100, vocab_size)
    return [
        *zip(ids, texts),
        (2000, duplicate_text),
        (2000, duplicate_text),
        (2000, texts[0]),
        (None, null_id_text),
        (None, texts[1]),
        (2001, null_id_text),
    ]


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    spans = []
    for position in sorted(set(positions)):
        if spans and spans[-1]["stop"] == position:
            spans[-1]["stop"] += 1
        else:
            spans.append({"start": position, "stop": position + 1})
    return spans


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(repr, as_tuples(actual_df)))
    expected_counts = Counter(map(repr, expected))
    unexpected, missing = (
        [row[:400] for row in list(rows)[:3]]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


def assert_whitening_matches_svd(
    report_df: DataFrame, rows: list[tuple[int | None, list[int]]], num_components: int
) -> None:
    """Assert that a whitening report matches a dense SVD of ``rows`` and their exact squared deviations."""
    vec_ids, vectors = zip(*rows)
    count = len(rows)
    exact_matrix = np.array(vectors, object)
    centered = count * exact_matrix - exact_matrix.sum(axis=0)
    u, singular_values, vt = np.linalg.svd(
        centered.astype(np.float64), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    whitened = u * signs * count**0.5
    explained_ratio = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            vec_id,
            component + 1,
            count,
            deviation,
            whitened[row, component],
            explained_ratio[component],
            0.0,
        )
        for row, (vec_id, deviation) in enumerate(
            zip(vec_ids, (centered * centered).sum(axis=1))
        )
        for component in range(num_components)
    ]
    actual, expected = (
        sorted(table, key=lambda row: repr(row[:4]))
        for table in (as_tuples(report_df), expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], atol=1e-9
    )
