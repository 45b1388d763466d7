"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams of length one to four that two texts share,
normalized to a cosine similarity. The Nystrom approximation restricts the solution to the span of a few landmark
texts, so training only needs Spark to aggregate two small matrices. Languages are fitted one-vs-rest. Texts are
scored in batches by multiplying their n-gram presence matrix by the model's weight matrix.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import over_clause
from ledgerloom.llm.arrays import run_bounds
from ledgerloom.llm.batches import (
    Columns,
    map_partitions,
    columns_to_numpy,
    make_text_udf,
    text_chunk_slices,
)
from ledgerloom.llm.corpus import VALID_TEXT, wrap_documents
from ledgerloom.plans.concurrency import repartition_for_parallelism
from ledgerloom.plans.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_HAS_LETTER = r"text RLIKE '\\p{L}'"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\x00\t\n\x0b\x0c\r123456789", b"      000000000"
)


class NgramSets(NamedTuple):
    """The distinct n-grams in a batch of texts, stored as (row index, n-gram code) pairs."""

    rows: np.ndarray
    grams: np.ndarray
    norms: np.ndarray

    def presence(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``vocabulary`` indices of the n-grams present and the normalized presence matrix over them."""
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, self.grams), len(vocabulary) - 1
        )
        in_vocab = np.flatnonzero(vocabulary[vocab_indices] == self.grams)
        rows = self.rows[in_vocab]
        vocab_indices = vocab_indices[in_vocab]
        is_present = np.zeros(len(vocabulary), bool)
        is_present[vocab_indices] = True
        matrix = np.zeros((len(self.norms), is_present.sum()), np.float32)
        matrix[rows, (np.cumsum(is_present) - 1)[vocab_indices]] = (1 / self.norms)[
            rows
        ]
        return np.flatnonzero(is_present), matrix


def extract_ngrams(texts: pa.Array) -> NgramSets:
    """Extract each text's distinct n-grams after lowercasing, padding with spaces and normalizing digits and whitespace."""
    padding = b" " + bytes(MAX_NGRAM_LENGTH - 1)
    padded = [
        b" " + text.translate(_NORMALIZATION_TABLE) + padding
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    data = np.frombuffer(b"".join(padded) + padding, np.uint8)
    keys = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
    for offset in range(MAX_NGRAM_LENGTH):
        keys = (keys << 8) | data[offset : offset + len(keys)]
    keys.sort()
    rows, grams = [], []
    # Shorter n-grams are prefixes of longer ones, so a single sort covers every length.
    for bits in range(8 * MAX_NGRAM_LENGTH, 0, -8):
        keys = keys[run_bounds(keys)[:-1]]
        unpadded = keys[(keys & 0xFF != 0) & ((keys >> bits - 8) & 0xFF != 0)]
        rows.append(unpadded >> bits)
        grams.append((unpadded & (1 << bits) - 1).astype(np.uint32))
        keys = keys >> 8
    rows = np.concatenate(rows)
    return NgramSets(
        rows, np.concatenate(grams), np.sqrt(np.bincount(rows), dtype=np.float32)
    )


class LandmarkIndex(NamedTuple):
    """The n-gram vocabulary of the landmark texts and a bit-packed n-gram-by-landmark presence matrix."""

    vocabulary: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    def features(self, vocab_indices: np.ndarray | slice) -> np.ndarray:
        """Return the landmarks' normalized presence matrix, with one row per selected n-gram."""
        return (
            np.unpackbits(self.bits[vocab_indices], axis=1, count=len(self.norms))
            / self.norms
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` and the landmarks."""
        blocks = (
            extract_ngrams(texts[chunk]).presence(self.vocabulary)
            for chunk in text_chunk_slices(texts)
        )
        return np.vstack(
            [matrix @ self.features(vocab_indices) for vocab_indices, matrix in blocks],
            dtype=np.float64,
        )


def build_landmark_index(texts: pa.Array) -> LandmarkIndex:
    """Build a landmark index from ``texts``, which must contain at least one text."""
    ngrams = extract_ngrams(texts)
    vocabulary, vocab_indices = np.unique(ngrams.grams, return_inverse=True)
    bits = np.zeros((len(vocabulary), (len(texts) + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bits,
        (vocab_indices, ngrams.rows >> 3),
        (0x80 >> (ngrams.rows & 7)).astype(np.uint8),
    )
    return LandmarkIndex(vocabulary, bits, ngrams.norms)


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` is the landmarks' presence matrix times their dual coefficients, so scoring is a single matrix product.
    """

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's top-scoring language and that score as a fraction of the sum of positive scores."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        vocab_indices, matrix = extract_ngrams(texts).presence(self.vocabulary)
        scores = matrix @ self.weights[vocab_indices]
        clipped_scores = np.maximum(scores, 1e-9, dtype=np.float64)
        return [
            pa.array(self.languages).take(scores.argmax(axis=1)),
            clipped_scores.max(axis=1) / clipped_scores.sum(axis=1),
        ]


def fit_language_model(
    examples: DataFrame,
    examples_per_language: int = 1000,
    landmarks: int = 512,
    ridge_penalty: float = 0.03,
    landmark_bytes: int = 4096,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns of ``examples``.

    Up to ``examples_per_language`` distinct texts per language are sampled by hash. The ``landmarks`` are split evenly
    across languages, with at least one each. They are selected from examples no longer than ``landmark_bytes``, falling
    back to the shortest: a long text contains most n-grams of its language and many from others, which makes it a poor
    and expensive landmark. Longer examples are still used for training, without truncation.

    Rows with a null language or no letters are skipped. If no rows remain, the model predicts ``und`` for every text.
    Other columns are ignored regardless of name.
    """
    spark = examples.sparkSession
    labeled_examples = (
        examples.selectExpr(
            "make_valid_utf8(CAST(text AS STRING)) AS text",
            "CAST(lang AS STRING) AS lang",
        )
        .filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
        .withColumn("draw", F.xxhash64("text"))
    )
    scratch = ScratchSpace(spark, "languages")
    text_hashes = scratch.save(labeled_examples.select("lang", "draw").distinct())
    thresholds = _compute_sampling_thresholds(text_hashes, examples_per_language)
    scratch.discard(text_hashes)
    languages = sorted(thresholds)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32))

    sample = scratch.save(
        labeled_examples.filter(
            F.col("draw") <= _lookup_by_language(thresholds)
        ).distinct()
    )
    landmark_order = f"greatest(octet_length(text), {landmark_bytes:d}), draw"
    landmark_texts = (
        sample.selectExpr(
            "*", f"row_number() {over_clause(['lang'], landmark_order)} AS place"
        )
        .filter(f"place <= {max(landmarks // len(languages), 1)}")
        .toArrow()
        .sort_by("draw")["text"]
        .combine_chunks()
    )
    landmark_index = build_landmark_index(landmark_texts)
    gram, moments = np.hsplit(
        _normal_equations(sample, landmark_index, languages), [len(landmark_texts)]
    )
    scratch.discard(sample)

    # Add diagonal jitter because near-duplicate landmarks would make the system almost singular.
    dual_coefs = np.linalg.solve(
        gram
        + ridge_penalty
        * (landmark_index.kernel(landmark_texts) + 1e-3 * np.eye(len(landmark_texts))),
        moments,
    )
    blocks = np.array_split(
        np.arange(len(landmark_index.vocabulary)),
        len(landmark_index.vocabulary) // 4096 + 1,
    )
    weights = np.vstack(
        [
            landmark_index.features(vocab_indices) @ dual_coefs
            for vocab_indices in blocks
        ],
        dtype=np.float32,
    )
    return LanguageModel(languages, landmark_index.vocabulary, weights)


def _lookup_by_language(mapping: dict[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("lang")
    ]


def _compute_sampling_thresholds(
    text_hashes: DataFrame, sample_size: int
) -> dict[str, int]:
    """Return the largest of each language's ``sample_size`` smallest hashes, without shuffling a language to one task.

    A histogram bucketed by bit length (up to 64) narrows the candidates. Each bucket holds about as many hashes as all
    lower buckets combined, so at most about twice ``sample_size`` hashes per language are collected to the driver.
    """
    histogram = text_hashes.groupBy(
        "lang", F.expr("length(bin(draw ^ shiftleft(1L, 63)))")
    ).agg(F.count("*"), F.max("draw"))
    cumulative_counts, upper_bounds = Counter(), {}
    for language, _, bucket_count, bucket_max in sorted(histogram.collect()):
        if cumulative_counts[language] < sample_size:
            upper_bounds[language] = bucket_max
        cumulative_counts[language] += bucket_count
    if not upper_bounds:
        return {}
    candidates = sorted(
        text_hashes.filter(F.col("draw") <= _lookup_by_language(upper_bounds)).collect()
    )
    return {
        language: [row.draw for row in group][:sample_size][-1]
        for language, group in groupby(candidates, itemgetter(0))
    }


def _normal_equations(
    sample: DataFrame, landmark_index: LandmarkIndex, languages: list[str]
) -> np.ndarray:
    """Compute ``K' [K Y]``, where ``K`` is the example-by-landmark kernel matrix and ``Y`` the one-hot language labels."""
    shape = (len(landmark_index.norms), len(landmark_index.norms) + len(languages))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = landmark_index.kernel(batch["text"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield [np.arange(shape[0]), list(sums)]

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        total = (
            pc.list_flatten(group["sums"]).to_numpy().reshape(-1, shape[1]).sum(axis=0)
        )
        return pa.table({"landmark": group["landmark"][:1], "sums": [total]})

    schema = "landmark BIGINT, sums ARRAY<DOUBLE>"
    totals = (
        map_partitions(
            repartition_for_parallelism(sample), compute_partial_sums, schema
        )
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
    )
    (rows,) = columns_to_numpy(totals.toArrow().sort_by("landmark"), "sums")
    return np.vstack(rows)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and the ``document``.

    Predictions use only the text, without truncation. Null texts and texts with no letters get ``und`` with score 0.
    Ties go to the language that sorts first. Duplicate rows and null IDs are scored normally, other columns are
    passed through in ``document`` regardless of name, and an empty input yields no rows.
    """
    predict_udf = make_text_udf(model.predict, "lang STRING, score DOUBLE")
    return (
        wrap_documents(docs)
        .withColumn("text", F.expr(VALID_TEXT))
        .withColumn("best", predict_udf("text"))
        .selectExpr(
            "doc_id",
            f"if({_HAS_LETTER}, best.lang, '{UNDETERMINED}') AS lang_pred",
            f"if({_HAS_LETTER}, best.score, 0D) AS score",
            "document",
        )
    )
