"""Toxicity scoring based on the clauses matched by ``abuse_grammar``.

A lexicon maps each word to a class and a weight, falling back to the word's longest known stem. The composed transducer
consumes those classes and scores each clause. A logistic regression converts the total score and its density into a
probability. The default model supports English, French, German and Spanish; ``toxicity_training`` learns additional
insult terms and fits the regression from labelled data.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.abuse_grammar import (
    ATTACK,
    CLOSE,
    DOOM,
    EVERYDAY_HARM,
    FINAL_HARM,
    GRAMMAR,
    HARM,
    NUM_INPUT_SYMBOLS,
    INSULT,
    LANGUAGES,
    LINE,
    PAUSE,
    QUOTE,
    RETRACT,
    STOP,
    WORD,
)
from ledgerloom.llm.batches import Columns, nested, make_text_udf
from ledgerloom.llm.corpus import VALID_TEXT, wrap_documents
from ledgerloom.llm.transducers import ArcTable
from ledgerloom.llm.words import build_byte_classes, split_words

THRESHOLD = 0.5
# A term is either a whole word or a stem of one of these lengths followed by the wildcard.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_WILDCARD = "*"

# Smoothing added to every word count, so that a low-scoring clause does not inflate the density of a very short text.
_ASSUMED_WORDS = 50
_TOKEN_BYTES = build_byte_classes(
    rb"[0-9a-z'\x80-\xFF]", rb'"', rb"[,;:()]", rb"[.!?]", rb"\n"
)
_TOKEN_SYMBOLS = np.array([WORD, WORD, QUOTE, PAUSE, STOP, LINE])[list(_TOKEN_BYTES)]
# Map typographic punctuation to ASCII, expand "'ll" to "will", and remove apostrophes that are not inside a word.
_NORMALIZATION_RULES = (
    ("[“”„«»]", '"'),
    ("[‘’]", "'"),
    ("[…。！？]", "."),
    ("[–—、，]", ","),
    (r"[^\x00-\x7F\pL\pM\pN]", " "),
    (r"'ll\b", " will"),
    (r"'+([^a-z]|$)", r" \1"),
    (r"(^|[^a-z])'+", r"\1 "),
)


class ToxicityModel(NamedTuple):
    """A lexicon mapping each term to its class and weight, and the coefficients for ``build_logistic_features``."""

    lexicon: Mapping[str, tuple[int, float]]
    coefficients: tuple[float, ...]


DEFAULT_MODEL = ToxicityModel(
    {
        word: (symbol, 1.0)
        for language in LANGUAGES
        for symbol, words in language.items()
        for word in words.split()
    },
    (-2.6, 2.0, 0.4),
)


class Tokens(NamedTuple):
    """Lowercased words and punctuation. Token ``i`` is ``forms[codes[i]]``, and ``bounds`` holds each text's token offsets."""

    forms: pa.Array
    codes: np.ndarray
    symbols: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Normalize and tokenize valid UTF-8 texts. Every word is assigned the symbol ``WORD``."""
    normalized = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    tokens = split_words(normalized.cast(pa.binary()).to_pylist(), _TOKEN_BYTES)
    encoded = tokens.strings().dictionary_encode()
    symbols = _TOKEN_SYMBOLS[np.frombuffer(tokens.data, np.uint8)[tokens.starts]]
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        symbols,
        tokens.owners(),
        tokens.bounds,
    )


def iter_term_variants(forms: pa.Array) -> Iterator[pa.Array]:
    """Yield the terms each form can match, from shortest stem to full form. A stem is null unless it is a proper prefix."""
    lengths = pc.utf8_length(forms)
    for length in STEM_LENGTHS:
        longer_forms = pc.if_else(pc.greater(lengths, length), forms, None)
        yield pc.utf8_replace_slice(longer_forms, length, 2**31 - 1, STEM_WILDCARD)
    yield forms


def build_logistic_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, ``log1p`` of the total clause score, and ``log1p`` of that score per 100 words."""
    density = 100 * evidence / (n_words + _ASSUMED_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2


def score_toxicity(docs: DataFrame, model: ToxicityModel = DEFAULT_MODEL) -> DataFrame:
    """Score the toxicity of each row.

    Returns ``doc_id``, a ``score`` from 0 to 1, ``n_words``, the matched ``clauses`` with their token positions and
    scores, the total clause score as ``evidence``, and the original ``document``.

    The score depends only on the text, which is never truncated, so identical texts get the same score. Null or empty
    text has no clauses and scores the same as clean text. Duplicate rows and rows with null ids are scored normally,
    and other columns are passed through regardless of their names. Empty input returns no rows.
    """
    score_udf = make_text_udf(
        partial(_score_batch, model, ArcTable(GRAMMAR, NUM_INPUT_SYMBOLS)),
        "score DOUBLE, n_words BIGINT, clauses ARRAY<STRUCT<start: INT, stop: INT, score: DOUBLE>>, evidence DOUBLE",
    )
    return (
        wrap_documents(docs)
        .withColumn("result", score_udf(F.expr(VALID_TEXT)))
        .select("doc_id", "result.*", "document")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = DEFAULT_MODEL, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    return (
        score_toxicity(docs, model)
        .filter(F.col("score") < threshold)
        .select("document.*")
    )


def _score_batch(model: ToxicityModel, arcs: ArcTable, texts: pa.Array) -> Columns:
    tokens = tokenize(texts)
    symbols, weights = _classify_tokens(model.lexicon, tokens)
    # The grammar cannot emit an attack without one of these symbols, so skip the transducer for all other texts.
    candidate_rows = np.unique(
        tokens.owners[np.isin(symbols, (INSULT, HARM, EVERYDAY_HARM, FINAL_HARM, DOOM))]
    )
    matches = []
    for row in candidate_rows.tolist():
        token_slice = slice(*tokens.bounds[row : row + 2])
        matches += [
            (row, *clause)
            for clause in _iter_toxic_clauses(
                arcs, symbols[token_slice].tolist(), weights[token_slice]
            )
        ]
    *positions, scores = np.array(matches).reshape(-1, 4).T
    rows, starts, stops = np.array(positions, np.int64)
    evidence = np.bincount(rows, scores, len(texts))
    n_words = np.bincount(tokens.owners[tokens.symbols == WORD], minlength=len(texts))
    clauses = nested(
        np.bincount(rows, minlength=len(texts)), start=starts, stop=stops, score=scores
    )
    return [
        logistic(build_logistic_features(evidence, n_words) @ model.coefficients),
        n_words,
        clauses,
        evidence,
    ]


def _classify_tokens(
    lexicon: Mapping[str, tuple[int, float]], tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and weight of each token, using its most specific lexicon match."""
    terms = pa.array(list(lexicon), tokens.forms.type)
    term_indices = pa.nulls(len(tokens.forms), pa.int32())
    for variant in iter_term_variants(tokens.forms):
        term_indices = pc.coalesce(pc.index_in(variant, terms), term_indices)
    term_indices = term_indices.fill_null(len(terms)).to_numpy()[tokens.codes]
    symbols, weights = map(np.array, zip(*lexicon.values(), (WORD, 1.0)))
    return (
        np.where(tokens.symbols == WORD, symbols[term_indices], tokens.symbols),
        weights[term_indices],
    )


def _iter_toxic_clauses(
    arcs: ArcTable, symbols: list[int], weights: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Run the transducer over one text and yield ``(start, stop, score)`` for each clause that contains an attack."""
    state, start, attack_scores = 0, 0, []
    for position, symbol in enumerate([*symbols, LINE]):
        state, output_symbol, weight = arcs[state][symbol]
        if output_symbol < ATTACK:
            continue
        if output_symbol == ATTACK:
            attack_scores.append(weight * weights[position])
        elif output_symbol == RETRACT:
            attack_scores.pop()
        elif output_symbol == CLOSE:
            if attack_scores:
                yield start, position, sum(attack_scores) * weight
            start, attack_scores = position + 1, []
