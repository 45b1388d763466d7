"""Train a toxicity model on labelled documents by extending its insult lexicon and fitting its logistic regression.

Spark counts the toxic and clean examples that contain each word and stem. Terms associated with toxic examples are
selected greedily by significance, and the examples containing each selected term are then downweighted. This explains
away words that merely co-occur with real insults, such as those in near-duplicates of a single toxic text.

Candidates stay in Spark and are fetched to the driver in batches. They are re-ranked whenever a candidate outside the
batch could be the most significant, so every candidate is considered and the result is independent of the batch size.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.llm.abuse_grammar import INSULT, WORD
from ledgerloom.llm.arrays import run_bounds
from ledgerloom.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    columns_to_numpy,
    text_chunk_slices,
)
from ledgerloom.llm.corpus import VALID_TEXT, wrap_documents
from ledgerloom.llm.toxicity import (
    DEFAULT_MODEL,
    STEM_LENGTHS,
    STEM_WILDCARD,
    ToxicityModel,
    build_logistic_features,
    logistic,
    score_toxicity,
    iter_term_variants,
    tokenize,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.concurrency import repartition_for_parallelism
from ledgerloom.plans.scratch import ScratchSpace

MAX_EXAMPLES = 20_000
# Term selection thresholds: number of toxic examples, fraction of examples that are toxic, and log-likelihood ratio.
MIN_SUPPORT = 3
MIN_PRECISION = 0.5
MIN_SIGNIFICANCE = 7.0
# Decay factor applied to an example's weight for each known insult it contains.
UNEXPLAINED = 0.7
_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS = 50
_TERMS_PER_BATCH = 2048


class _CandidateBatch(NamedTuple):
    """A batch of fetched candidates, plus the maximum support per clean-example count among the unfetched ones."""

    terms: pa.Table
    undecided: np.ndarray
    other_support: np.ndarray
    other_clean: np.ndarray

    def significance(self, weights: np.ndarray, chance: float) -> np.ndarray:
        support = _weighted_support(self.terms["rows"], weights)
        return self.undecided * _log_likelihood_ratio(
            support, *columns_to_numpy(self.terms, "clean"), chance
        )

    def is_stale(self, weights: np.ndarray, chance: float) -> bool:
        """Return whether an unfetched candidate could be selected next.

        Weights only decrease, so its support at fetch time is an upper bound.
        """
        upper_bound = _log_likelihood_ratio(
            self.other_support, self.other_clean, chance
        ).max(initial=0)
        return (
            upper_bound >= MIN_SIGNIFICANCE
            and upper_bound >= self.significance(weights, chance).max()
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    prior: ToxicityModel = DEFAULT_MODEL,
) -> ToxicityModel:
    """Extend ``prior`` by training on the ``docs`` that have ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash, and identical texts are deduplicated. Null ids and
    labels are ignored. An id or text with conflicting labels is treated as toxic, and an id with multiple texts uses
    the first in sort order. Returns ``prior`` unchanged unless both classes are present.
    """
    sampled_labels = (
        labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(toxic AS INT) > 0 AS toxic"
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_texts = (
        wrap_documents(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.expr(f"min({VALID_TEXT}) AS text"))
    )
    scratch = ScratchSpace(docs.sparkSession, "toxicity", release_shuffles=True)
    deduplicated = labelled_texts.groupBy("text").agg(
        *exprs("max(toxic) AS toxic", "min(doc_id) AS doc_id")
    )
    examples = scratch.save(repartition_for_parallelism(deduplicated, "doc_id"))
    model = prior
    doc_ids, toxic, evidence, n_words = _score_examples(examples, prior)
    if toxic.any() and not toxic.all():
        candidates = _build_candidate_terms(examples, doc_ids[toxic], prior, scratch)
        insults = _learn_insult_terms(
            candidates, evidence[toxic], n_words[toxic], n_words[~toxic].sum()
        )
        scratch.discard(candidates)
        model = prior._replace(lexicon={**insults, **prior.lexicon})
        _, toxic, evidence, n_words = _score_examples(examples, model)
        model = model._replace(
            coefficients=_fit_logistic_regression(
                build_logistic_features(evidence, n_words), toxic, prior.coefficients
            )
        )
    scratch.discard(examples)
    return model


def _score_examples(examples: DataFrame, model: ToxicityModel) -> list[np.ndarray]:
    scored = score_toxicity(examples, model).select(
        "doc_id", "document.toxic", "evidence", "n_words"
    )
    return columns_to_numpy(
        scored.toArrow().sort_by("doc_id"), "doc_id", "toxic", "evidence", "n_words"
    )


def _iter_term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each term variant, yield the distinct terms and the deduplicated (text row, term index) pairs."""
    tokens = tokenize(texts)
    is_word = tokens.symbols == WORD
    rows, form_indices = _distinct_pairs(tokens.owners[is_word], tokens.codes[is_word])
    for variant in iter_term_variants(tokens.forms):
        encoded = variant.dictionary_encode()
        term_indices = encoded.indices.fill_null(-1).to_numpy()[form_indices]
        yield encoded.dictionary, *_distinct_pairs(
            rows[term_indices >= 0], term_indices[term_indices >= 0]
        )


def _distinct_pairs(
    rows: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(rows << 32 | indices)
    keys = keys[run_bounds(keys)[:-1]]
    return keys >> 32, keys & 0xFFFFFFFF


def _count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in text_chunk_slices(batch["text"], 32 * CHUNK_BYTES):
        (toxic,) = columns_to_numpy(batch[chunk], "toxic")
        for terms, rows, term_indices in _iter_term_occurrences(batch["text"][chunk]):
            yield [
                terms,
                *(
                    np.bincount(term_indices[mask[rows]], minlength=len(terms))
                    for mask in (toxic, ~toxic)
                ),
            ]


def _map_terms_to_rows(
    toxic_ids: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for chunk in text_chunk_slices(batch["text"]):
        toxic_rows = np.searchsorted(
            toxic_ids, *columns_to_numpy(batch[chunk], "doc_id")
        )
        for terms, rows, term_indices in _iter_term_occurrences(batch["text"][chunk]):
            yield [terms.take(term_indices), toxic_rows[rows]]


def _build_candidate_terms(
    examples: DataFrame,
    toxic_ids: np.ndarray,
    prior: ToxicityModel,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each new ``term`` associated with toxic examples, with its counts and its ``rows`` in the sorted ``toxic_ids``."""
    counts = scratch.save(
        map_batches(examples, _count_terms, "term STRING, toxic BIGINT, clean BIGINT")
        .groupBy("term")
        .agg(*exprs("sum(toxic) AS toxic", "sum(clean) AS clean"))
        .filter(
            f"toxic >= {MIN_SUPPORT} AND toxic >= {MIN_PRECISION} * (toxic + clean)"
        )
    )
    term_rows = map_batches(
        examples.filter("toxic"),
        partial(_map_terms_to_rows, toxic_ids),
        "term STRING, row INT",
    )
    candidates = (
        lookup(term_rows, _filter_new_terms(counts, prior), ["term"])
        .groupBy("term", "toxic", "clean")
        .agg(
            *exprs(
                "sort_array(collect_list(row)) AS rows",
                "toxic * toxic / (toxic + clean) AS leaning",
            )
        )
    )
    return scratch.save(candidates, replacing=counts)


def _learn_insult_terms(
    candidates: DataFrame, evidence: np.ndarray, n_words: np.ndarray, n_clean_words: int
) -> dict[str, tuple[int, float]]:
    """Greedily select insult terms and return their lexicon entries. Terms common in clean examples get lower weights."""
    weights = UNEXPLAINED**evidence
    batch = None
    selected = {}
    while True:
        base_rate = (weights @ n_words + 1) / (weights @ n_words + n_clean_words + 2)
        if batch is None or batch.is_stale(weights, base_rate):
            batch = _fetch_top_candidates(
                _exclude_terms(candidates, selected), weights, base_rate
            )
        significance = batch.significance(weights, base_rate)
        if significance.max(initial=0) < MIN_SIGNIFICANCE:
            return selected
        best_index = significance.argmax()
        (best,) = batch.terms.slice(best_index, 1).to_pylist()
        if not any(
            _stem_matches(term, best["term"]) or _stem_matches(best["term"], term)
            for term in selected
        ):
            weights[best["rows"]] *= UNEXPLAINED
        selected[best["term"]] = (
            INSULT,
            (best["toxic"] / (best["toxic"] + best["clean"] + 1)) ** 2,
        )
        batch.undecided[best_index] = False


def _fetch_top_candidates(
    candidates: DataFrame, weights: np.ndarray, chance: float
) -> _CandidateBatch:
    """Fetch the most significant candidates under the current weights, sorted in tie-breaking order."""
    schema = f"{candidates.schema.toDDL()}, support DOUBLE, significance DOUBLE"
    scored = map_batches(
        candidates, partial(_rescore_candidates, weights, chance), schema
    )
    terms = (
        scored.orderBy(F.desc("significance"), F.desc("leaning"), "term")
        .limit(_TERMS_PER_BATCH)
        .toArrow()
    )
    bounds = np.empty((2, 0))
    if len(terms) == _TERMS_PER_BATCH:
        unfetched = (
            _exclude_terms(scored, terms["term"].to_pylist())
            .groupBy("clean")
            .agg(F.expr("max(support) AS support"))
        )
        bounds = columns_to_numpy(unfetched.toArrow(), "support", "clean")
    return _CandidateBatch(
        terms.sort_by([("leaning", "descending"), ("term", "ascending")]),
        np.ones(len(terms), bool),
        *bounds,
    )


def _rescore_candidates(
    weights: np.ndarray, chance: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    support = _weighted_support(batch["rows"], weights)
    yield [
        *batch.columns,
        support,
        _log_likelihood_ratio(support, *columns_to_numpy(batch, "clean"), chance),
    ]


def _weighted_support(
    rows: pa.Array | pa.ChunkedArray, weights: np.ndarray
) -> np.ndarray:
    """Sum the example weights for each list of row indices."""
    return np.bincount(
        pc.list_parent_indices(rows).to_numpy(),
        weights[pc.list_flatten(rows).to_numpy()],
        len(rows),
    )


def _exclude_terms(df: DataFrame, terms: Iterable[str]) -> DataFrame:
    # Pass all terms as a single JSON literal, because each literal costs several JVM calls.
    term_col = F.explode(
        F.from_json(F.lit(json.dumps(list(terms))), "ARRAY<STRING>")
    ).alias("term")
    return df.join(
        F.broadcast(df.sparkSession.range(0, 1, 1, 1).select(term_col)),
        "term",
        "left_anti",
    )


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(STEM_WILDCARD) and term.startswith(
        stem.removesuffix(STEM_WILDCARD)
    )


def _filter_new_terms(counts: DataFrame, prior: ToxicityModel) -> DataFrame:
    """Drop terms already in ``prior`` and stems whose support comes mostly from one word (e.g. "path" from "pathetic")."""
    stem_exprs = ", ".join(
        f"concat(left(term, {length}), '{STEM_WILDCARD}')" for length in STEM_LENGTHS
    )
    word_stems = counts.filter(~F.col("term").endswith(STEM_WILDCARD)).selectExpr(
        f"explode(array({stem_exprs})) AS term", "toxic"
    )
    max_word_support = word_stems.groupBy("term").agg(
        F.expr("max(toxic) AS of_one_word")
    )
    filtered = lookup(counts, max_word_support, ["term"], "left").filter(
        "2 * coalesce(of_one_word, 0) <= toxic"
    )
    return _exclude_terms(filtered.drop("of_one_word"), prior.lexicon)


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, chance: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed rate against the base rate ``chance``, or 0 if it is not higher."""
    rate = np.clip(positives / (positives + negatives + 1e-9), chance, 1 - 1e-9)
    return positives * np.log(rate / chance) + negatives * np.log(
        (1 - rate) / (1 - chance)
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards ``prior`` for stability on small samples."""
    coefficients = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(features @ coefficients)
        gradient = features.T @ (labels - probabilities) + _PRIOR_STRENGTH * (
            prior - coefficients
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(2 * np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
