"""Passage-level deduplication: remove passages that occur in an earlier document, using ``recompression`` symbols.

1. Deduplicate identical texts.
2. Recompress each text and shuffle its window cores by core ID. Duplicate windows always have the same core, so the
   cores shared between texts yield a candidate set that includes every duplicate and excludes most of the corpus.
3. Verify the candidate windows with a 128-bit digest of their words, which also identifies the first document that
   contains each window.

Within a block of texts, only one row per core or window keeps the original shuffle key. Occurrences in later
documents are already known to be duplicates, so their keys are salted, and repeats of a window within one text are
collapsed into the row of its first occurrence. This prevents hot keys, even for a passage found in a third of all
documents or a line repeated throughout entire texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import over_clause
from ledgerloom.llm.arrays import expand_ranges, counts_to_offsets, run_bounds, mix64
from ledgerloom.llm.batches import (
    Columns,
    map_batches,
    nested,
    columns_to_numpy,
    make_text_udf,
    text_chunk_slices,
    unnest,
)
from ledgerloom.llm.corpus import (
    TEXT_BYTES,
    TEXT_DIGEST,
    SPANS_TYPE,
    distinct_texts,
    wrap_documents,
    merge_spans,
)
from ledgerloom.llm.recompression import compute_window_core_ids
from ledgerloom.llm.words import split_words
from ledgerloom.plans.scratch import ScratchSpace

WINDOW_WORDS = 13
# Bytes of text per block. A block's windows are sorted together, which takes about 20x this size in memory.
_BLOCK_BYTES = 4 << 20
_FULL_TEXT_SPANS = f"array(named_struct('start', 0, 'stop', {2**31 - 1}))"


def find_duplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_spacing: bool = True
) -> DataFrame:
    """Find the passages of each document that also occur in an earlier document.

    Returns one row per input row with ``doc_id``, ``n_words``, the word ``spans`` to remove, the remaining
    ``kept_text``, and the original ``document``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller ID.
    Words are split on ASCII whitespace and compared exactly against the input texts, without normalization or
    truncation. The remaining words keep their spacing, or are joined by single spaces if ``keep_spacing`` is false.

    A null or blank text has no words. Rows with the same ID, including duplicate rows, are not deduplicated against
    each other. Rows with a null ID are excluded from matching. Other columns are passed through regardless of their
    names, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    scratch = ScratchSpace(docs.sparkSession, "passages", release_shuffles=True)
    documents = wrap_documents(docs)
    texts = scratch.save(distinct_texts(documents.filter("doc_id IS NOT NULL")))

    cores = map_batches(
        texts.select("text_id", "text"),
        partial(_compute_window_cores, window),
        "core BIGINT, shared BOOLEAN, text_id BIGINT, start INT, stop INT",
    )
    shared_cores = cores.withColumn(
        "shared", F.expr(f"shared OR count(*) {over_clause(['core'])} > 1")
    ).filter("shared")
    candidate_spans = scratch.save(merge_spans(shared_cores, "text_id"))
    # Materialize the join first so that its shuffle files and those of the windows are never on disk at the same time.
    texts = scratch.save(
        texts.join(candidate_spans, "text_id", "left"), replacing=texts
    )

    windows = map_batches(
        texts.filter("spans IS NOT NULL").select(
            "text_id", "first_id", "text", "spans"
        ),
        partial(_compute_window_digests, window),
        "high BIGINT, low BIGINT, repeated BOOLEAN, first_id BIGINT, text_id BIGINT, start INT, again ARRAY<INT>",
    )
    duplicate_windows = (
        windows.withColumn(
            "repeated",
            F.expr(
                f"repeated OR min(first_id) {over_clause(['high', 'low'])} < first_id"
            ),
        )
        .filter("repeated")
        .selectExpr(
            "text_id",
            "explode(coalesce(array_prepend(again, start), array(start))) AS start",
        )
        .selectExpr("text_id", "start", f"start + {window} AS stop")
    )
    spans_by_digest = scratch.save(
        texts.drop("spans")
        .join(merge_spans(duplicate_windows, "text_id"), "text_id", "left")
        .filter("copies > 1 OR spans IS NOT NULL")
        .select("digest", "first_id", "spans")
    )
    scratch.discard(texts, candidate_spans)

    remove_spans_udf = make_text_udf(
        partial(_remove_spans, window, keep_spacing),
        f"n_words BIGINT, spans {SPANS_TYPE}, kept BINARY",
    )
    spans = F.expr(
        f"CASE WHEN doc_id = first_id THEN spans WHEN doc_id > first_id THEN {_FULL_TEXT_SPANS} END"
    )
    return (
        documents.withColumn("digest", F.expr(TEXT_DIGEST))
        .join(spans_by_digest, "digest", "left")
        .select(
            "doc_id",
            remove_spans_udf(F.expr(TEXT_BYTES), spans).alias("result"),
            "document",
        )
        .selectExpr(
            "doc_id",
            "result.n_words",
            "result.spans",
            "CAST(result.kept AS STRING) AS kept_text",
            "document",
        )
    )


def drop_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by ``find_duplicate_passages`` from ``text`` and update ``n_chars`` if present.

    Rows whose words are all removed are dropped. Rows with nothing to remove, including null and blank texts, are
    returned unchanged.
    """
    column_types = dict(docs.dtypes)
    document = F.col("document")
    for name, value in (
        ("text", F.col("kept_text")),
        ("n_chars", F.length("kept_text")),
    ):
        if column_types.get(name) in ("string", "int", "bigint"):
            updated = F.when(
                F.size("spans") > 0, value.cast(column_types[name])
            ).otherwise(F.col("document")[name])
            document = document.withField(name, updated)
    # Drop rows with inline(): a filter would be pushed below the projection and evaluate the UDF twice per text.
    should_keep = F.expr("size(spans) = 0 OR kept_text != ''")
    return find_duplicate_passages(docs, window).select(
        F.inline(F.when(should_keep, F.array(document)))
    )


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for rows in text_chunk_slices(batch["text"], _BLOCK_BYTES))


def _compute_window_cores(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Emit one row per run of consecutive windows with the same core."""
    for block in _split_into_blocks(batch):
        cores, text_indices, starts, stops = np.hstack(
            [
                _compute_block_cores(window, block, rows)
                for rows in text_chunk_slices(block["text"])
            ]
        )
        (text_ids,), row_indices = columns_to_numpy(block, "text_id"), np.arange(
            len(cores)
        )
        first_indices, last_indices = _min_or_max_id_by_key(
            row_indices, [cores], np.minimum, np.maximum
        )
        yield [
            _salt_keys(cores, row_indices > first_indices),
            first_indices < last_indices,
            text_ids[text_indices],
            starts,
            stops,
        ]


def _compute_block_cores(window: int, block: pa.RecordBatch, rows: slice) -> np.ndarray:
    words = split_words(block["text"][rows].to_pylist())
    window_starts = words.windows(window)
    text_indices = words.owners()[window_starts]
    core_ids = compute_window_core_ids(words.hashes(), window_starts, window)
    bounds = run_bounds(core_ids, text_indices)
    run_starts = bounds[:-1]
    starts = window_starts[run_starts] - words.bounds[text_indices[run_starts]]
    cores = mix64(core_ids[run_starts]).view(np.int64)
    return np.stack(
        [cores, rows.start + text_indices[run_starts], starts, starts + np.diff(bounds)]
    )


def _compute_window_digests(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Emit one row per distinct window starting in a text's ``spans``, with its later start positions in ``again``."""
    for block in _split_into_blocks(batch):
        high, low, text_indices, starts = np.hstack(
            [
                _compute_block_digests(window, block, rows)
                for rows in text_chunk_slices(block["text"])
            ]
        )
        is_first, duplicate_starts = _group_duplicate_starts(
            [high + text_indices, low, text_indices], starts
        )
        high, low, text_indices, starts = (
            column[is_first] for column in (high, low, text_indices, starts)
        )
        text_ids, doc_ids = (
            column[text_indices]
            for column in columns_to_numpy(block, "text_id", "first_id")
        )
        is_duplicate = (
            doc_ids > _min_or_max_id_by_key(doc_ids, [high, low], np.minimum)[0]
        )
        yield [
            _salt_keys(high, is_duplicate),
            low,
            is_duplicate,
            doc_ids,
            text_ids,
            starts,
            duplicate_starts,
        ]


def _compute_block_digests(
    window: int, block: pa.RecordBatch, rows: slice
) -> np.ndarray:
    words = split_words(block["text"][rows].to_pylist()).single_spaced()
    text_indices, starts, stops = unnest(block["spans"][rows])
    text_indices = np.repeat(text_indices, stops - starts)
    starts = expand_ranges(starts, stops - starts)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            words.phrases(words.bounds[text_indices] + starts, window),
        )
    )
    return np.vstack(
        [
            np.frombuffer(digests, np.int64).reshape(-1, 2).T,
            rows.start + text_indices,
            starts,
        ]
    )


def _group_duplicate_starts(
    keys: list[np.ndarray], starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the first row per key and, for each such row, the ``starts`` of its duplicates (null if none)."""
    row_indices = np.arange(len(starts))
    (first_indices,) = _min_or_max_id_by_key(row_indices, keys, np.minimum)
    is_first = first_indices == row_indices
    duplicate_indices = row_indices[~is_first][
        np.argsort(first_indices[~is_first], kind="stable")
    ]
    counts = np.bincount(first_indices[duplicate_indices], minlength=len(row_indices))[
        is_first
    ]
    offsets = counts_to_offsets(counts).astype(np.int32)
    values = starts[duplicate_indices].astype(np.int32)
    return is_first, pa.ListArray.from_arrays(
        offsets, values, mask=pa.array(counts == 0)
    )


def _min_or_max_id_by_key(
    ids: np.ndarray, keys: list[np.ndarray], *reducers: np.ufunc
) -> np.ndarray:
    """For each reducer, return every row's minimum or maximum ID among the rows with the same keys."""
    order = np.argsort(keys[0])
    bounds = run_bounds(*(key[order] for key in keys))
    results = np.empty((len(reducers), len(order)), np.int64)
    for result, reducer in zip(results, reducers):
        result[order] = np.repeat(
            reducer.reduceat(ids[order], bounds[:-1]), np.diff(bounds)
        )
    return results


def _salt_keys(keys: np.ndarray, should_salt: np.ndarray) -> np.ndarray:
    return keys + should_salt * np.arange(1, len(keys) + 1)


def _remove_spans(
    window: int, keep_spacing: bool, texts: pa.Array, spans: pa.Array
) -> Columns:
    """Return each text's word count, its spans clipped to that count, and the text with those spans removed."""
    kept_texts = texts.to_pylist()
    words = (
        split_words(kept_texts)
        if keep_spacing
        else split_words(kept_texts).single_spaced()
    )
    word_counts = words.counts()
    text_indices, starts, stops = unnest(spans)
    has_full_window = word_counts[text_indices] >= window
    text_indices, starts, stops = (
        text_indices[has_full_window],
        starts[has_full_window],
        np.minimum(stops, word_counts[text_indices])[has_full_window],
    )

    word_offsets = np.append(words.starts, len(words.data))
    span_offsets = (
        word_offsets[
            words.bounds[text_indices, None] + np.column_stack((starts, stops))
        ]
        .ravel()
        .tolist()
    )
    span_counts = np.bincount(text_indices, minlength=len(kept_texts))
    for row, (low, high) in enumerate(
        pairwise([0, *np.cumsum(2 * span_counts).tolist()])
    ):
        if high > low or not keep_spacing:
            kept_bounds = [
                word_offsets[words.bounds[row]],
                *span_offsets[low:high],
                word_offsets[words.bounds[row + 1]],
            ]
            kept_texts[row] = b"".join(
                words.data[start:stop]
                for start, stop in zip(kept_bounds[::2], kept_bounds[1::2])
            ).rstrip()
    return [word_counts, nested(span_counts, start=starts, stop=stops), kept_texts]
