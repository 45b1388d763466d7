"""Detect benchmark contamination in training documents using winnowing fingerprints.

The fingerprint of an ``n``-word window is the minimum hash of its k-grams, where ``k`` is about half of ``n``.
Adjacent windows usually select the same k-gram, so a text has far fewer fingerprints than words. A fingerprint depends
only on its own window, which guarantees that texts sharing ``n`` consecutive words also share a fingerprint.

Documents are fingerprinted map-side and prefiltered against a bounded-size bitmap of benchmark fingerprints, so only
hits are shuffled. Each hit is expanded to the windows that selected it and joined to the benchmark windows on
fingerprint and words. Overlapping matches are then merged into maximal spans. A larger benchmark raises the bitmap's
false positive rate and sends more candidates to the join, but this never affects the result.

Benchmark items often share a preamble, as do the documents that quote it. To avoid join fan-out, benchmark windows are
deduplicated and carry a digest of their item set. Item IDs are resolved once per distinct combination of matched sets.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.llm.arrays import (
    combine,
    expand_ranges,
    run_bounds,
    sliding_window_argmin,
)
from ledgerloom.llm.batches import (
    Columns,
    map_batches,
    nested,
    columns_to_numpy,
    make_text_udf,
    text_chunk_slices,
)
from ledgerloom.llm.corpus import (
    TEXT_BYTES,
    TEXT_DIGEST,
    SPANS_OR_EMPTY,
    wrap_documents,
    merge_spans,
)
from ledgerloom.llm.words import Words, build_byte_classes, split_words
from ledgerloom.plans.scratch import ScratchSpace

WINDOW_WORDS = 10
# The bitmap uses about 2**11 bits per benchmark window, capped at 2**27 bits (16 MiB).
_BITMAP_SPARSITY = 11
_MAX_ADDRESS_BITS = 27
_WINDOW_KEY = ["fingerprint", "words"]
_WORD_BYTES = build_byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find the word spans that each row of ``docs`` shares with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the matched ``spans``, their sorted source ``item_ids`` and the text's ``digest``.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. Any ``window`` consecutive
    words of an item count as a match; shorter items must match in full. Texts are never truncated, and null or empty
    texts have no words and no matches. Every input row gets an output row, including duplicates and null IDs.
    Item IDs are deduplicated. Items with a null ID contribute spans but are omitted from ``item_ids``.
    Other columns are ignored regardless of name. Empty ``docs`` yields no rows; an empty ``benchmark`` yields no spans.
    """
    scratch = ScratchSpace(docs.sparkSession, "contamination", release_shuffles=True)
    item_windows, windows = _build_benchmark_index(benchmark, window, scratch)
    probed_docs, matches = _find_window_matches(docs, windows, window, scratch)
    item_sets = matches.groupBy("digest").agg(
        F.expr("sort_array(collect_set(item_set)) AS item_sets")
    )
    matched_spans = scratch.save(
        merge_spans(matches, "digest").join(item_sets, "digest"), replacing=matches
    )
    item_set_members = (
        item_windows.join(windows, _WINDOW_KEY).select("item_set", "item_id").distinct()
    )
    item_id_lookup = scratch.save(
        matched_spans.select("item_sets")
        .distinct()
        .selectExpr("*", "explode(item_sets) AS item_set")
        .join(item_set_members, "item_set")
        .groupBy("item_sets")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    scratch.discard(item_windows, windows)
    return probed_docs.join(
        matched_spans.join(item_id_lookup, "item_sets"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        f"{SPANS_OR_EMPTY} AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "digest",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would match, leaving other rows and all columns unchanged."""
    scratch = ScratchSpace(docs.sparkSession, "contamination", release_shuffles=True)
    item_windows, windows = _build_benchmark_index(benchmark, window, scratch)
    probed_docs, matches = _find_window_matches(docs, windows, window, scratch)
    contaminated_digests = scratch.save(matches.select("digest").distinct())
    scratch.discard(item_windows, windows, probed_docs, matches)
    wrapped_docs = wrap_documents(docs).withColumn("digest", F.expr(TEXT_DIGEST))
    return wrapped_docs.join(contaminated_digests, "digest", "left_anti").select(
        "document.*"
    )


def winnow(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window of ``size`` word hashes."""
    gram_size = (size + 1) // 2
    gram_hashes = word_hashes
    for offset in range(1, gram_size):
        gram_hashes = combine(gram_hashes[:-1], word_hashes[offset:])
    return gram_hashes[sliding_window_argmin(gram_hashes, size - gram_size + 1)].view(
        np.int64
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the per-item windows, and the distinct windows with a 128-bit ``item_set`` digest of their item IDs."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "item_id", "CAST(CAST(text AS STRING) AS BINARY) AS text"
    )
    schema = f"item_id {dict(items.dtypes)['item_id']}, size INT, fingerprint BIGINT, words BINARY"
    item_windows = scratch.save(
        map_batches(items, partial(_item_windows, window), schema).distinct()
    )
    digest_halves = (
        f"bit_xor(bigint(conv(substr(md5(string(item_id)), {start}, 16), 16, -10)))"
        for start in (1, 17)
    )
    item_set_expr = (
        f"unhex(md5(concat_ws(' ', {', '.join(digest_halves)}))) AS item_set"
    )
    return item_windows, scratch.save(
        item_windows.groupBy(*_WINDOW_KEY, "size").agg(F.expr(item_set_expr))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with ``digest`` and ``n_words``, and the matches against ``windows`` per distinct text."""
    count, sizes = windows.agg(*exprs("count(*)", "collect_set(size)")).first()
    probe_udf = make_text_udf(
        partial(
            _find_candidate_windows, _build_bitmap(windows, count), sizes or [window]
        ),
        "n_words BIGINT, candidates ARRAY<STRUCT<start: INT, fingerprint: BIGINT, words: BINARY>>",
    )
    probed_docs = scratch.save(
        wrap_documents(docs)
        .select(
            "doc_id",
            F.expr(TEXT_DIGEST).alias("digest"),
            probe_udf(F.expr(TEXT_BYTES)).alias("found"),
        )
        .select("doc_id", "digest", "found.*")
    )
    matches = (
        probed_docs.selectExpr("digest", "inline(candidates)")
        .distinct()
        .join(windows, _WINDOW_KEY)
    )
    return probed_docs, scratch.save(
        matches.selectExpr("digest", "item_set", "start", "start + size AS stop")
    )


def _words(texts: pa.Array) -> Words:
    return split_words(
        [text.lower() for text in texts.to_pylist()], _WORD_BYTES
    ).single_spaced()


def _item_windows(window: int, items: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in text_chunk_slices(items["text"]):
        words = _words(items["text"][chunk])
        hashes = words.hashes()
        text_indices = words.owners()
        sizes = np.minimum(words.counts(), window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts = words.windows(size)
            starts = starts[sizes[text_indices[starts]] == size]
            item_ids = items["item_id"][chunk].take(text_indices[starts])
            yield [
                item_ids,
                np.full(len(starts), size),
                winnow(hashes, size)[starts],
                words.phrases(starts, size),
            ]


def _build_bitmap(windows: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap with a bit set for each fingerprint, indexed by the fingerprint's low bits."""
    bitmap = np.zeros(
        1 << min(count.bit_length() + _BITMAP_SPARSITY, _MAX_ADDRESS_BITS) - 6, np.int64
    )
    slot_masks = windows.groupBy(
        F.expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1} AS slot")
    ).agg(F.expr("bit_or(shiftleft(1L, CAST(fingerprint & 63 AS INT))) AS bits"))
    slots, bits = columns_to_numpy(slot_masks.toArrow(), "slot", "bits")
    bitmap[slots] = bits
    return bitmap


def _find_candidate_windows(
    bitmap: np.ndarray, sizes: Sequence[int], texts: pa.Array
) -> Columns:
    """Return each text's word count and the windows whose fingerprints pass the bitmap prefilter."""
    words = _words(texts)
    hashes = words.hashes()
    candidate_windows = []
    for size in sizes:
        starts = words.windows(size)
        window_fingerprints = winnow(hashes, size)[starts]
        bounds = run_bounds(window_fingerprints)
        fingerprints = window_fingerprints[bounds[:-1]]
        hits = np.flatnonzero(
            (bitmap[(fingerprints >> 6) & len(bitmap) - 1] >> (fingerprints & 63)) & 1
            == 1
        )
        hit_windows = expand_ranges(bounds[hits], bounds[hits + 1] - bounds[hits])
        candidate_windows.append(
            np.stack(
                [
                    starts[hit_windows],
                    np.full(len(hit_windows), size),
                    window_fingerprints[hit_windows],
                ]
            )
        )
    candidate_windows = np.hstack(candidate_windows)
    starts, lengths, fingerprints = candidate_windows[
        :, np.argsort(candidate_windows[0])
    ]
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    candidates = nested(
        np.bincount(text_indices, minlength=len(texts)),
        start=starts - words.bounds[text_indices],
        fingerprint=fingerprints,
        words=pa.array(words.phrases(starts, lengths), pa.binary()),
    )
    return [words.counts(), candidates]
