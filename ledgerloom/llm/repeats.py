"""Find long exact repeated byte sequences using a distributed suffix array.

Each suffix has an *anchor*: a long, content-defined substring of its first ``min_length`` bytes. Suffixes with a common
prefix of ``min_length`` bytes have the same anchor, so every LCP interval of that depth lies within one *bucket* of
suffixes with equal anchors. Consecutive suffixes usually share an anchor and are shuffled as a single *segment*.

1. Deduplicate the texts and count segments per bucket. Drop single-segment buckets, which cannot contain a repeat.
2. Drop buckets whose segments all have the same left context, since no maximal repeat can start there.
3. Extract the remaining suffixes up to the longest possible repeat, and find maximal repeats with ``suffix_array``.

An oversized bucket (flagged ``crowded``), e.g. for a passage found in a third of all documents, is never collected into
one task. Its excerpts are deduplicated and counted by content hash (``shape``), Spark sorts their suffixes, and the same
stack scan runs on each sorted block. Intervals that span blocks are merged from per-block summaries, so both paths find
the same repeats.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.llm.arrays import (
    counts_to_offsets,
    run_bounds,
    mix64,
    sliding_window_argmin,
    xxh64,
)
from ledgerloom.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    nested,
    columns_to_numpy,
    make_text_udf,
    chunk_slices,
    text_chunk_slices,
    unnest,
)
from ledgerloom.llm.corpus import (
    TEXT_BYTES,
    TEXT_DIGEST,
    SPANS_OR_EMPTY,
    distinct_texts,
    wrap_documents,
    merge_spans,
)
from ledgerloom.llm.suffix_array import LEFT_DIVERSE, Piece, scan_block, scan_bucket
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import top_k
from ledgerloom.plans.scratch import ScratchSpace

MIN_LENGTH = 400
BUCKET_BYTES = 32 << 20
# Minimum size estimate per segment, which also caps the number of segments in a bucket.
_SEGMENT_BYTES = 8 << 10
_SUFFIXES_PER_CHUNK = 1 << 15
_SPANS_PER_BATCH = 10_000
_BLOCK_BYTES = 4 << 20
_BYTES_PER_SORT_PARTITION = 128 << 20
# Range partitioning samples 300 keys per partition on the driver. The keys are entire suffixes, so cap the partitions.
_MAX_RANGE_PARTITIONS = 1024


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal repeated ``spans``, ``kept`` bytes and original ``document``.

    A byte of the UTF-8 text is repeated if it is part of a ``min_length``-byte substring that also occurs at another
    position, in the same text or a different one. All occurrences are removed, including the first, and a span
    boundary may split a multi-byte character. Texts are never truncated, and null text is treated as empty. IDs are
    ignored: duplicate rows count as repeats of each other, and rows with a null ID are processed normally. Other
    columns are passed through regardless of their names. Empty input returns no rows. ``bucket_bytes`` limits memory
    per task and does not affect the result.

    Only byte coverage is needed, so each segment of an oversized bucket is treated as the start of a new repeat. This
    keeps the work linear when full repeats would nest quadratically, as in a text of one repeated character.
    """
    scratch = ScratchSpace(docs.sparkSession, "repeats", release_shuffles=True)
    documents = wrap_documents(docs)
    texts = scratch.save(distinct_texts(documents))
    excerpts = _build_excerpts(texts, min_length, bucket_bytes, scratch, whole=False)

    small_bucket_spans = map_batches(
        _group_small_buckets(excerpts),
        partial(_find_covered_spans, min_length),
        "text_id BIGINT, start INT, stop INT",
    )
    oversized_excerpts = _select_oversized_excerpts(excerpts)
    # A segment is shorter than a repeat, so its suffixes cover a contiguous range, even across consecutive copies.
    covered_ranges = (
        _find_oversized_bucket_repeats(oversized_excerpts, min_length, scratch)
        .groupBy("shape")
        .agg(*exprs("min(shift) AS low", "max(shift + length) AS high"))
    )
    oversized_bucket_spans = lookup(
        oversized_excerpts, covered_ranges, ["shape"]
    ).selectExpr(
        "text_id",
        "start + low AS start",
        "start + (times - 1) * suffixes + high AS stop",
    )
    spans = scratch.save(
        texts.join(
            merge_spans(small_bucket_spans.union(oversized_bucket_spans), "text_id"),
            "text_id",
        ).select("digest", "spans")
    )
    scratch.discard(texts, excerpts)

    remove_spans_udf = make_text_udf(_remove_spans, "kept BINARY")
    return (
        documents.withColumn("digest", F.expr(TEXT_DIGEST))
        .join(spans, "digest", "left")
        .selectExpr(
            "doc_id", f"{TEXT_BYTES} AS text", f"{SPANS_OR_EMPTY} AS spans", "document"
        )
        .withColumn("result", remove_spans_udf("text", "spans"))
        .selectExpr(
            "doc_id",
            "CAST(length(text) AS BIGINT) AS n_bytes",
            "spans",
            "result.kept",
            "document",
        )
    )


def find_maximal_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``repeat_id`` (the content MD5), ``length``, ``doc_id`` and ``start`` for each maximal repeat occurrence.

    A maximal repeat has at least ``min_length`` bytes and cannot be extended in either direction without losing an
    occurrence. ``bucket_bytes`` does not affect the result. Nulls, duplicate rows and other columns are handled as in
    ``find_repeated_spans``. Prefer that function if only byte coverage is needed: with many near-duplicates, repeats
    nest and their occurrences far outnumber the documents.
    """
    scratch = ScratchSpace(docs.sparkSession, "repeats", release_shuffles=True)
    documents = wrap_documents(docs)
    texts = scratch.save(distinct_texts(documents))
    excerpts = _build_excerpts(texts, min_length, bucket_bytes, scratch, whole=True)

    small_bucket_occurrences = map_batches(
        _group_small_buckets(excerpts),
        partial(_find_repeat_occurrences, min_length),
        "repeat_id STRING, length INT, text_id BIGINT, start INT",
    )
    oversized_excerpts = _select_oversized_excerpts(excerpts)
    repeats_by_excerpt = (
        _find_oversized_bucket_repeats(oversized_excerpts, min_length, scratch)
        .groupBy("shape")
        .agg(
            F.expr(
                "collect_set(struct(lower(hex(md5)) AS repeat_id, length, shift)) AS repeats"
            )
        )
    )
    oversized_bucket_occurrences = (
        lookup(oversized_excerpts, repeats_by_excerpt, ["shape"])
        .selectExpr("text_id", "start", "inline(repeats)")
        .selectExpr("repeat_id", "length", "text_id", "start + shift")
    )
    return (
        small_bucket_occurrences.union(oversized_bucket_occurrences)
        .join(texts.select("text_id", "digest"), "text_id")
        .join(documents.selectExpr("doc_id", f"{TEXT_DIGEST} AS digest"), "digest")
        .select("repeat_id", "length", "doc_id", "start")
    )


def _build_excerpts(
    texts: DataFrame,
    min_length: int,
    bucket_bytes: int,
    scratch: ScratchSpace,
    whole: bool,
) -> DataFrame:
    """Return the segments in which a repeat may start, along with their bytes.

    If ``whole`` is false, every segment of an oversized bucket is treated as a possible start.
    """
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")
    flagged_texts = texts.selectExpr("text_id", "copies > 1 AS copied", "text")
    segments = scratch.save(
        map_batches(
            flagged_texts,
            partial(_split_into_segments, min_length),
            "bucket BIGINT, context BIGINT, text_id BIGINT, copied BOOLEAN, start INT, suffixes INT, lead INT, size INT",
        )
    )
    bucket_size_expr = f"sum(greatest(size - start, {_SEGMENT_BYTES}))"
    buckets = scratch.save(
        segments.groupBy("bucket")
        .agg(
            *exprs(
                "sum(if(copied, 2, 1)) AS members",
                f"{bucket_size_expr} > {bucket_bytes} AS crowded",
            )
        )
        .filter("members > 1")
        .select("bucket", "crowded")
    )
    shared_segments = scratch.save(segments.join(buckets, "bucket"))
    scratch.discard(segments, buckets)

    segments_with_reach = scratch.save(
        _add_segment_reach(
            shared_segments if whole else shared_segments.filter("NOT crowded"),
            min_length,
        )
    )
    bucket_depths = scratch.save(_compute_bucket_depths(segments_with_reach))
    columns = ["bucket", "crowded", "text_id", "start", "suffixes", "lead"]
    candidates = segments_with_reach.join(bucket_depths, "bucket").selectExpr(
        *columns, "opens", "lead + least(reach, depth) AS length"
    )
    if not whole:
        candidates = candidates.union(
            shared_segments.filter("crowded").selectExpr(
                *columns, "true", f"suffixes + {min_length - 1}"
            )
        )

    # A self-repeating text has many overlapping segments in the same bucket, so extract one excerpt for all of them.
    start_expr = "if(opens, start, start - 1)"
    segment_expr = "struct(start, suffixes, lead, opens, length)"
    small_bucket_ranges = (
        candidates.filter("NOT crowded")
        .groupBy("bucket", "crowded", "text_id")
        .agg(
            *exprs(
                f"min({start_expr}) AS start",
                "max(start + length) AS stop",
                f"collect_list({segment_expr}) AS segments",
            )
        )
    )
    oversized_bucket_ranges = candidates.filter("crowded").selectExpr(
        *columns[:3], start_expr, "start + length", f"array({segment_expr})"
    )
    ranges_by_text = (
        small_bucket_ranges.union(oversized_bucket_ranges)
        .groupBy("text_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, stop, bucket, crowded, segments))) AS wanted"
            )
        )
    )
    schema = f"""copied BOOLEAN, text_id BIGINT, bucket BIGINT, crowded BOOLEAN,
        segments {dict(small_bucket_ranges.dtypes)['segments']}, times INT, start INT, data BINARY"""
    excerpts = scratch.save(
        map_batches(
            flagged_texts.join(ranges_by_text, "text_id"),
            partial(_slice_excerpts, min_length, whole),
            schema,
        )
    )
    scratch.discard(shared_segments, segments_with_reach, bucket_depths)
    return excerpts


def _add_segment_reach(shared_segments: DataFrame, min_length: int) -> DataFrame:
    """Add ``reach`` (how far a repeat can extend from the anchor) and ``opens`` (whether the segment starts a run).

    A repeat is confined to a run of adjacent shared segments. The first segment of each run gets a unique left context.
    """
    descending_window = over_clause(["text_id"], "start DESC")
    run_end_expr = f"min(if(closes, start + suffixes, NULL)) {over_clause(['text_id'], 'start DESC', FRAME_THROUGH_CURRENT_ROW)}"
    return (
        shared_segments.selectExpr(
            "*",
            f"NOT lead(start + suffixes) {descending_window} <=> start AS opens",
            f"NOT lag(start) {descending_window} <=> start + suffixes AS closes",
        )
        .withColumn("context", F.expr("if(opens, xxhash64(text_id, start), context)"))
        .selectExpr("*", f"{run_end_expr} + {min_length - 1} - start - lead AS reach")
    )


def _compute_bucket_depths(segments: DataFrame) -> DataFrame:
    """Return buckets with at least two left contexts, and the maximum ``depth`` of a maximal repeat from the anchor.

    A maximal repeat occurs in at least two contexts, so it is bounded by the second-largest reach among the contexts.
    """
    contexts = segments.groupBy("bucket", "context").agg(
        *exprs("max(reach) AS reach", "any(opens AND copied) AS twice")
    )
    return (
        top_k(contexts, ["bucket"], "reach DESC", 2)
        .filter("rank = 2 OR twice")
        .groupBy("bucket")
        .agg(F.expr("max(reach) AS depth"))
    )


def _group_small_buckets(excerpts: DataFrame) -> DataFrame:
    members = F.collect_list(
        F.struct("copied", "text_id", "start", "data", "segments")
    ).alias("members")
    return (
        excerpts.filter("NOT crowded").groupBy("bucket").agg(members).select("members")
    )


def _select_oversized_excerpts(excerpts: DataFrame) -> DataFrame:
    """Return the excerpts of oversized buckets. Their suffixes start after ``skipped`` (0 or 1) bytes of left context."""
    return (
        excerpts.filter("crowded")
        .selectExpr(
            "*",
            "segments[0].suffixes AS suffixes",
            "if(segments[0].opens, 0, 1) AS skipped",
        )
        .selectExpr(
            "*",
            "unhex(md5(binary(concat_ws(' ', skipped, suffixes, '')) || data)) AS shape",
        )
    )


def _find_oversized_bucket_repeats(
    excerpts: DataFrame, min_length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the maximal repeats in oversized buckets: ``md5``, ``length``, excerpt hash ``shape`` and offset ``shift``."""
    distinct_excerpts = excerpts.groupBy("shape", "skipped", "suffixes").agg(
        *exprs("first(data) AS data", "sum(if(copied, 2, 1) * times) AS members")
    )
    suffixes = (
        distinct_excerpts.selectExpr(
            "*", "explode(sequence(skipped, skipped + suffixes - 1)) AS shift"
        )
        .filter(f"shift + {min_length} <= length(data)")
        .selectExpr(
            "*",
            "if(shift = 0, NULL, int(conv(hex(substring(data, shift, 1)), 16, 10))) AS before",
        )
        .selectExpr(
            "*", f"xxhash64(substring(data, shift + 1, {min_length})) AS subtree"
        )
    )
    # As with buckets, skip sorting any subtree whose suffixes are all preceded by the same byte.
    left_diverse_subtrees = scratch.save(
        suffixes.groupBy("subtree")
        .agg(
            F.expr(
                "sum(members) > 1 AND (any(before IS NULL) OR min(before) != max(before)) AS is_diverse"
            )
        )
        .filter("is_diverse")
    )
    # Emit duplicated excerpts twice so that they are detected as repeats of themselves.
    entries = scratch.save(
        suffixes.select("shape", "shift", "before", "subtree")
        .join(left_diverse_subtrees, "subtree", "left_semi")
        .join(distinct_excerpts, "shape")
        .selectExpr("*", "explode(sequence(1, least(members, 2)))")
        .selectExpr("substring(data, shift + 1) AS suffix", "before", "shape", "shift"),
        replacing=left_diverse_subtrees,
    )
    (total_bytes,) = entries.selectExpr("coalesce(sum(length(suffix)), 0)").first()
    num_partitions = min(
        total_bytes // _BYTES_PER_SORT_PARTITION + 2, _MAX_RANGE_PARTITIONS
    )
    sorted_entries = entries.repartitionByRange(
        num_partitions, "suffix", "shape"
    ).sortWithinPartitions("suffix")
    schema = """entries ARRAY<STRUCT<shape: BINARY, shift: INT>>,
        intervals ARRAY<STRUCT<md5: BINARY, length: INT, low: INT, high: INT, left: INT, right: INT>>"""
    block_summaries = map_batches(
        sorted_entries, partial(_scan_suffix_blocks, min_length), schema
    )
    blocks = scratch.save(
        block_summaries.withColumn("block", F.monotonically_increasing_id()),
        replacing=entries,
    )

    intervals = blocks.selectExpr("block", "inline(intervals)")
    is_diverse_expr = " AND ".join(
        f"(min({side}) = {LEFT_DIVERSE} OR min({side}) != max({side}))"
        for side in ("left", "right")
    )
    maximal_repeats = (
        intervals.groupBy("md5")
        .agg(F.expr(f"sum(high - low) > 1 AND {is_diverse_expr} AS is_maximal"))
        .filter("is_maximal")
    )
    maximal_intervals = (
        lookup(intervals, maximal_repeats, ["md5"], "left_semi")
        .groupBy("block")
        .agg(F.expr("collect_list(struct(md5, length, low, high)) AS confirmed"))
    )
    return (
        blocks.join(maximal_intervals, "block")
        .selectExpr("entries", "inline(confirmed)")
        .selectExpr("md5", "length", "inline(slice(entries, low + 1, high - low))")
    )


def _scan_suffix_blocks(min_length: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for block in (
        batch[rows] for rows in text_chunk_slices(batch["suffix"], _BLOCK_BYTES)
    ):
        intervals = list(
            scan_block(
                block["suffix"].to_pylist(), block["before"].to_pylist(), min_length
            )
        )
        yield [
            nested([len(block)], shape=block["shape"], shift=block["shift"]),
            [intervals],
        ]


def _find_anchor_changes(data: bytes, choices: int, gram_bytes: int) -> np.ndarray:
    """Return the suffix offsets at which the anchor changes, and the positions of the new anchors.

    The anchor is a minimizer: of a suffix's first ``choices`` positions, the one whose next ``gram_bytes`` bytes have
    the smallest hash.
    """
    grams = np.ndarray(
        len(data) + choices, "<u8", data + bytes(choices + 8), strides=(1,)
    )
    changes = [np.zeros((2, 0), np.int64)]
    for chunk_start in range(0, len(data), _SUFFIXES_PER_CHUNK):
        chunk = grams[
            chunk_start : chunk_start + _SUFFIXES_PER_CHUNK + choices - 1
        ].copy()
        anchors = sliding_window_argmin(mix64(chunk << 64 - 8 * gram_bytes), choices)
        run_starts = run_bounds(anchors)[:-1]
        changes.append(chunk_start + np.stack([run_starts, anchors[run_starts]]))
    changes = np.hstack(changes)
    return changes[:, run_bounds(changes[1])[:-1]]


def _split_into_segments(min_length: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Split the suffixes of each text into segments. ``context`` is a hash of the preceding bytes."""
    window_size = max(2 * min_length // 5, 1)
    anchor_bytes = min_length - window_size + 1
    for rows in text_chunk_slices(batch["text"]):
        texts = batch["text"][rows].to_pylist()
        data = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        offsets = counts_to_offsets(sizes)
        changes, anchors = _find_anchor_changes(data, window_size, min(anchor_bytes, 8))
        starts = np.union1d(changes[changes < len(data)], offsets)
        starts, stops = starts[:-1], starts[1:]
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        suffix_counts = (
            np.minimum(stops, offsets[text_indices + 1] - min_length + 1) - starts
        )
        starts, text_indices, suffix_counts = (
            column[suffix_counts > 0]
            for column in (starts, text_indices, suffix_counts)
        )
        anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]
        yield [
            xxh64(data, anchors, anchors + anchor_bytes).view(np.int64),
            xxh64(data, np.maximum(starts - 1, offsets[text_indices]), anchors).view(
                np.int64
            ),
            *(
                column[text_indices]
                for column in columns_to_numpy(batch[rows], "text_id", "copied")
            ),
            starts - offsets[text_indices],
            suffix_counts,
            anchors - starts,
            sizes[text_indices],
        ]


def _slice_excerpts(
    min_length: int, whole: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Extract the byte ranges listed in ``wanted`` from each text.

    If ``whole`` is false, consecutive identical segments of an oversized bucket are run-length encoded as one row,
    with the count in ``times``.
    """
    for chunk in (
        batch[rows] for rows in text_chunk_slices(batch["text"], 4 * CHUNK_BYTES)
    ):
        texts = chunk["text"].to_pylist()
        all_text_indices = np.repeat(
            np.arange(len(chunk)), chunk["wanted"].value_lengths().to_numpy()
        )
        all_ranges = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        for rows in chunk_slices(
            np.subtract(*columns_to_numpy(all_ranges, "stop", "start")),
            16 * CHUNK_BYTES,
        ):
            text_indices, ranges = all_text_indices[rows], all_ranges[rows]
            starts, stops, is_oversized = columns_to_numpy(
                ranges, "start", "stop", "crowded"
            )
            data = pa.array(
                texts[row][start:stop]
                for row, start, stop in np.stack(
                    [text_indices, starts, stops], 1
                ).tolist()
            )
            is_adjacent = (
                (text_indices[1:] == text_indices[:-1])
                & (starts[1:] == stops[:-1] - min_length + 1)
                & (not whole)
            )
            continues_run = (
                is_adjacent
                & is_oversized[1:]
                & is_oversized[:-1]
                & np.asarray(pc.equal(data[1:], data[:-1]))
            )
            run_starts = np.flatnonzero(np.append(True, ~continues_run))
            yield [
                *chunk.select(["copied", "text_id"])
                .take(text_indices[run_starts])
                .columns,
                *ranges.select(["bucket", "crowded", "segments"])
                .take(run_starts)
                .columns,
                np.diff(run_starts, append=len(data)),
                starts[run_starts],
                data.take(run_starts),
            ]


def _iter_bucket_pieces(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
    """Yield the pieces of each bucket. Pieces of duplicated texts are included twice so that they match themselves."""
    *metadata_columns, contents, segments = batch["members"].flatten().flatten()
    segment_fields = np.column_stack(unnest(segments)[1:])
    segment_bounds = pairwise(
        counts_to_offsets(segments.value_lengths().to_numpy()).tolist()
    )
    excerpts = zip(
        *(
            column.to_numpy(zero_copy_only=False).tolist()
            for column in metadata_columns
        ),
        contents,
        segment_bounds,
    )
    for num_excerpts in batch["members"].value_lengths().to_pylist():
        pieces = []
        for has_duplicates, text_id, excerpt_start, content, (low, high) in islice(
            excerpts, num_excerpts
        ):
            data = content.as_py()
            for (
                start,
                num_suffixes,
                anchor_offset,
                starts_run,
                length,
            ) in segment_fields[low:high].tolist():
                offset = start - excerpt_start
                piece = Piece(
                    text_id,
                    start,
                    num_suffixes,
                    anchor_offset,
                    None if starts_run else data[offset - 1],
                    data[offset : offset + length],
                )
                pieces += [piece] * (1 + has_duplicates)
        yield pieces


def _find_covered_spans(min_length: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    spans = (
        span
        for pieces in _iter_bucket_pieces(batch)
        for span in _iter_bucket_covered_spans(pieces, min_length)
    )
    return (np.array(rows, np.int64).T for rows in batched(spans, _SPANS_PER_BATCH))


def _iter_bucket_covered_spans(
    pieces: list[Piece], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the span covered by the repeats that start in each piece, unless an earlier piece already covers it.

    A segment is shorter than a repeat, so the repeats of one piece overlap and form a single span.
    """
    span_starts = np.full(len(pieces), min_length)
    span_stops = np.zeros(len(pieces), np.int64)
    for piece_indices, offsets, repeats in scan_bucket(pieces, min_length):
        max_lengths = np.zeros(len(piece_indices), np.int64)
        # The scan emits nested intervals before their parent, so iterate in reverse to write the deepest one last.
        for length, low, high in reversed(repeats):
            max_lengths[low:high] = length
        piece_indices, offsets, max_lengths = (
            column[max_lengths > 0] for column in (piece_indices, offsets, max_lengths)
        )
        span_starts[piece_indices] = np.minimum(span_starts[piece_indices], offsets)
        span_stops[piece_indices] = np.maximum(
            span_stops[piece_indices], offsets + max_lengths
        )
    covered_until = (-1, 0)
    for (text_id, start, *_), span_start, span_stop in sorted(
        zip(pieces, span_starts.tolist(), span_stops.tolist())
    ):
        if span_stop and (text_id, start + span_stop) > covered_until:
            covered_until = text_id, start + span_stop
            yield text_id, start + span_start, start + span_stop


def _find_repeat_occurrences(
    min_length: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for pieces in _iter_bucket_pieces(batch):
        text_ids, starts = np.array(
            [(piece.text_id, piece.start) for piece in pieces]
        ).T
        is_original = np.array(
            [True, *(previous is not current for previous, current in pairwise(pieces))]
        )
        for piece_indices, offsets, repeats in scan_bucket(pieces, min_length):
            for length, low, high in repeats:
                content = pieces[piece_indices[low]].data[
                    offsets[low] : offsets[low] + length
                ]
                repeat_id = hashlib.md5(content, usedforsecurity=False).hexdigest()
                ranks = low + np.flatnonzero(is_original[piece_indices[low:high]])
                matched_indices = piece_indices[ranks]
                count = len(ranks)
                yield [
                    [repeat_id] * count,
                    [length] * count,
                    text_ids[matched_indices],
                    starts[matched_indices] + offsets[ranks],
                ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    cleaned_texts = texts.to_pylist()
    for row in np.flatnonzero(spans.value_lengths().to_numpy()).tolist():
        bounds = [
            0,
            *(
                bound
                for span in spans[row].as_py()
                for bound in (span["start"], span["stop"])
            ),
            None,
        ]
        cleaned_texts[row] = b"".join(
            cleaned_texts[row][start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2])
        )
    return [cleaned_texts]
