"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are packed into blocks, and each pair of blocks (a *tile*) is scored with one matrix product.
The full set of scores is never shuffled or sorted. Instead, each query tracks a range that contains its kth score:

1. Each tile builds a histogram of its scores over that range, and Spark sums these into a global histogram.
2. The bin where the cumulative count reaches k becomes the new range. This repeats until the range is a single value.
3. A final pass keeps the scores above that value and breaks ties at that value by smallest ID.

Neither side is broadcast or collected, and even a vector shared by a third of the table yields only k rows per tile.
"""

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.llm.batches import Columns, map_batches, map_partitions, unnest
from ledgerloom.plans.scratch import ScratchSpace

_LONG = np.iinfo(np.int64)
_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_BLOCKS_PER_TASK = 4


class _ScoreTile(NamedTuple):
    """A tile's scores at or above their query's lower bound, ordered by query and then by candidate ID.

    ``slots`` holds each query's index within its block, and ``excess`` each score's unsigned offset from the lower bound.
    """

    block: int
    query_ids: np.ndarray
    slots: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray
    excess: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped.
    """
    is_finite_expr = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        embeddings.selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite_expr}")
        .selectExpr(
            "vec_id", f"transform(embedding, x -> floor({scale} * x)) AS vector"
        )
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    query_block: int = 512,
    candidate_block: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates (all, if fewer).

    Both inputs must have the schema returned by ``quantize``. Ties are broken by smallest ID, and a query never matches
    its own ID. Duplicate rows count as separate candidates and separate queries. Vectors are never truncated, and
    shorter ones are zero-padded. Scores are exact over the full int64 range, and overflow raises an error instead of
    producing a wrong ranking. Other columns are ignored regardless of their names. If either input is empty, the result
    is empty. The block sizes limit memory per task and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    scratch = ScratchSpace(spark, "search", release_shuffles=True)
    packed_queries, _, query_norm = _partition_into_blocks(
        queries, query_block, scratch
    )
    packed_candidates, num_blocks, candidate_norm = _partition_into_blocks(
        candidates, candidate_block, scratch
    )
    num_partitions = max(
        num_blocks // _BLOCKS_PER_TASK,
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )
    packed_candidates = packed_candidates.selectExpr(
        "block AS partner", "ids AS vec_ids", "matrix AS vectors"
    ).repartition(num_partitions, "partner")

    def build_tiles(ranges: DataFrame) -> DataFrame:
        ranges_by_block = ranges.groupBy("block").agg(
            F.expr("collect_list(struct(slot, low)) AS ranges")
        )
        replicated_queries = packed_queries.join(ranges_by_block, "block").selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS partner"
        )
        return replicated_queries.repartition(num_partitions, "partner").join(
            packed_candidates.hint("merge"), "partner"
        )

    # By Cauchy-Schwarz, the product of the norms bounds every inner product.
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    min_score = max(-score_bound, _LONG.min)
    max_score = min(score_bound, _LONG.max)
    ranges = packed_queries.selectExpr(
        "block", "explode(sequence(0, size - 1)) AS slot", f"{min_score}L AS low"
    )
    for shift in reversed(range(0, (max_score - min_score).bit_length(), _BIN_BITS)):
        histograms = map_batches(
            build_tiles(ranges),
            partial(_build_score_histograms, k, shift),
            "block INT, slot INT, bin BIGINT, scores BIGINT",
        )
        count_above_expr = f"coalesce(sum(scores) {over_clause(['block', 'slot'], 'bin DESC', FRAME_BEFORE_CURRENT_ROW)}, 0)"
        kth_bins = (
            histograms.groupBy("block", "slot", "bin")
            .agg(F.sum("scores").alias("scores"))
            .selectExpr("*", f"{count_above_expr} AS above")
            .filter(f"above < {k}")
            .groupBy("block", "slot")
            .agg(F.min("bin").alias("bin"))
        )
        # Use decimal arithmetic: the sum fits in a long, but the offset from the widest range's lower bound may not.
        lower_bound_expr = f"bigint(low + int(bin) * {1 << shift}BD) AS low"
        narrowed_ranges = ranges.join(kth_bins, ["block", "slot"]).selectExpr(
            "block", "slot", lower_bound_expr
        )
        ranges = scratch.save(narrowed_ranges, replacing=ranges)

    schema = "block INT, slot INT, query_id BIGINT, vec_id BIGINT, score BIGINT"
    rank_expr = (
        f"row_number() {over_clause(['block', 'slot'], 'score DESC, vec_id')} AS rank"
    )
    top_candidates = map_batches(
        build_tiles(ranges), partial(_select_top_k_candidates, k), schema
    )
    return top_candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def inner_products(
    queries: np.ndarray, candidates: np.ndarray, ignored: np.ndarray | bool = False
) -> np.ndarray:
    """Compute all pairwise inner products of integer rows, using the fastest dtype that gives exact results.

    Pairs masked by ``ignored`` are excluded from the int64 overflow check.
    """
    num_dims = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :num_dims]
    candidates = candidates[:, :num_dims]
    score_bound = _max_abs_value(queries) * _max_abs_value(candidates) * num_dims
    if score_bound >= 2**53:
        scores = queries.astype(object) @ candidates.T.astype(object)
        scores[ignored] = 0
        if scores.min() < _LONG.min or scores.max() > _LONG.max:
            raise OverflowError(
                "an inner product does not fit a long; quantize with a smaller scale"
            )
        return scores.astype(np.int64)
    dtype = np.float32 if score_bound < 2**24 else np.float64
    return (queries.astype(dtype) @ candidates.T.astype(dtype)).astype(np.int64)


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _partition_into_blocks(
    vectors: DataFrame, block_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, int, float]:
    """Split vectors evenly into blocks of about ``block_size``. Return the blocks, their count and the maximum norm."""
    num_blocks = vectors.count() // block_size + 1
    schema = "block INT, size INT, norm DOUBLE, ids BINARY, matrix BINARY"
    blocks = scratch.save(
        map_partitions(
            vectors.select("vec_id", "vector").repartition(num_blocks),
            _pack_block,
            schema,
        )
    )
    (max_norm,) = blocks.agg(*exprs("coalesce(max(norm), 0)")).first()
    return blocks, num_blocks, max_norm


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if batches := list(batches):
        rows = pa.concat_batches(batches).sort_by("vec_id")
        lengths = rows["vector"].value_lengths().to_numpy()
        matrix = np.zeros((len(rows), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            rows["vector"].flatten().to_numpy()
        )
        max_norm = np.linalg.norm(matrix.astype(np.float64), axis=1).max()
        downcast_matrix = matrix.astype(
            np.min_scalar_type(max(-_max_abs_value(matrix) - 1, -(2**63)))
        )
        yield [
            [TaskContext.get().partitionId()],
            [len(rows)],
            [max_norm],
            [_serialize_array(rows["vec_id"].to_numpy())],
            [_serialize_array(downcast_matrix)],
        ]


def _serialize_array(array: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.save(stream, array)
    return stream.getvalue()


def _iter_score_tiles(batch: pa.RecordBatch) -> Iterator[_ScoreTile]:
    for row in range(len(batch)):
        query_ids, queries, vec_ids, vectors = (
            np.load(io.BytesIO(batch[name][row].as_py()))
            for name in ("ids", "matrix", "vec_ids", "vectors")
        )
        _, slots, range_starts = unnest(batch["ranges"][row : row + 1])
        lower_bounds = np.zeros(len(query_ids), np.int64)
        is_active = np.zeros(len(query_ids), bool)
        lower_bounds[slots], is_active[slots] = range_starts, True
        ignored = (query_ids[:, None] == vec_ids) | ~is_active[:, None]
        scores = inner_products(queries, vectors, ignored)
        is_eligible = (scores >= lower_bounds[:, None]) & ~ignored
        slots = np.repeat(np.arange(len(query_ids)), is_eligible.sum(axis=1))
        vec_ids = np.broadcast_to(vec_ids, scores.shape)[is_eligible]
        scores = scores[is_eligible]
        yield _ScoreTile(
            batch["block"][row].as_py(),
            query_ids,
            slots,
            vec_ids,
            scores,
            (scores - lower_bounds[slots]).view(np.uint64),
        )


def _build_score_histograms(
    k: int, shift: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Count each query's scores in bins of width ``2 ** shift``, with an overflow bin for scores above the range."""
    for tile in _iter_score_tiles(batch):
        flat_indices = tile.slots * (_BINS + 1) + np.minimum(
            tile.excess >> shift, _BINS
        ).view(np.int64)
        counts = np.bincount(
            flat_indices, minlength=len(tile.query_ids) * (_BINS + 1)
        ).reshape(-1, _BINS + 1)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        # Prune bins that already have k higher scores in this tile, since they cannot contain the global kth score.
        slots, bins = np.nonzero((counts > 0) & (counts_above < k))
        yield [np.full(len(slots), tile.block), slots, bins, counts[slots, bins]]


def _select_top_k_candidates(k: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the candidates above each query's kth score, plus the ``k`` smallest IDs per tile that tie with it."""
    for tile in _iter_score_tiles(batch):
        tie_indices = np.flatnonzero(tile.excess == 0)
        tie_ranks = np.arange(len(tie_indices)) - np.searchsorted(
            tile.slots[tie_indices], tile.slots[tie_indices]
        )
        selected = np.concatenate(
            [np.flatnonzero(tile.excess > 0), tie_indices[tie_ranks < k]]
        )
        slots = tile.slots[selected]
        yield [
            np.full(len(selected), tile.block),
            slots,
            tile.query_ids[slots],
            tile.vec_ids[selected],
            tile.scores[selected],
        ]
