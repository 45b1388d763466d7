"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most ``d`` bits match on all but at most ``d`` of their blocks. Each combination of
matching blocks defines a bit mask. Fingerprints that are equal under a mask go into the same bucket, where their Hamming
distance is verified. Masks cover about half of the bits, so unrelated texts rarely collide even among billions.

Fingerprints are deduplicated first. A bucket that is still too large for one task is split recursively on its unmasked
bits, by the same principle, until it fits. No matches are lost, and each bucket emits only enough edges to connect its
components rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.llm.arrays import expand_ranges, counts_to_offsets, xxh64
from ledgerloom.llm.batches import Columns, map_batches, make_text_udf, chunk_slices
from ledgerloom.llm.corpus import TEXT_BYTES, TEXT_DIGEST, wrap_documents
from ledgerloom.llm.words import split_words
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 512
SEED = 42
_MATCHING_BLOCKS = 3
_FINGERPRINTS_PER_BATCH = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ID in the connected component. ``bucket_size`` limits the work per task and does not affect the result.

    Text is tokenized on ASCII whitespace, and A-Z are lowercased. Every shingle contributes, regardless of text length.
    A text with fewer than ``shingle_words`` words is a single shingle, and tied bits are set to 0. Null or blank text
    has fingerprint 0 and is matched normally. Duplicate rows are preserved. Rows with a null ID can connect other rows
    but never supply the ``component_id``, so it is null if all IDs in the component are null. Other columns are ignored
    regardless of their names. Empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    component_ids = members.groupBy("leader").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, ["leader"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ID is kept, with nulls sorted last. Ties are broken by text digest and then by the values
    of the other columns.

    Documents are joined only against the keys that have rows to drop. They are not shuffled if Spark can broadcast
    those keys, and are shuffled once otherwise.
    """
    join_keys = ["digest", "doc_id"]
    members = _assign_components(docs, shingle_words, max_distance, BUCKET_SIZE)
    groups = members.groupBy("leader").agg(
        *exprs(
            "min(struct(doc_id IS NULL, doc_id, digest)) AS best", "count(*) AS size"
        )
    )
    duplicate_keys = ScratchSpace(docs.sparkSession, "duplicates").save(
        lookup(members, groups.filter("size > 1"), ["leader"])
        .groupBy(
            *join_keys,
            F.expr("doc_id <=> best.doc_id AND digest = best.digest AS stays"),
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    documents = wrap_documents(docs).withColumn("digest", F.expr(TEXT_DIGEST))
    deduplicated = lookup(
        documents, duplicate_keys.select(join_keys), join_keys, "left_anti"
    ).select("document")
    if not (tied_keys := duplicate_keys.filter("stays").select(join_keys)).isEmpty():
        # Rows with the same digest have the same text, so exclude it from the tie-breaker.
        first_document = F.min_by(
            "document", F.col("document").withField("text", F.lit("")).cast("string")
        ).alias("document")
        deduplicated = deduplicated.union(
            lookup(documents, tied_keys, join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(first_document)
            .select("document")
        )
    return deduplicated.select("document.*")


def fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    """Compute the SimHash of each text. A bit is set if it is set in more than half of the text's shingle hashes."""
    words = split_words([text.lower() for text in texts.to_pylist()]).single_spaced()
    nonempty_rows = np.flatnonzero(words.counts())
    shingle_sizes = np.minimum(words.counts()[nonempty_rows], shingle_words)
    shingle_counts = words.counts()[nonempty_rows] - shingle_sizes + 1
    first_words = expand_ranges(words.bounds[nonempty_rows], shingle_counts)
    hashes = xxh64(
        words.data,
        words.starts[first_words],
        words.ends[first_words + np.repeat(shingle_sizes, shingle_counts) - 1],
        SEED,
    )
    offsets = counts_to_offsets(shingle_counts)[:-1]
    # Each sum counts two bit positions at once: `bit` in its lower 32 bits and `bit + 32` in its upper 32 bits.
    packed_counts = np.stack(
        [
            np.add.reduceat((hashes >> bit) & 0x1_0000_0001, offsets)
            for bit in range(32)
        ],
        axis=1,
    )
    majority_bits = (
        2 * np.hstack([packed_counts & 0xFFFFFFFF, packed_counts >> 32])
        > shingle_counts[:, None]
    )
    result = np.zeros(len(texts), np.int64)
    result[nonempty_rows] = (
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
    return result


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 64 - _MATCHING_BLOCKS:
        raise ValueError(f"max_distance must be between 0 and {64 - _MATCHING_BLOCKS}")
    initial_masks = _refine_masks(0, max_distance + _MATCHING_BLOCKS, _MATCHING_BLOCKS)
    pending = fingerprints_df.selectExpr(
        "fingerprint",
        f"array({', '.join(f'{mask}L' for mask in initial_masks)}) AS finer",
    )
    levels, buckets = [], None
    while True:
        exploded = pending.selectExpr("fingerprint", "explode(finer) AS mask")
        keyed = exploded.selectExpr(
            "fingerprint", "fingerprint & mask AS blocks", "mask"
        )
        # Stop splitting at max_distance or fewer unmasked bits: such a bucket has at most 2 ** max_distance members.
        is_oversized_expr = f"members > {bucket_size} AND 64 - bit_count(mask) > {max_distance} AS crowded"
        candidate_buckets = scratch.save(
            keyed.groupBy("blocks", "mask")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
            .selectExpr("blocks", "mask", is_oversized_expr)
        )
        level = scratch.save(
            keyed.join(candidate_buckets, ["blocks", "mask"]).distinct(),
            replacing=candidate_buckets,
        )
        levels.append(level)
        small_buckets = level.filter("NOT crowded")
        buckets = small_buckets if buckets is None else buckets.union(small_buckets)
        oversized_buckets = level.filter("crowded").select("fingerprint", "mask")
        # Safe to collect: the number of masks is bounded by the fingerprint width, not the data size.
        refined_masks = {
            mask: _refine_masks(mask, max_distance + 1, 1)
            for (mask,) in oversized_buckets.select("mask").distinct().collect()
        }
        if not refined_masks:
            break
        masks_df = fingerprints_df.sparkSession.createDataFrame(
            pa.table(
                {"mask": list(refined_masks), "finer": list(refined_masks.values())}
            )
        )
        pending = oversized_buckets.join(masks_df, "mask")
    bucket_members = (
        buckets.groupBy("blocks", "mask")
        .agg(F.collect_set("fingerprint").alias("members"))
        .select("members")
    )
    edges = scratch.save(
        map_batches(
            bucket_members,
            partial(_verify_candidate_pairs, max_distance),
            "a BIGINT, b BIGINT",
        )
    )
    scratch.discard(*levels)
    return edges


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ID, digest and fingerprint, plus its component's representative fingerprint as ``leader``."""
    scratch = ScratchSpace(docs.sparkSession, "simhash", release_shuffles=True)
    fingerprint_udf = make_text_udf(
        lambda texts: [fingerprints(shingle_words, texts)], "value BIGINT"
    )
    doc_fingerprints = scratch.save(
        wrap_documents(docs).select(
            "doc_id",
            F.expr(TEXT_DIGEST).alias("digest"),
            fingerprint_udf(F.expr(TEXT_BYTES))["value"].alias("fingerprint"),
        )
    )
    edges = find_near_duplicate_edges(
        doc_fingerprints.select("fingerprint").distinct(),
        max_distance,
        bucket_size,
        scratch,
    )
    components = connected_components(edges, "a", "b").withColumnRenamed(
        "node", "fingerprint"
    )
    scratch.discard(edges)
    return doc_fingerprints.join(components, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )


def _refine_masks(mask: int, num_blocks: int, num_matching: int) -> list[int]:
    """Split the unmasked bits into ``num_blocks`` blocks and extend ``mask`` with each ``num_matching``-block subset."""
    unmasked_bits = np.array([bit for bit in range(64) if not mask >> bit & 1])
    block_masks = [
        int(np.bitwise_or.reduce(np.int64(1) << bits))
        for bits in np.array_split(unmasked_bits, num_blocks)
    ]
    return [mask + sum(subset) for subset in combinations(block_masks, num_matching)]


def _verify_candidate_pairs(
    max_distance: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Check Hamming distances within each bucket and link each fingerprint to the smallest one in its component."""
    all_sizes = batch["members"].value_lengths().to_numpy()
    for rows in chunk_slices(all_sizes, _FINGERPRINTS_PER_BATCH):
        sizes = all_sizes[rows]
        members = batch["members"][rows].flatten().to_numpy().view(np.uint64)
        bucket_ends = np.repeat(counts_to_offsets(sizes)[1:], sizes)
        left_indices, pairs = np.arange(len(members)), []
        for offset in count(1):
            left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            matches = left_indices[
                np.bitwise_count(members[left_indices] ^ members[left_indices + offset])
                <= max_distance
            ]
            pairs.append(np.stack([matches, matches + offset]))
            if not len(left_indices):
                break
        unique_fingerprints, node_ids = np.unique(
            members.view(np.int64), return_inverse=True
        )
        roots = _find_component_roots(
            len(unique_fingerprints), *node_ids[np.hstack(pairs)]
        )
        is_non_root = roots != np.arange(len(unique_fingerprints))
        yield [
            unique_fingerprints[is_non_root],
            unique_fingerprints[roots[is_non_root]],
        ]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
