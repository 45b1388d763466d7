"""Prefix trie over conversation turns, with the token savings from sharing prefixes in training or caching.

A conversation can be a *fork*, for example after an edit or a regenerated answer: it starts with the head (leading
turns) of a base conversation and continues with its own suffix. The full text of a fork is never materialized.

1. Reduce each stored turn to a fingerprint, a word count and a reference to its row.
2. Compute running products of the fingerprints over each conversation's own suffix, and once over each base's head,
   regardless of how many forks share it. A fork's prefix fingerprint is the product of a head and a partial suffix.
3. Group prefixes with equal fingerprints into nodes. If the last turns of a node's members are different stored rows,
   look those rows up by reference and compare their texts. Equal fingerprints and equal last turns imply equal parent
   fingerprints, so by induction the full prefixes are equal. On a hash collision, retry with a new seed.
4. Use the member with the smallest ID as each node's leader. The leader of a node also leads all deeper nodes on its
   path, so a subtree aggregate is a sum, over the members of the subtree's root, of what each contributes further
   down its own path.

The number of shuffles is therefore independent of the trie depth, and the root's members are only combined as
partial aggregates.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.llm.batches import Columns, map_partitions
from ledgerloom.llm.sequence_hashes import (
    EMPTY_FINGERPRINT,
    SequenceHasher,
    fingerprint_key_exprs,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.running import add_exclusive_prefix_sums
from ledgerloom.operators.series import explode_range
from ledgerloom.plans.scratch import ScratchSpace

FINGERPRINT_ATTEMPTS = tuple(SequenceHasher(seed) for seed in range(3))
_NODE_KEY = ("node_high", "node_low", "depth")
# Join key for a stored row: conversation ID, turn number, and a content hash to distinguish rows with the same number.
_TURN_REFERENCE_COLUMNS = ("source_id", "turn", "content")
# IDs that differ only in this many low-order bits are collected into the same list.
_LIST_BITS = 12
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``conv_id`` (the smallest member ID) and ``depth``.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and two subtree totals that
    include the node itself: ``n_leaves`` and ``saved_tokens``. Each node saves the word count of its last turn for
    every member but one.
    ``endings`` maps each conversation (``member_id``) to the node where it ends.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    conversations: DataFrame,
    forks: DataFrame | None = None,
    attempts: Iterable[SequenceHasher] = FINGERPRINT_ATTEMPTS,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, matching turns on role and text.

    Each row of ``forks`` replaces the first ``head_turns`` turns of ``conv_id`` with those stored for ``base_id``. A
    shorter base contributes all its turns, and a missing base contributes none. If a conversation has several fork
    rows, the one with the smallest ``base_id``, then ``head_turns``, is used. A null or negative ``head_turns`` is
    treated as 0, and forks with no stored rows of their own are ignored.

    A null role or text is treated as empty, and texts and conversations are never truncated. Null turn numbers sort
    first, ties are broken by role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id``
    are dropped, and other columns are ignored. Empty input produces no nodes, not even a root.
    """
    stored_turns = conversations.selectExpr(
        "CAST(conv_id AS BIGINT) AS source_id",
        "CAST(turn AS BIGINT) AS turn",
        *(
            f"coalesce(CAST({name} AS STRING), '') AS {name}"
            for name in ("role", "text")
        ),
    ).filter("source_id IS NOT NULL")
    scratch = ScratchSpace(
        stored_turns.sparkSession, "prefix-trie", release_shuffles=True
    )
    fork_plans = scratch.save(_build_fork_plans(stored_turns, forks))
    for hasher in attempts:
        hashed_turns = stored_turns.selectExpr(
            "*", f"{hasher.of_item('role', 'text')} AS item"
        ).selectExpr("*", "xxhash64(item) AS content")
        prefixes = _build_prefixes(hashed_turns, fork_plans, hasher, scratch)
        shared_nodes = scratch.save(_find_shared_nodes(prefixes))
        members = scratch.save(lookup(prefixes, shared_nodes, _NODE_KEY))
        if _last_turns_match(members, hashed_turns, scratch):
            scratch.discard(fork_plans)
            return _assemble_trie(
                prefixes, shared_nodes, members, scratch.save(_summarize_paths(members))
            )
        scratch.discard(prefixes, shared_nodes, members)
    raise RuntimeError(
        "different conversations had the same fingerprint in every attempt"
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-joined IDs of the conversations ending there.

    Hashing is sequential. To handle nodes where many conversations end, the IDs are first concatenated into short lists
    in parallel. Only the hashing streams through a single task, which holds at most one batch in memory.
    """
    node_key = ["conv_id", "depth"]
    id_lists = (
        trie.endings.groupBy(
            *node_key, F.expr(f"shiftright(member_id, {_LIST_BITS}) AS part")
        )
        .agg(
            F.expr(
                "array_join(CAST(sort_array(collect_list(member_id)) AS ARRAY<STRING>), ',') AS ids"
            )
        )
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, "part")
    )
    digests = map_partitions(
        id_lists.select(*node_key, "ids"),
        _digest_endings,
        "conv_id BIGINT, depth BIGINT, ends_sha256 STRING",
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_fork_plans(stored_turns: DataFrame, forks: DataFrame | None) -> DataFrame:
    """Return each conversation's turn counts: its own ``replaced``, ``borrowed`` from the base, and the final ``size``."""
    turn_counts = stored_turns.groupBy(F.col("source_id").alias("conv_id")).agg(
        F.expr("count(*) AS turns")
    )
    if forks is None:
        return turn_counts.selectExpr(
            "conv_id",
            "conv_id AS base_id",
            "0L AS replaced",
            "0L AS borrowed",
            "turns AS size",
        )
    deduplicated_forks = (
        forks.groupBy(F.expr("CAST(conv_id AS BIGINT) AS conv_id"))
        .agg(
            F.expr(
                "min(struct(bigint(base_id) AS base_id, greatest(bigint(head_turns), 0) AS replaced)) AS fork"
            )
        )
        .select("conv_id", "fork.*")
    )
    return (
        lookup(
            turn_counts.join(deduplicated_forks, "conv_id", "left"),
            turn_counts.toDF("base_id", "base_turns"),
            ["base_id"],
            "left",
        )
        .fillna(0, ["replaced", "base_turns"])
        .selectExpr("*", "least(replaced, base_turns) AS borrowed")
        .selectExpr(
            "conv_id",
            "base_id",
            "replaced",
            "borrowed",
            "borrowed + greatest(turns - replaced, 0) AS size",
        )
    )


def _assign_turn_positions(hashed_turns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each turn's ``position`` and drop its text. Text is shuffled only when it is needed as a tiebreaker."""
    turn_key = ["source_id", "turn"]
    tied_keys = scratch.save(
        hashed_turns.groupBy(*turn_key)
        .agg(F.expr("count(*) > 1 AS is_tied"))
        .filter("is_tied")
    )
    turns = lookup(hashed_turns, tied_keys, turn_key, "left").selectExpr(
        *_TURN_REFERENCE_COLUMNS,
        "item",
        r"bigint(regexp_count(text, r'[^\x20\x09-\x0D]+')) AS words",
        "is_tied",
        "if(is_tied, struct(role, text), NULL) AS tie",
    )
    bucket_expr = f"coalesce(shiftright(turn, 10), {-(2**62)})"
    numbered_turns = add_exclusive_prefix_sums(
        turns, ["source_id"], "turn NULLS FIRST, tie", bucket_expr, {"position": "1"}
    )
    return scratch.save(numbered_turns.drop("tie"), replacing=tied_keys)


def _build_prefixes(
    hashed_turns: DataFrame,
    fork_plans: DataFrame,
    hasher: SequenceHasher,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per conversation prefix.

    Each row has the node and parent keys, a reference to the last turn, and word counts with and without that turn.
    """
    turns = _assign_turn_positions(hashed_turns, scratch)
    head_ends = (
        fork_plans.filter("borrowed > 0")
        .groupBy(F.col("base_id").alias("source_id"))
        .agg(F.expr("max(borrowed) AS edge"))
    )
    suffix_starts = fork_plans.selectExpr("conv_id AS source_id", "replaced AS edge")
    heads = (
        lookup(turns, head_ends, ["source_id"])
        .filter("position < edge")
        .selectExpr("*", "true AS is_head", "position AS place")
    )
    suffixes = (
        lookup(turns, suffix_starts, ["source_id"])
        .filter("position >= edge")
        .selectExpr("*", "false", "position - edge")
    )
    products = scratch.save(
        hasher.running_products(
            heads.union(suffixes),
            ["source_id", "is_head"],
            "place",
            "item",
            earlier_words="words",
        ).select(
            *_TURN_REFERENCE_COLUMNS,
            "is_tied",
            "is_head",
            "place",
            "before",
            "through",
            "words",
            "earlier_words",
        ),
        replacing=turns,
    )

    head_products = products.filter("is_head").withColumn("base_id", F.col("source_id"))
    head_prefixes = lookup(
        explode_range(fork_plans, "0L", "borrowed - 1", "place"),
        head_products,
        ["base_id", "place"],
    )
    head_totals = lookup(
        fork_plans.selectExpr("*", "borrowed - 1 AS place"),
        head_products,
        ["base_id", "place"],
        "left",
    ).selectExpr(
        "conv_id",
        "conv_id AS source_id",
        "size",
        f"coalesce(through, {EMPTY_FINGERPRINT}) AS head",
        "coalesce(earlier_words + words, 0) AS head_words",
    )
    combined_fingerprints = {
        name: F.expr(hasher.product("head", name)) for name in ("before", "through")
    }
    suffix_prefixes = lookup(
        products.filter("NOT is_head"), head_totals, ["source_id"]
    ).withColumns(
        combined_fingerprints | {"earlier_words": F.expr("head_words + earlier_words")}
    )
    roots = fork_plans.selectExpr(
        "conv_id",
        "size",
        f"{EMPTY_FINGERPRINT} AS through",
        "0L AS words",
        "0L AS earlier_words",
    )
    prefixes = roots.unionByName(head_prefixes, allowMissingColumns=True).unionByName(
        suffix_prefixes, allowMissingColumns=True
    )
    keyed_prefixes = prefixes.selectExpr(
        "conv_id",
        *fingerprint_key_exprs("through", "node"),
        *fingerprint_key_exprs("before", "parent"),
        "through.length AS depth",
        "through.length = size AS is_end",
        "earlier_words",
        "earlier_words + words AS all_words",
        *_TURN_REFERENCE_COLUMNS,
        "is_tied",
    )
    return scratch.save(keyed_prefixes, replacing=products)


def _find_shared_nodes(prefixes: DataFrame) -> DataFrame:
    """Return the nodes with multiple members. Most nodes have only one and need no verification or aggregation."""
    mismatch_conditions = [
        f"min({column}) != max({column})"
        for column in ("source_id", "turn", "turn IS NULL")
    ]
    return (
        prefixes.groupBy(*_NODE_KEY)
        .agg(
            *exprs(
                "min(conv_id) AS leader",
                "count(*) AS n_convs",
                "every(is_end) AS is_leaf",
                f"any(is_tied) OR {' OR '.join(mismatch_conditions)} AS has_several_sources",
            )
        )
        .filter("n_convs > 1")
    )


def _last_turns_match(
    members: DataFrame, hashed_turns: DataFrame, scratch: ScratchSpace
) -> bool:
    """Return whether, for every node, all stored rows referenced by its members have the same role and text."""
    references = scratch.save(
        members.filter("has_several_sources")
        .select(*_NODE_KEY, *_TURN_REFERENCE_COLUMNS)
        .distinct()
    )
    collision_count = (
        lookup(references, hashed_turns.drop("item"), _TURN_REFERENCE_COLUMNS)
        .groupBy(*_NODE_KEY)
        .agg(F.expr("min(role) != max(role) OR min(text) != max(text) AS differ"))
        .filter("differ")
        .count()
    )
    scratch.discard(references)
    return collision_count == 0


def _summarize_paths(members: DataFrame) -> DataFrame:
    """Return each conversation's deepest shared node, its deepest node with another leader, and whether it leads a leaf."""
    return members.groupBy("conv_id").agg(
        *exprs(
            "max(depth) AS shared_depth",
            "max(leader) AS last_leader",
            "max(if(leader != conv_id, depth, -1)) AS followed_depth",
            "max(if(leader != conv_id, all_words, 0)) AS followed_words",
            "every(NOT is_end OR is_leaf AND leader = conv_id) AS leads_a_leaf",
        )
    )


def _assemble_trie(
    prefixes: DataFrame,
    shared_nodes: DataFrame,
    members: DataFrame,
    path_stats: DataFrame,
) -> PrefixTrie:
    parent_key = ["parent_high", "parent_low", "depth"]
    parents = shared_nodes.selectExpr(
        "node_high", "node_low", "depth + 1", "leader"
    ).toDF(*parent_key, "parent_conv_id")
    shared_node_stats = (
        lookup(members, path_stats, ["conv_id"])
        .groupBy("leader", *parent_key)
        .agg(
            *exprs(
                "count(*) AS n_convs",
                "count_if(NOT is_end AND followed_depth <= depth) AS n_children",
                "count_if(leads_a_leaf) AS n_leaves",
                "sum(greatest(followed_words - earlier_words, 0)) AS saved_tokens",
            )
        )
        .transform(lookup, parents, parent_key, "left")
        .selectExpr(
            "leader AS conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        )
    )
    unshared_prefixes = lookup(prefixes, path_stats, ["conv_id"], "left").filter(
        "depth > coalesce(shared_depth, -1)"
    )
    parent_expr = "CASE WHEN depth = shared_depth + 1 THEN last_leader WHEN depth > 0 THEN conv_id END"
    unshared_node_stats = unshared_prefixes.selectExpr(
        "conv_id", "depth", parent_expr, "1L", "if(is_end, 0L, 1L)", "1L", "0L"
    )
    shared_endings = members.filter("is_end").selectExpr(
        "conv_id AS member_id", "leader AS conv_id", "depth"
    )
    unshared_endings = unshared_prefixes.filter("is_end").select(
        "conv_id", "conv_id", "depth"
    )
    return PrefixTrie(
        shared_node_stats.union(unshared_node_stats),
        shared_endings.union(unshared_endings),
    )


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def compute_digest(node_rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (*_, ids) in enumerate(node_rows):
            hasher.update((f",{ids}" if index else ids).encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    node_digests = (
        (*node_key, compute_digest(node_rows))
        for node_key, node_rows in groupby(rows, lambda row: row[:2])
    )
    return (list(zip(*chunk)) for chunk in batched(node_digests, _DIGESTS_PER_BATCH))
