"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import xxhash

from tests.llm.support import DocumentRow, positions_to_spans


def contamination(
    docs: list[DocumentRow], items: list[DocumentRow], window: int = 10
) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        result.append(
            (
                doc_id,
                len(words),
                positions_to_spans(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return result


def find_repeated_bytes(docs: list[DocumentRow], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(docs, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_duplicate[start : start + length] = True
        deduplicated = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        result.append(
            (
                doc_id,
                len(text),
                positions_to_spans(np.flatnonzero(is_duplicate).tolist()),
                deduplicated,
            )
        )
    return result


def maximal_repeats(
    docs: list[DocumentRow], min_length: int
) -> dict[bytes, list[tuple]]:
    """Return the occurrences of every substring with at least two distinct left and two distinct right contexts."""
    occurrences_by_substring = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(docs):
        text = (text or "").encode()
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                context = text[start - 1 : start] if start else row_index, text[
                    stop : stop + 1
                ] or row_index
                occurrences_by_substring[text[start:stop]].append(
                    (doc_id, start, *context)
                )
    return {
        substring: [occurrence[:2] for occurrence in occurrences]
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    }


def earlier_passages(docs: list[DocumentRow], window: int = 13) -> list[tuple]:
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in docs
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(words[start : start + window], doc_id)
    result = []
    for doc_id, words in tokenized_docs:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        removed = {
            start + offset
            for start in starts
            if first_doc_ids[words[start : start + window]] < doc_id
            for offset in range(window)
        }
        deduplicated = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append(
            (doc_id, len(words), positions_to_spans(removed), deduplicated.decode())
        )
    return result


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: list[int], max_distance: int = 3
) -> list[set[int]]:
    unvisited, clusters = set(fingerprints), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            cluster += neighbours
        clusters.append(set(cluster))
    return clusters


def find_near_duplicates(docs: list[DocumentRow]) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    cluster_ids = {}
    for cluster in cluster_fingerprints(
        [fingerprint for _, fingerprint in doc_fingerprints]
    ):
        cluster_id = min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in cluster and doc_id is not None
            ),
            default=None,
        )
        cluster_ids |= dict.fromkeys(cluster, cluster_id)
    return [
        (doc_id, f"{fingerprint:016x}", cluster_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def find_top_matches(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return result


def prefix_trie(rows: list[tuple], forks: dict[int, tuple[int, int]]) -> list[tuple]:
    """Insert every conversation into a trie and return one row per node. Forks take their prefix from their base."""
    rows_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    turns_by_conv = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in rows_by_conv.items()
        if conv_id is not None
    }
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(turns_by_conv.items()):
        base_id, prefix_length = forks.get(conv_id, (None, 0))
        parent = None
        for depth, (role, text) in enumerate(
            [
                ("", ""),
                *turns_by_conv.get(base_id, [])[:prefix_length],
                *turns[prefix_length:],
            ]
        ):
            node_id = node_ids.setdefault((parent, role, text), len(nodes))
            if node_id == len(nodes):
                word_count = len(text.encode().split())
                nodes.append(
                    SimpleNamespace(
                        parent=parent,
                        depth=depth,
                        words=word_count,
                        members=[],
                        ends=[],
                        below=[],
                    )
                )
            nodes[node_id].members.append(conv_id)
            parent = node_id
        nodes[parent].ends.append(str(conv_id))
    result = []
    for node in reversed(nodes):
        leaf_count = sum(leaf_count for leaf_count, _ in node.below) or 1
        saved_words = (
            sum(saved_words for _, saved_words in node.below)
            + (len(node.members) - 1) * node.words
        )
        parent_id = None
        if node.parent is not None:
            nodes[node.parent].below.append((leaf_count, saved_words))
            parent_id = nodes[node.parent].members[0]
        digest = hashlib.sha256(",".join(node.ends).encode()).hexdigest()
        result.append(
            (
                node.members[0],
                node.depth,
                parent_id,
                len(node.members),
                len(node.below),
                leaf_count,
                saved_words,
                digest,
            )
        )
    return result
