"""Best-fit-decreasing packing of tokenized documents into training sequences, without splitting short documents.

Document pieces are repartitioned round-robin into shards, regardless of source or content, and each shard is sorted
by descending length. Each task then streams its shard through a segment tree of remaining capacities, which finds
the best-fitting open sequence for a piece in logarithmic time. With many thousands of pieces per shard, packing
efficiency is close to that of packing the whole dataset at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.llm.arrays import expand_ranges, counts_to_offsets
from ledgerloom.llm.batches import Columns, map_partitions
from ledgerloom.llm.corpus import VALID_TEXT, wrap_documents
from ledgerloom.llm.encoders import TextEncoder, WordEncoder

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_SHARD = 25_000
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


class BestFitPacker:
    """Best-fit bin packer that indexes a shard's open sequences by remaining capacity.

    Leaf ``r`` of the segment tree holds ``r`` if some sequence has exactly that capacity remaining, and 0 otherwise.
    Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest sequence it fits in, or to a new one. Return the sequence ID and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be placed in sequences of {self.capacity}"
            )
        if self._tree[1] < length:
            sequence_id = self.opened
            available = self.capacity
            self.opened += 1
        else:
            available = self._tightest(length)
            sequence_id = self._sequences[available].pop()
            if not self._sequences[available]:
                self._update(available, 0)
        if remaining := available - length:
            self._sequences.setdefault(remaining, []).append(sequence_id)
            self._update(remaining, remaining)
        return sequence_id, self.capacity - available

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _update(self, leaf_index: int, value: int) -> None:
        node = self._leaves + leaf_index
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    word_level: bool = False,
    keep_ids: bool = True,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per document piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, the token ``ids``
    as little-endian 32-bit integers (only if ``keep_ids`` is set), and the assigned ``sequence_id`` and ``offset``.

    Each document is encoded as the token IDs of its full text followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces plus a remainder. A null or empty text is encoded as just ``end_id``.
    Duplicate rows and rows with a null ID are all packed. Pieces of equal length are placed in ``doc_id`` and ``piece``
    order. Other columns are ignored regardless of their names, and empty input returns no rows.

    ``tokenizer_path`` is a local ``tokenizers`` file. Set ``word_level`` if the tokenizer discards whitespace and
    encodes each word independently: known words are then looked up, which is several times faster.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    texts = wrap_documents(docs).selectExpr("doc_id", f"{VALID_TEXT} AS text")
    encoder = (WordEncoder if word_level else TextEncoder)(tokenizer_path).broadcast(
        docs.sparkSession.sparkContext
    )
    pieces = map_partitions(
        texts, partial(_tokenize_and_split, encoder, capacity, end_id), _PIECE_SCHEMA
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *(["ids"] if keep_ids else []),
    )
    shards = pieces.repartition(docs.count() // documents_per_shard + 1)
    return map_partitions(
        shards.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32"),
        partial(_place, capacity),
        f"{pieces.schema.toDDL()}, sequence_id BIGINT, offset BIGINT",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one training row per sequence.

    Each row has the sequence's ``length``, its concatenated ``ids``, and its ``pieces`` for building the attention mask.
    """
    return (
        packed.groupBy("sequence_id")
        .agg(
            *exprs(
                "sum(length) AS length",
                "sort_array(collect_list(struct(offset, doc_id, piece, ids))) AS parts",
            )
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset)) AS pieces",
        )
    )


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for rows, ids, offsets in encoder.value.token_ids(batch["text"]):
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(counts_to_offsets(lengths) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            )
            yield [
                batch["doc_id"][rows].take(doc_indices),
                piece_indices,
                piece_indices * capacity,
                lengths,
                token_bytes,
            ]


def _place(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    packer = BestFitPacker(capacity)
    for batch in batches:
        placements = np.array(
            [packer.place(length) for length in batch["length"].to_numpy().tolist()]
        ).reshape(-1, 2)
        yield [
            *batch.columns,
            (partition_id << 32) + placements[:, 0],
            placements[:, 1],
        ]
