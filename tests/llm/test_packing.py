"""Tests that packing preserves every document's token ids and uses as few sequences as standard best-fit decreasing."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import encoders
from ledgerloom.llm.inputs import get_word_tokenizer_path
from ledgerloom.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.support import documents, make_random_text, make_overlapping_corpus
from tests.support import as_tuples

EDGE_CASE_TEXTS = [
    "It's é ́x ΟΔΟΣ İ 12,5%",
    "a<|endoftext|>b  c d\x1c\x00e",
    "😀" * 40,
    "  lead\r\n",
]


def expected_pieces(docs, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), zlib.crc32(
                piece_ids.tobytes()
            ), piece_ids.tobytes()


@pytest.mark.parametrize(
    "name, word_level", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_across_multiple_shards(spark, name, word_level):
    tokenizer_path = os.path.join(os.path.dirname(get_word_tokenizer_path()), name)
    docs = [
        *make_overlapping_corpus(1),
        *enumerate(EDGE_CASE_TEXTS),
        (5000, make_random_text(random.Random(1), 20_000)),
    ]
    packed_df = pack_documents(
        documents(spark, docs),
        tokenizer_path,
        256,
        word_level=word_level,
        documents_per_shard=30,
    ).cache()
    rows = as_tuples(packed_df)
    assert Counter(row[:6] for row in rows) == Counter(
        expected_pieces(docs, tokenizer_path, 256)
    )

    sequences = {}
    for *_, ids, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        assert 4 * offset == len(sequences.setdefault(sequence_id, b""))
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) <= 4 * 256
    assert len(sequences) <= 1.02 * sum(row[3] for row in rows) / 256 + 3
    assert (
        dict(as_tuples(assemble_sequences(packed_df).select("sequence_id", "ids")))
        == sequences
    )
    packed_df.unpersist()


def test_word_encoder_matches_text_encoder_with_small_cache(monkeypatch):
    def encode_rows(encoder_cls):
        return {
            rows.start + index: row_token_ids.tolist()
            for rows, ids, offsets in encoder_cls(get_word_tokenizer_path()).token_ids(
                texts
            )
            for index, row_token_ids in enumerate(np.split(ids, offsets[1:-1]))
        }

    for name, value in {
        "REMEMBERED_WORDS": 300,
        "_BLOCK_BYTES": 9000,
        "_PORTION_BYTES": 2000,
    }.items():
        monkeypatch.setattr(encoders, name, value)
    texts = pa.array(
        [text or "" for _, text in make_overlapping_corpus(2)] + EDGE_CASE_TEXTS
    )
    assert encode_rows(encoders.WordEncoder) == encode_rows(encoders.TextEncoder)


def test_eos_token_gets_separate_piece_when_document_fills_sequence(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "a a a a"), (2, "a a"), (3, None)]),
        get_word_tokenizer_path(),
        4,
        word_level=True,
    )
    actual = as_tuples(
        packed_df.orderBy("sequence_id", "offset").select(
            "doc_id", "piece", "length", "sequence_id", "offset"
        )
    )
    assert actual == [
        (1, 0, 4, 0, 0),
        (2, 0, 3, 1, 0),
        (1, 1, 1, 1, 3),
        (3, 0, 1, 2, 0),
    ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(400)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (packer.opened - len(free_space))
        assert free_space[sequence_id] == best_fit_space == capacity - offset
        free_space[sequence_id] -= length


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), get_word_tokenizer_path(), word_level=True
        ).count()
        == 0
    )
