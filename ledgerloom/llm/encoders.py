"""Encode batches of texts as token IDs using a ``tokenizers`` file."""

import os
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, cloudpickle
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import counts_to_offsets
from ledgerloom.llm.batches import CHUNK_BYTES, text_chunk_slices

REMEMBERED_WORDS = 600_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_PORTION_BYTES = 4 * CHUNK_BYTES
_BLOCK_BYTES = 12 << 20

EncodedChunk = tuple[slice, np.ndarray, np.ndarray]


class _PickleByValue:
    """Wrapper that serializes ``value`` with cloudpickle and unpickles as ``value`` itself.

    Broadcasts use standard pickle, which would require the value's class to be importable on executors.
    """

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


class WorkerResource:
    """Base class for objects that are expensive to load and keep cached state for the lifetime of a worker."""

    def broadcast(self, sc: SparkContext) -> Broadcast:
        """Broadcast this object so it is loaded once per worker process rather than once per task."""
        return sc.broadcast(_PickleByValue(self))


class TextEncoder(WorkerResource):
    """Encoder that tokenizes each text without truncation, padding or added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def token_ids(self, texts: pa.Array) -> Iterator[EncodedChunk]:
        """Yield the row slice, flattened token IDs and per-text offsets for each chunk of ``texts``."""
        for chunk in text_chunk_slices(texts, _PORTION_BYTES):
            id_lists = self._encode(texts[chunk])
            yield chunk, id_lists.flatten().to_numpy(), counts_to_offsets(
                id_lists.value_lengths().to_numpy()
            )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._encode(texts).value_lengths().to_numpy()

    def _encode(self, texts: pa.Array) -> pa.Array:
        # Each task has a single core, and every extra tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = (
            self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            for chunk in text_chunk_slices(texts, _PORTION_BYTES)
        )
        return pa.chunked_array(
            ([encoding.ids for encoding in batch] for batch in batches), _TOKEN_IDS_TYPE
        ).combine_chunks()


class WordEncoder(TextEncoder):
    """Encoder that caches token IDs per word and tokenizes only cache misses.

    Requires a tokenizer that drops whitespace and encodes each word independently. The cache holds the first
    ``REMEMBERED_WORDS`` distinct words seen, which tend to include the most frequent ones.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def token_ids(self, texts: pa.Array) -> Iterator[EncodedChunk]:
        """Yield encoded chunks in the same format as ``TextEncoder.token_ids``."""
        for block in text_chunk_slices(texts, _BLOCK_BYTES):
            for chunk, ids, offsets in self._block_ids(texts[block]):
                yield slice(
                    block.start + chunk.start, block.start + chunk.stop
                ), ids, offsets

    def _block_ids(self, texts: pa.Array) -> Iterator[EncodedChunk]:
        word_offsets, codes, dictionary = self._number_words(texts)
        ids = pa.concat_arrays(
            [self._ids, self._encode(dictionary[len(self._words) :])]
        )
        self._words, self._ids = dictionary[:REMEMBERED_WORDS], ids[:REMEMBERED_WORDS]
        for chunk in text_chunk_slices(texts, _PORTION_BYTES):
            id_lists = ids.take(
                codes[word_offsets[chunk.start] : word_offsets[chunk.stop]]
            )
            chunk_offsets = (
                word_offsets[chunk.start : chunk.stop + 1] - word_offsets[chunk.start]
            )
            yield chunk, id_lists.flatten().to_numpy(), counts_to_offsets(
                id_lists.value_lengths().to_numpy()
            )[chunk_offsets]

    def _number_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Dictionary-encode the words, returning per-text word offsets, codes and the dictionary (cached words first)."""
        # Unlike Arrow's default allocator, this one releases the large temporary tables to the OS immediately.
        pool = pa.system_memory_pool()
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.string()), memory_pool=pool
        )
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, word_lists.flatten()], pool),
            memory_pool=pool,
        )
        return (
            counts_to_offsets(word_lists.value_lengths().to_numpy()),
            encoded.indices[len(self._words) :],
            encoded.dictionary,
        )
