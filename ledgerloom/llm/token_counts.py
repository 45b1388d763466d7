"""Exact token counts using a two-tier, map-side lookup.

A small set of distinct pre-tokens makes up most of a corpus, so counting rarely needs to call the tokenizer:

1. A compact hash table of token counts for frequent pre-tokens is broadcast and probed in vectorized batches.
2. Misses fall back to a per-worker cache that persists across tasks. Only cache misses are encoded.

No shuffle is needed. Both tiers are bounded and store only tokenizer results, so they never affect the counts.
"""

import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm.arrays import counts_to_offsets
from ledgerloom.llm.batches import (
    Columns,
    map_partitions,
    make_text_udf,
    text_chunk_slices,
)
from ledgerloom.llm.corpus import TEXT, VALID_TEXT, wrap_documents
from ledgerloom.llm.encoders import WorkerResource, TextEncoder
from ledgerloom.llm.pre_tokens import (
    KEY_BYTES,
    TokenCountCache,
    PreTokens,
    PreTokenizer,
    split_before_spaces,
)

# The lookup table takes 4.25 MiB at this size.
TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 1 << 19
WARM_UP_BYTES = 32 << 20
_WARM_UP_TASKS = 4
_MAX_CACHED_LENGTH = 64
_PRE_TOKENS_PER_PROBE = 1 << 16
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

PreTokenSplit = tuple[PreTokens, np.ndarray, np.ndarray | int]


class TwoTierCounter(WorkerResource, ABC):
    """Counts tokens per pre-token. Once broadcast, the counter and its cache persist for the lifetime of the worker."""

    def __init__(self, cache_entries: int):
        self._cache: dict[str, int] = {}
        self._cache_entries = cache_entries
        self.table = TokenCountCache([], np.zeros(0))

    @abstractmethod
    def split(self, texts: pa.Array) -> PreTokenSplit:
        """Return the pre-tokens, each text's offsets into them, and each text's count of tokens outside them."""

    @abstractmethod
    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens the tokenizer produces for each pre-token."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens, bounds, special_counts = self.split(texts)
        lengths = np.zeros(bounds[-1], np.int32)
        for start in range(0, len(lengths), _PRE_TOKENS_PER_PROBE):
            chunk = pre_tokens._replace(
                edges=pre_tokens.edges[start : start + _PRE_TOKENS_PER_PROBE + 1]
            )
            chunk_lengths = self.table.find(chunk)
            misses = np.flatnonzero(chunk_lengths == 0)
            distinct_misses = pc.dictionary_encode(chunk.strings().take(misses))
            chunk_lengths[misses] = self._cached_lengths(distinct_misses.dictionary)[
                distinct_misses.indices.to_numpy()
            ]
            lengths[start : start + len(chunk_lengths)] = chunk_lengths
        return np.diff(counts_to_offsets(lengths)[bounds]) + special_counts

    def _cached_lengths(self, distinct_pre_tokens: pa.Array) -> np.ndarray:
        pre_tokens = distinct_pre_tokens.to_numpy(zero_copy_only=False)
        lengths = np.array(
            [self._cache.get(pre_token, 0) for pre_token in pre_tokens], np.int64
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self.encoded_lengths(distinct_pre_tokens.take(misses))
        new_entries = zip(pre_tokens[misses], lengths[misses].tolist())
        self._cache.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        if len(self._cache) > self._cache_entries:
            self._cache = dict(
                islice(
                    self._cache.items(),
                    len(self._cache) - self._cache_entries // 2,
                    None,
                )
            )
        return lengths


class ByteLevelBPECounter(TwoTierCounter):
    """Token counter for a byte-level BPE stored as a ``tokenizers`` file."""

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        super().__init__(cache_entries)
        self._encoder = TextEncoder(path)
        tokenizer = self._encoder.tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        alters_text = tokenizer.normalizer or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        if not is_byte_level or alters_text:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves its input as it is"
            )
        special_tokens = sorted(
            (token.content.encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")

    def split(self, texts: pa.Array) -> PreTokenSplit:
        """Pre-tokenize the segments between special tokens. Each special token counts as one additional token."""
        segments_by_text = [self._special.split(text) for text in _as_bytes(texts)]
        segment_counts = np.array(
            [len(segments) for segments in segments_by_text], np.int64
        )
        pre_tokens, bounds = self._splitter.split(
            [segment for segments in segments_by_text for segment in segments]
        )
        return pre_tokens, bounds[counts_to_offsets(segment_counts)], segment_counts - 1

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Encode each pre-token separately and return its token count."""
        return self._encoder.lengths(pre_tokens)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer()


class WordLevelCounter(TwoTierCounter):
    """Token counter for a ``tokenizers`` file that drops whitespace and encodes each word independently."""

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        super().__init__(cache_entries)
        self._encoder = TextEncoder(path)
        if self._encoder.lengths(pa.array([" "])).any():
            raise ValueError(f"{path} does not drop white space")

    def split(self, texts: pa.Array) -> PreTokenSplit:
        """Split texts into raw words. The tokenizer handles normalization and special tokens."""
        return *split_before_spaces(_as_bytes(texts)), 0

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Encode each word separately and return its token count."""
        return self._encoder.lengths(pre_tokens)


class SentencePieceCounter(TwoTierCounter):
    """Token counter for a SentencePiece BPE that adds a prefix space and whose pieces contain only leading spaces."""

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        super().__init__(cache_entries)
        self._model = SentencePieceProcessor(model_file=path)
        piece_ids = list(range(len(self._model)))
        probe_text = f" {''.join(map(chr, range(1, 0xD800)))}  "
        preserves_text = self._model.normalize(probe_text) == f" {probe_text}".replace(
            " ", _PIECE_SPACE
        )
        # BPE scores are integer merge ranks, whereas other model types use log probabilities.
        is_bpe = all(score.is_integer() for score in self._model.get_score(piece_ids))
        spans_words = any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE)
            for piece in self._model.id_to_piece(piece_ids)
        )
        if not (preserves_text and is_bpe) or spans_words:
            raise ValueError(
                f"{path} is not a BPE over single words that only puts a space before its input"
            )

    def split(self, texts: pa.Array) -> PreTokenSplit:
        """Split texts into words with leading spaces. Like the model, add a prefix space and treat U+2581 as a space."""
        space_marker = _PIECE_SPACE.encode()
        return (
            *split_before_spaces(
                [
                    text and b" " + text.replace(space_marker, b" ")
                    for text in _as_bytes(texts)
                ]
            ),
            0,
        )

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each word's token count, encoding it after a dummy letter so it gets no extra prefix space."""
        lengths = [
            len(self._model.encode(f"a{word}"))
            for word in ["", *pre_tokens.to_pylist()]
        ]
        return np.array(lengths[1:], np.int64) - lengths[0]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
    warm_up_bytes: int = WARM_UP_BYTES,
    word_level: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the text's ``n_bytes`` and ``n_tokens``, and the original ``document`` for each row.

    ``tokenizer_path`` is a SentencePiece ``.model`` or the ``tokenizers`` file of a byte-level BPE. With ``word_level``,
    it is a ``tokenizers`` file that encodes each word independently. The file is read only on the driver, and
    tokenizers that split text any other way are rejected.

    Texts are counted without truncation, padding or added special tokens. A special token within a text counts as one
    token for ``tokenizers`` and as ordinary text for SentencePiece. Null text is treated as empty, and invalid UTF-8 is
    tokenized as replacement characters. Duplicate rows and rows with null ids are preserved, other columns are passed
    through regardless of their names, and empty input returns no rows.

    The lookup table holds the ``table_entries`` most frequent pre-tokens in a sample of about ``warm_up_bytes``, and each
    worker caches up to ``cache_entries`` more. These three settings trade memory for speed and never affect the result.
    """
    sc = docs.sparkSession.sparkContext
    documents = wrap_documents(docs)
    if tokenizer_path.endswith(".model"):
        counter = SentencePieceCounter(tokenizer_path, cache_entries)
    else:
        counter = (WordLevelCounter if word_level else ByteLevelBPECounter)(
            tokenizer_path, cache_entries
        )
    counter.table = _build_length_table(
        documents, counter, table_entries, warm_up_bytes
    )
    count_udf = make_text_udf(
        partial(_count_batch_tokens, counter.broadcast(sc)), "n_tokens BIGINT"
    )
    return documents.withColumn("counted", count_udf(F.expr(VALID_TEXT))).selectExpr(
        "doc_id",
        f"CAST(octet_length({TEXT}) AS BIGINT) AS n_bytes",
        "counted.n_tokens",
        "document",
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _build_length_table(
    documents: DataFrame, counter: TwoTierCounter, entries: int, warm_up_bytes: int
) -> TokenCountCache:
    """Build the lookup table. A few tasks each sample the start of their partition and emit at most ``entries`` pre-tokens."""
    broadcast_counter = counter.broadcast(documents.sparkSession.sparkContext)
    collect_candidates = partial(
        _collect_frequent_pre_tokens,
        broadcast_counter,
        entries,
        warm_up_bytes // _WARM_UP_TASKS,
    )
    texts = documents.selectExpr(f"{VALID_TEXT} AS text").coalesce(_WARM_UP_TASKS)
    candidates = map_partitions(
        texts, collect_candidates, "pre_token STRING, tokens BIGINT, uses BIGINT"
    ).toArrow()
    broadcast_counter.destroy()
    # Exclude zero-token entries (dropped whitespace), because the hash table uses length 0 to mark an empty slot.
    totals = (
        candidates.filter(pc.field("tokens") > 0)
        .group_by(["pre_token", "tokens"])
        .aggregate([("uses", "sum")])
    )
    most_frequent = totals.sort_by([("uses_sum", "descending")])[:entries]
    return TokenCountCache(
        most_frequent["pre_token"].cast(pa.binary()).to_pylist(),
        most_frequent["tokens"].to_numpy(),
    )


def _collect_frequent_pre_tokens(
    shared: Broadcast, entries: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counter, frequencies = shared.value, Counter()
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in text_chunk_slices(batch["text"])
    ):
        pre_tokens, *_ = counter.split(texts)
        short_pre_tokens = pre_tokens.strings().filter(
            np.diff(pre_tokens.edges) <= KEY_BYTES
        )
        values, counts = pc.value_counts(short_pre_tokens).flatten()
        frequencies.update(
            dict(zip(values.to_numpy(zero_copy_only=False), counts.to_numpy().tolist()))
        )
        if (budget := budget - len(pre_tokens.data)) <= 0:
            break
    most_frequent = dict(frequencies.most_common(entries))
    pre_tokens = pa.array(list(most_frequent), pa.string())
    yield [
        pre_tokens,
        counter.encoded_lengths(pre_tokens),
        list(most_frequent.values()),
    ]


def _count_batch_tokens(shared: Broadcast, texts: pa.Array) -> Columns:
    return [shared.value.count(texts)]
