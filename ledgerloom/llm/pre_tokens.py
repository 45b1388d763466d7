"""BPE pre-tokens stored as offsets into a single buffer, and a compact cache of their token counts.

BPE never merges across the pre-tokens produced by its split pattern: contractions, runs of letters, digits or symbols
with an optional leading space, and whitespace. A text's token count is therefore the sum of its pre-tokens' counts.
Vocabularies without that pattern still never merge the end of a word with the following space, so texts are split there.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm.arrays import combine, counts_to_offsets

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
# A key is two 64-bit words: up to 15 bytes of the pre-token, plus one length byte.
KEY_BYTES = 15
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class PreTokens(NamedTuple):
    """Pre-tokens in one buffer, padded by the size of a key. Pre-token ``i`` is ``data[edges[i]:edges[i + 1]]``."""

    data: bytes
    edges: np.ndarray

    def strings(self) -> pa.Array:
        """Return the pre-tokens as a zero-copy Arrow array."""
        return pa.LargeStringArray.from_buffers(
            len(self.edges) - 1, pa.py_buffer(self.edges), pa.py_buffer(self.data)
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two 64-bit words of each key. Keys are collision-free for pre-tokens of up to ``KEY_BYTES`` bytes."""
        starts = self.edges[:-1]
        sizes = np.minimum(np.diff(self.edges), KEY_BYTES + 1)
        words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        tails = words[starts + 8] & _MASKS[np.clip(sizes - 8, 0, 7)]
        return (
            words[starts] & _MASKS[np.minimum(sizes, 8)],
            tails | sizes.view(np.uint64) << 56,
        )


def concat_pre_tokens(pieces: list[bytes]) -> PreTokens:
    """Concatenate ``pieces`` into one buffer, treating each as a single pre-token."""
    return PreTokens(
        b"".join([*pieces, bytes(KEY_BYTES + 1)]),
        counts_to_offsets([len(piece) for piece in pieces]),
    )


def split_before_spaces(texts: list[bytes]) -> tuple[PreTokens, np.ndarray]:
    """Split texts into words, keeping leading ASCII spaces attached to each word.

    Returns the pre-tokens and an offsets array: the index of each text's first pre-token, followed by the total count.
    """
    data, offsets = concat_pre_tokens(texts)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.append(False, is_space[1:] & ~is_space[:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return PreTokens(data, boundaries), np.searchsorted(boundaries, offsets)


class PreTokenizer:
    """Vectorized pre-tokenizer that splits texts exactly as the tokenizer's pattern would.

    Character classes (letter, digit, whitespace) depend on the Unicode version, so each character is classified by
    the tokenizer library on first occurrence and the result is cached.
    """

    def __init__(self):
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def split(self, texts: list[bytes]) -> tuple[PreTokens, np.ndarray]:
        """Split valid UTF-8 texts into pre-tokens.

        Returns the pre-tokens and an offsets array: the index of each text's first pre-token, followed by the total count.
        """
        data, offsets = concat_pre_tokens(texts)
        byte_values = np.frombuffer(data, np.uint8)
        size = offsets[-1]
        char_classes = self._byte_kinds(data)
        is_text_start = np.zeros(len(data), bool)
        is_text_start[offsets] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run. If it is an ASCII space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_boundary[last_whitespace[byte_values[last_whitespace] == ord(" ")] + 1] = (
            False
        )
        while (is_continuation := byte_values[last_whitespace] >> 6 == 2).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero(is_boundary & (byte_values == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[
                    (byte_values[matches + distance] == letter)
                    & ~is_text_start[matches + distance]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        boundaries = np.flatnonzero(is_boundary[: size + 1])
        return PreTokens(data, boundaries), np.searchsorted(boundaries, offsets)

    def _byte_kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data.translate(self._ascii_kinds)), np.uint8
        )
        non_ascii_indices = np.flatnonzero(char_classes == _UNSEEN)
        characters = np.frombuffer(data, np.uint8)[non_ascii_indices].tobytes().decode()
        code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        char_classes[non_ascii_indices] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds[code_points]


class TokenCountCache:
    """Open-addressing hash table mapping pre-tokens of up to ``KEY_BYTES`` bytes to their token counts.

    It stores full keys rather than hashes, so there are no false positives. Each slot takes 17 bytes and the load
    factor is at most 0.5. Pre-tokens listed first get the shortest probe sequences.
    """

    def __init__(self, pre_tokens: list[bytes], token_counts: np.ndarray):
        capacity = 2 << max(len(pre_tokens) - 1, 0).bit_length()
        self._heads, self._tails = np.zeros((2, capacity), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        heads, tails = concat_pre_tokens(pre_tokens).keys()
        pending = np.arange(len(pre_tokens))
        slots = self._home(heads, tails)
        while len(pending):
            unique_slots, insert_indices = np.unique(slots, return_index=True)
            insert_indices = insert_indices[self._lengths[unique_slots] == 0]
            for column, values in (
                (self._heads, heads),
                (self._tails, tails),
                (self._lengths, token_counts),
            ):
                column[slots[insert_indices]] = values[pending[insert_indices]]
            pending = np.delete(pending, insert_indices)
            slots = self._next(np.delete(slots, insert_indices))

    def find(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a cache miss."""
        heads, tails = pre_tokens.keys()
        token_counts = np.zeros(len(heads), np.int64)
        pending = np.arange(len(heads))
        slots = self._home(heads, tails)
        while len(pending):
            slot_counts = self._lengths[slots]
            is_hit = (self._heads[slots] == heads) & (self._tails[slots] == tails)
            token_counts[pending] = slot_counts * is_hit
            collisions = np.flatnonzero(~is_hit & (slot_counts != 0))
            pending = pending[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = self._next(slots[collisions])
        return token_counts

    def _home(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return combine(heads, tails).view(np.int64) & len(self._lengths) - 1

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & len(self._lengths) - 1
