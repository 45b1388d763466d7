"""Vectorized word tokenization that stores words as offsets into one buffer, avoiding a Python object per word."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import expand_ranges, counts_to_offsets, xxh64


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from byte value to the 1-based index of its first matching pattern, or 0 for separators."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NON_WHITESPACE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return xxh64(self.data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the first word index of every n-gram of ``size`` words. N-grams never cross text boundaries."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts() - size + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> list[bytes]:
        """Return the bytes spanned by each phrase of ``sizes`` words, starting at the words in ``start_indices``."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + sizes - 1].tolist(),
        )
        return [self.data[start:end] for start, end in spans]

    def strings(self) -> pa.Array:
        """Return the words as an Arrow array. The texts must be valid UTF-8."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def single_spaced(self) -> "Words":
        """Return a copy with separators normalized to exactly one space after each word."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        gap_starts = np.append(0, self.ends + 1)
        gap_lengths = np.append(self.starts, len(buffer)) - gap_starts
        nonempty_gaps = np.flatnonzero(gap_lengths > 0)
        data = np.delete(
            buffer, expand_ranges(gap_starts[nonempty_gaps], gap_lengths[nonempty_gaps])
        ).tobytes()
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        return self._replace(data=data, starts=offsets[:-1], ends=offsets[1:] - 1)


def split_words(
    texts: Sequence[bytes], byte_classes: bytes = NON_WHITESPACE_CLASSES
) -> Words:
    """Tokenize texts into maximal runs of bytes of the same non-separator class. Space must be a separator."""
    data = b" ".join([*texts, b""])
    class_ids = np.frombuffer((b" " + data).translate(byte_classes), np.uint8)
    transitions = np.flatnonzero(class_ids[1:] != class_ids[:-1])
    start_indices = np.flatnonzero(class_ids[transitions + 1] != 0)
    starts = transitions[start_indices]
    bounds = np.searchsorted(
        starts, counts_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(data, starts, transitions[start_indices + 1], bounds)
