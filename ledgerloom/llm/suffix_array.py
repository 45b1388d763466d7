"""Find maximal repeats in one bucket of a corpus suffix array with a stack-based scan of its LCP intervals."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Sentinel byte value: the adjacent byte differs between occurrences of a string, or is missing for one of them.
LEFT_DIVERSE = -1


class Piece(NamedTuple):
    """A run of consecutive suffixes of one text that belong to the same bucket.

    ``start`` is the position of the first suffix and ``suffixes`` is their count. They share ``data``, which is long
    enough to cover any repeat. ``lead`` is the offset in ``data`` of the anchor common to all pieces in the bucket.
    ``before`` is the byte preceding ``data``, or None if no repeat extends that far.
    """

    text_id: int
    start: int
    suffixes: int
    lead: int
    before: int | None
    data: bytes


class SuffixArray(NamedTuple):
    """Sorted suffixes, each stored as a piece index and an offset into that piece, and their maximal repeats.

    A repeat ``(length, low, high)`` occurs at every suffix in the range ``[low, high)``.
    """

    pieces: np.ndarray
    offsets: np.ndarray
    repeats: list[tuple[int, int, int]]


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix (LCP)."""
    length = min(len(first), len(second))
    if first[:length] == second[:length]:
        return length
    return int(
        (
            np.frombuffer(first, np.uint8, length)
            != np.frombuffer(second, np.uint8, length)
        ).argmax()
    )


def find_maximal_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int | None], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, low, high)`` for each left-diverse LCP interval with a depth of at least ``min_length``.

    ``lcp[i]`` is the LCP length of sorted suffixes ``i`` and ``i + 1``, and ``prev_bytes[i]`` precedes suffix ``i``.
    An LCP interval is right-maximal by definition. It is also left-maximal if the preceding byte changes anywhere
    within it. None is treated as distinct from every value, including itself.
    """
    stack, last_change = [], 0
    for high, depth in enumerate([*lcp, 0], 1):
        low = high - 1
        while stack and stack[-1][0] > depth:
            length, low = stack.pop()
            if last_change > low:
                yield length, low, high
        if depth >= min_length:
            if not stack or stack[-1][0] < depth:
                stack.append((depth, low))
            if prev_bytes[high] is None or prev_bytes[high] != prev_bytes[high - 1]:
                last_change = high


def scan_block(
    suffixes: Sequence[bytes], prev_bytes: Sequence[int | None], min_length: int
) -> Iterator[tuple[bytes, int, int, int, int, int]]:
    """Scan one contiguous block of a suffix array that is split across several blocks.

    Yields ``(md5, length, low, high, left, right)`` for each candidate maximal repeat. ``left`` and ``right`` are the
    adjacent bytes shared by all its occurrences in this block, or ``LEFT_DIVERSE``. An interval that touches neither
    block boundary is complete, so the stack scan resolves it locally. Any other is a prefix of the first or last suffix
    and may continue in an adjacent block, so all such prefixes are emitted for aggregation across blocks.
    """
    size = len(suffixes)
    lcp = [common_prefix_length(*pair) for pair in pairwise(suffixes)]
    for length, low, high in find_maximal_intervals(lcp, prev_bytes, min_length):
        if low > 0 and high < size:
            yield hashlib.md5(
                suffixes[low][:length], usedforsecurity=False
            ).digest(), length, low, high, LEFT_DIVERSE, LEFT_DIVERSE

    left_bytes = np.array(
        [LEFT_DIVERSE if byte is None else byte for byte in prev_bytes]
    )
    change_counts = np.cumsum(np.diff(left_bytes, prepend=left_bytes[0]) != 0)
    for is_first, boundary_suffix, lcp_from_boundary in (
        (True, suffixes[0], lcp),
        (False, suffixes[-1], lcp[::-1]),
    ):
        lengths = np.arange(min_length, len(boundary_suffix) + 1)
        counts = np.searchsorted(
            -np.minimum.accumulate([len(boundary_suffix), *lcp_from_boundary]),
            -lengths,
            side="right",
        )
        digest = hashlib.md5(boundary_suffix[: min_length - 1], usedforsecurity=False)
        for length, count in zip(lengths.tolist(), counts.tolist()):
            digest.update(boundary_suffix[length - 1 : length])
            low, high = (0, count) if is_first else (size - count, size)
            if is_first or low > 0:
                left = (
                    int(left_bytes[low])
                    if change_counts[low] == change_counts[high - 1]
                    else LEFT_DIVERSE
                )
                min_next, max_next = (
                    suffixes[rank][length : length + 1] for rank in (low, high - 1)
                )
                yield digest.digest(), length, low, high, left, (
                    min_next[0] if min_next and min_next == max_next else LEFT_DIVERSE
                )


def scan_bucket(pieces: Sequence[Piece], min_length: int) -> Iterator[SuffixArray]:
    """Sort the suffixes of a bucket and scan them for maximal repeats.

    Suffixes that share a prefix of ``min_length`` bytes start at the same distance before their anchors, so each
    distance is sorted separately. Only distances at which the left contexts of two pieces diverge can contain a
    left-diverse interval.
    """
    left_contexts = sorted(piece.data[: piece.lead][::-1] for piece in pieces)
    for distance in {common_prefix_length(*pair) for pair in pairwise(left_contexts)}:
        sorted_entries = sorted(
            (
                piece.data[offset:],
                piece_index,
                offset,
                piece.data[offset - 1] if offset else piece.before,
            )
            for piece_index, piece in enumerate(pieces)
            if 0 <= (offset := piece.lead - distance) < piece.suffixes
        )
        if len(sorted_entries) > 1:
            suffixes, piece_indices, offsets, prev_bytes = zip(*sorted_entries)
            lcp = [common_prefix_length(*pair) for pair in pairwise(suffixes)]
            if repeats := list(find_maximal_intervals(lcp, prev_bytes, min_length)):
                yield SuffixArray(np.array(piece_indices), np.array(offsets), repeats)
