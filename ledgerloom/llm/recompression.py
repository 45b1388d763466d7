"""Recompression: a locally consistent parsing in which equal passages get equal symbols, except at their boundaries.

A run step replaces each maximal run of one symbol with a new symbol. A pair step partitions the symbols into left and
right sets and merges each left symbol with a right symbol that directly follows it. A symbol's ID and side are both
hashes of its contents, so all tasks of a job build the same global grammar without sharing a dictionary.

A window's *interior* is the range of symbols that cannot be affected by the surrounding context. A run step excludes
the run at each end, because it may extend beyond the window. A pair step excludes a leading right symbol and a
trailing left symbol, because they may pair with symbols outside it. Equal windows have equal interiors at every level.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import combine, mix64

# Pair steps outnumber run steps because repeated words are rare in prose and a run step always shrinks the interior.
STEPS_PER_RUN_STEP = 4
_NAME_BITS = 56


class CompressionLevel(NamedTuple):
    """One level of the symbol hierarchy.

    Symbol ``i`` has ID ``names[i]`` and covers the words in ``[edges[i], edges[i + 1])``. The interior of window
    ``windows[w]`` is the symbol range ``[low[w], high[w])``.
    """

    names: np.ndarray
    edges: np.ndarray
    windows: np.ndarray
    low: np.ndarray
    high: np.ndarray


def iter_compression_levels(
    word_hashes: np.ndarray, window_starts: np.ndarray, window_size: int
) -> Iterator[CompressionLevel]:
    """Yield successive compression levels of ``word_hashes`` until no window has two or more interior symbols.

    Windows are ``window_size`` words long and begin at ``window_starts``. Each level lists only the windows that still
    have at least two interior symbols.
    """
    level = CompressionLevel(
        word_hashes,
        np.arange(len(word_hashes) + 1),
        np.arange(len(window_starts)),
        window_starts,
        window_starts + window_size,
    )
    for step in count(1):
        if not len(level.windows):
            return
        level = (
            _compress_pairs(level, step)
            if step % STEPS_PER_RUN_STEP
            else _compress_runs(level)
        )
        active = np.flatnonzero(level.high - level.low >= 2)
        if len(active) < len(level.windows):
            level = level._replace(
                windows=level.windows[active],
                low=level.low[active],
                high=level.high[active],
            )
        yield level


def compute_window_core_ids(
    word_hashes: np.ndarray, window_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the ID of each window's *core*: the pair of adjacent interior symbols, at any level, covering the most words.

    Equal windows have the same core, as do most neighboring windows. A window too short to have such a pair falls
    back to the hash of its first word.
    """
    core_ids = word_hashes[window_starts] >> 64 - _NAME_BITS
    for symbol_ids, boundaries, windows, low, high in iter_compression_levels(
        word_hashes, window_starts, window_size
    ):
        if len(windows):
            pair_lengths = np.minimum(boundaries[2:] - boundaries[:-2], 0xFF).view(
                np.uint64
            )
            pair_ids = (pair_lengths << _NAME_BITS) | (
                combine(symbol_ids[:-1], symbol_ids[1:]) >> 64 - _NAME_BITS
            )
            core_ids[windows] = np.maximum(
                core_ids[windows], _range_max_query(pair_ids, low, high - 1)
            )
    return core_ids


def _compress_runs(level: CompressionLevel) -> CompressionLevel:
    symbol_ids = level.names
    is_boundary = np.concatenate(([True], symbol_ids[1:] != symbol_ids[:-1], [True]))
    boundaries = np.flatnonzero(is_boundary)
    parents = np.cumsum(is_boundary) - 1
    run_ids = combine(symbol_ids[boundaries[:-1]], np.diff(boundaries).view(np.uint64))
    return CompressionLevel(
        run_ids,
        level.edges[boundaries],
        level.windows,
        parents[level.low] + 1,
        parents[level.high - 1],
    )


def _compress_pairs(level: CompressionLevel, step: int) -> CompressionLevel:
    symbol_ids = level.names.copy()
    low = level.low
    high = level.high
    is_right = mix64(symbol_ids + np.uint64(step)).view(np.int64) < 0
    is_pair_start = ~is_right[:-1] & is_right[1:]
    pair_starts = np.flatnonzero(is_pair_start)
    symbol_ids[pair_starts] = combine(
        symbol_ids[pair_starts], symbol_ids[pair_starts + 1]
    )
    is_boundary = np.concatenate(([True], ~is_pair_start, [True]))
    boundaries = np.flatnonzero(is_boundary)
    parents = np.cumsum(is_boundary) - 1
    low = parents[low + is_right[low]]
    high = parents[high - 1 + is_right[high - 1]]
    return CompressionLevel(
        symbol_ids[boundaries[:-1]], level.edges[boundaries], level.windows, low, high
    )


def _range_max_query(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the maximum of ``values[low:high]`` for many short ranges, using a sparse table."""
    widths = high - low
    floor_log2 = np.array(
        [max(width.bit_length() - 1, 0) for width in range(widths.max() + 1)]
    )
    table = np.empty((floor_log2[-1] + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.maximum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    rows = floor_log2[widths]
    row_offsets = rows * len(values)
    return np.maximum(
        table.ravel()[row_offsets + low],
        table.ravel()[row_offsets + high - (1 << rows)],
    )
