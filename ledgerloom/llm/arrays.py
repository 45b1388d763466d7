"""Vectorized NumPy helpers for use inside a task: ranges, hashes and sliding-window minima."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows equal in all ``columns``, followed by the end index of the last."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    packed = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & _LOW_32_MASK).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * _P1 + second)


def xxh64(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute XXH64 for many slices of ``data``. Short slices are vectorized, as per-call overhead would dominate."""
    lengths = ends - starts
    aligned = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")

    def read_uint64(positions: np.ndarray) -> np.ndarray:
        index = positions >> 3
        shift = ((positions & 7) << 3).astype(np.uint64)
        return (aligned[index] >> shift) | (aligned[index + 1] << (63 - shift) << 1)

    state = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(read_uint64(starts[rows] + offset) * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4
    tail = read_uint64(starts + (lengths & ~7))
    rows = np.flatnonzero((lengths & 4) != 0)
    state[rows] = (
        _rotate_left(state[rows] ^ (tail[rows] & _LOW_32_MASK) * _P1, 23) * _P2 + _P3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero((lengths & 3) > offset)
        state[rows] = (
            _rotate_left(state[rows] ^ ((tail[rows] >> 8 * offset) & 0xFF) * _P5, 11)
            * _P1
        )

    hashes = mix64(state)
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    slices = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.array(
        [xxhash.xxh64_intdigest(data[start:end], seed) for start, end in slices],
        np.uint64,
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
