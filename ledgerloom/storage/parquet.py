"""Parquet writer options for efficient point lookups by address or hash."""

from collections.abc import Iterable

# One eighth of Parquet's default, since lookups skip data at row group granularity.
ROW_GROUP_BYTES = 16 << 20
_BLOOM_FILTER_FPP = 1e-4
# Parquet builds Bloom filters of this many sizes at once and keeps the smallest one that is large enough.
_BLOOM_FILTER_CANDIDATES = 10


def build_lookup_write_options(
    unique: Iterable[str] = (),
    low_cardinality: Iterable[str] = (),
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> dict[str, str]:
    """Build writer options for small row groups that equality filters on the given columns can skip.

    A ``low_cardinality`` column, such as a token, uses dictionary filtering and gets a Bloom filter only where the
    dictionary overflows. A mostly ``unique`` column, such as a wallet or hash, always gets a Bloom filter. This matters
    because Parquet skips a row group for ``a = x OR b = x`` only if both columns use the same kind of filter.
    """
    options = {
        "parquet.block.size": str(row_group_bytes),
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for column in unique:
        options |= _bloom_filter_options(column) | {
            f"parquet.enable.dictionary#{column}": "false"
        }
    for column in low_cardinality:
        options |= _bloom_filter_options(column)
    return options


def _bloom_filter_options(column: str) -> dict[str, str]:
    settings = {
        "enabled": "true",
        "fpp": str(_BLOOM_FILTER_FPP),
        "candidates.number": str(_BLOOM_FILTER_CANDIDATES),
    }
    return {
        f"parquet.bloom.filter.{name}#{column}": value
        for name, value in settings.items()
    }
