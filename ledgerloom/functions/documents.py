"""Helpers for JSON stored in variant columns, which distinguish a missing key from an explicit null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_variant_field(variant_col: str, path: Sequence[str], data_type: str) -> Column:
    return F.try_variant_get(
        F.expr(variant_col), "$" + "".join(f'["{key}"]' for key in path), data_type
    )


def json_kind(variant_col: str) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, or ``nested`` for an array or object."""
    return F.expr(
        f"""map('VOID', 'null', 'STRI', 'string', 'BOOL', 'boolean', 'ARRA', 'nested', 'OBJE', 'nested',
                'BIGI', 'number', 'DECI', 'number', 'DOUB', 'number')[left(schema_of_variant({variant_col}), 4)]"""
    )


def has_array(variant_col: str, path: Sequence[str]) -> Column:
    """Check whether the value at ``path`` is an array, including an empty one."""
    return F.isnotnull(_get_variant_field(variant_col, path, "array<variant>"))


def is_absent(variant_col: str, path: Sequence[str]) -> Column:
    """Check whether a key on ``path`` is missing. An explicit null along the path does not count as missing."""
    prefix_values = [
        _get_variant_field(variant_col, path[:depth], "variant")
        for depth in range(len(path), -1, -1)
    ]
    return F.isnull(prefix_values[0]) & ~F.is_variant_null(F.coalesce(*prefix_values))


def value_or_default(
    variant_col: str, path: Sequence[str], data_type: str, default: float | str
) -> Column:
    """Return the value at ``path``, or ``default`` if a key on the path is missing. Explicit nulls are preserved."""
    return F.when(is_absent(variant_col, path), default).otherwise(
        _get_variant_field(variant_col, path, data_type)
    )
