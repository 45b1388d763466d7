"""Sorting and top-k selection per group. Groups are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import over_clause, order_keys_by_selectivity


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` of the latest row per group by ``order``. Nulls sort lowest."""
    latest_expr = (
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order)})) AS _winner"
    )
    return (
        rows.groupBy(*order_keys_by_selectivity(keys))
        .agg(F.expr(latest_expr))
        .selectExpr(*keys, "_winner.*")
    )


def top_k(rows: DataFrame, keys: Sequence[str], order: str, k: int) -> DataFrame:
    """Return the first ``k`` rows per group by the ``ORDER BY`` list ``order``, with a 1-based ``rank``.

    Spark rewrites the filter as a map-side group limit, so each task shuffles at most ``k`` rows per group.
    This also applies when ``keys`` is empty and all rows form a single group.
    """
    return rows.selectExpr(
        "*", f"row_number() {over_clause(keys, order)} AS rank"
    ).filter(f"rank <= {k:d}")


def in_order(rows: DataFrame, order: Column) -> DataFrame:
    """Sort globally by a single column that may be skewed or have low cardinality, such as a year.

    ``orderBy`` would send all rows with the same value to one task. Here ties are split by source partition ID
    and left unordered, which also lets Spark use a radix sort.
    """
    return rows.repartitionByRange(order, F.spark_partition_id()).sortWithinPartitions(
        order
    )
