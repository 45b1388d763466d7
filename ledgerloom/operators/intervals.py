"""Dyadic interval decomposition, which turns an integer point-in-interval join into an equi-join.

A *cell* at ``level`` k is a range of 2^k integers that differ only in their lowest k bits. An interval decomposes into
at most two cells per level, and a point falls in exactly one cell per level. Intervals can therefore be pre-aggregated
per cell before the join, so point-interval pairs are never materialized, however deeply the intervals nest.
"""

from pyspark.sql import DataFrame


def cell_index_expr(value: str) -> str:
    """Return a SQL expression for the index of the cell containing ``value`` at the row's ``level``."""
    return f"shiftright(bigint({value}), level)"


def explode_cells(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each inclusive interval ``[start, end]`` into disjoint cells, identified by ``level`` and ``cell``."""
    cell_before = cell_index_expr(f"{start} - 1L")
    cell_after = cell_index_expr(f"{end} + 1L")
    inner_siblings = f"array(if({cell_before} % 2 = 0, {cell_before} + 1, NULL), if({cell_after} % 2 != 0, {cell_after} - 1, NULL))"
    return (
        intervals.filter(f"{start} <= {end}")
        .selectExpr(
            "*", f"explode(sequence(0, length(bin({end} + 1L - {start})) - 1)) AS level"
        )
        .filter(f"{cell_after} - {cell_before} > 1")
        .selectExpr("*", f"explode({inner_siblings}) AS cell")
        .filter("cell IS NOT NULL")
    )
