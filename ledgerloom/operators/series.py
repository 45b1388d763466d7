"""Gap filling, forward filling and as-of joins over numbered periods.

A *series* has at most one row per key and ``period``. Because it is already aggregated, the window partition of
even a hot key is bounded by the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import FRAME_THROUGH_CURRENT_ROW, over_clause
from ledgerloom.functions.periods import Span
from ledgerloom.operators.joins import lookup

_RANGE_STEP = 4096
_PERIODS_PER_BLOCK = 32


def explode_range(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end]``, as ``output_col``. Empty ranges yield no rows.

    Values are generated in batches of ``_RANGE_STEP``, so a long range is never materialized as one large array.
    """
    return (
        df.selectExpr(
            "*",
            f"explode(CASE WHEN {start} <= {end} THEN sequence({start}, {end}, {_RANGE_STEP}) END) AS _from",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_RANGE_STEP - 1}, {end}))) AS {output_col}",
        )
        .drop("_from")
    )


def forward_fill(
    series: DataFrame, keys: Sequence[str], span: Span, pad: bool = False
) -> DataFrame:
    """Forward-fill each row over the periods of ``span`` until the next row for its key.

    ``period`` becomes the output period and ``observed`` holds the source row's period. The last row before the
    span is filled into it. With ``pad``, each key's first row is also backfilled to the earlier periods (where
    ``period < observed``), so that every key covers the whole span.

    Only the sparse rows are shuffled. They are densified afterwards, without joining a calendar table.
    """
    intervals = _add_validity_intervals(series, keys, span, pad)
    return intervals.selectExpr("*", "explode(sequence(_begin, _end)) AS period").drop(
        "_begin", "_end"
    )


def _add_validity_intervals(
    series: DataFrame, keys: Sequence[str], span: Span, pad: bool = False
) -> DataFrame:
    """Add ``_begin`` and ``_end``, the inclusive range of periods within ``span`` for which each row is valid."""
    window = over_clause(keys, "observed")
    begin = f"greatest(observed, {span.first})"
    if pad:
        begin = f"if(lag(observed) {window} IS NULL, {span.first}, {begin})"
    return (
        series.withColumnRenamed("period", "observed")
        .selectExpr(
            "*",
            f"{begin} AS _begin",
            f"least(lead(observed) {window} - 1, {span.last}) AS _end",
        )
        .filter("_begin <= _end")
    )


def _block_start_expr(period: str, span: Span) -> str:
    return f"{period} - pmod({period} - {span.first}, {_PERIODS_PER_BLOCK})"


def sum_by_period_block(
    df: DataFrame, keys: Sequence[str], span: Span, value: str
) -> DataFrame:
    """Sum ``value`` per key and period, packed into fixed-length ``sums`` arrays that start at period ``block``.

    Periods without values are null. A key with a long history shuffles one row per block instead of one per period.
    """
    sum_exprs = ", ".join(
        f"sum(if(period - block = {offset}, _value, NULL))"
        for offset in range(_PERIODS_PER_BLOCK)
    )
    return (
        df.selectExpr(
            *keys,
            "period",
            f"{_block_start_expr('period', span)} AS block",
            f"{value} AS _value",
        )
        .groupBy(*keys, "block")
        .agg(F.expr(f"array({sum_exprs}) AS sums"))
    )


def forward_fill_and_join(
    series: DataFrame,
    keys: Sequence[str],
    span: Span,
    other: DataFrame,
    other_keys: Sequence[str],
    column: str,
) -> DataFrame:
    """Forward-fill ``series`` and left join the numeric ``column`` from ``other``, which is also forward-filled.

    ``other_keys`` must be a subset of ``keys``. The join runs on blocks of periods, and rows are densified afterwards.
    """
    block_expr = f"explode(sequence({_block_start_expr('_begin', span)}, _end, {_PERIODS_PER_BLOCK})) AS block"
    other_blocks = sum_by_period_block(
        forward_fill(other, other_keys, span), other_keys, span, column
    )
    return (
        lookup(
            _add_validity_intervals(series, keys, span).selectExpr("*", block_expr),
            other_blocks,
            [*other_keys, "block"],
            "left",
        )
        .selectExpr(
            "*",
            f"explode(sequence(greatest(_begin, block), least(_end, block + {_PERIODS_PER_BLOCK - 1}))) AS period",
        )
        .selectExpr("*", f"sums[int(period - block)] AS {column}")
        .drop("_begin", "_end", "block", "sums")
    )


def fill_with_zeros(
    series: DataFrame, keys: Sequence[str], span: Span, measures: Sequence[str]
) -> DataFrame:
    """Return one row per key and period of ``span``, with ``measures`` set to 0 for missing periods.

    Rows outside the span contribute no values, but their keys still appear in the output.
    """
    zero_filled = [
        f"if(period = observed, {measure}, 0) AS {measure}" for measure in measures
    ]
    return forward_fill(series, keys, span, pad=True).selectExpr(
        *keys, "period", *zero_filled
    )


def as_of(
    df: DataFrame, series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the latest ``series`` row at or before each row's ``period``, or nulls if there is none.

    All rows for a key go into one window partition, so ``df`` must have few rows per key and period. Use
    ``as_of_join`` for fact tables.
    """
    updates = series.selectExpr(
        *keys, "period", f"struct({', '.join(columns)}) AS _update"
    )
    window = over_clause(keys, "period, _update IS NULL", FRAME_THROUGH_CURRENT_ROW)
    return (
        df.unionByName(updates, allowMissingColumns=True)
        .selectExpr("*", f"last(_update, true) {window} AS _known")
        .filter("_update IS NULL")
        .selectExpr(*df.columns, "_known.*")
    )


def as_of_join(
    facts: DataFrame, series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``as_of`` to a fact table with any number of rows per key.

    The window runs only over the distinct keys and periods in ``facts``. The results are joined back with the
    period as part of the join key, which spreads a hot key across partitions.
    """
    join_keys = [*keys, "period"]
    as_of_values = as_of(facts.selectExpr(*join_keys).distinct(), series, keys, columns)
    return lookup(facts, as_of_values, join_keys, "left")
