"""Running sums over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    over_clause,
)


def add_exclusive_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add, under each name of ``sums``, the sum of its expression over the group's earlier rows (0 if none).

    ``chunk`` cuts a group into stretches and must not decrease along ``order``. Every stretch is summed by a
    window of its own, and only one total per stretch meets the others of its group. Keys must not be null.
    """
    # A nullable chunk would get a filter on one side of the join only, and the input would be computed twice.
    chunked = rows.selectExpr("*", f"coalesce({chunk}, 0) AS _chunk")
    stretch = [*keys, "_chunk"]
    earlier_stretches = over_clause(keys, "_chunk", FRAME_BEFORE_CURRENT_ROW)
    carried = (
        chunked.groupBy(*stretch)
        .agg(*exprs(*(f"sum({term}) AS {name}" for name, term in sums.items())))
        .selectExpr(
            *stretch,
            *(f"sum({name}) {earlier_stretches} AS _carried_{name}" for name in sums),
        )
    )
    earlier_rows = over_clause(stretch, order, FRAME_BEFORE_CURRENT_ROW)
    totals = [
        f"coalesce(_carried_{name}, 0) + coalesce(sum({term}) {earlier_rows}, 0) AS {name}"
        for name, term in sums.items()
    ]
    return chunked.join(carried, stretch).selectExpr(*rows.columns, *totals)
