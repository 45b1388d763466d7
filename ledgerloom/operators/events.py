"""Next-event lookup that scales to any number of events per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import Frequency
from ledgerloom.operators.joins import lookup


def add_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    bucket_expr: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the time of the key's first event strictly after each row, or null if there is none.

    Both inputs must have ``keys`` and ``time_col``. To avoid joining rows to individual events, each key is searched
    one time bucket at a time, and only the first event of each bucket is compared across buckets. ``bucket_expr`` must
    be non-decreasing in ``time_col`` and defaults to hourly buckets of a timestamp.
    """
    bucket_keys = [*keys, "_stretch"]
    event_time = f"if(_is_event, {time_col}, NULL)"
    timeline = (
        df.selectExpr(*keys, time_col, "false AS _is_event")
        .union(events.selectExpr(*keys, time_col, "true"))
        .groupBy(*keys, time_col)
        .agg(*exprs("any(_is_event) AS _is_event", "NOT every(_is_event) AS _is_asked"))
        .withColumn(
            "_stretch", F.expr(bucket_expr or Frequency.HOUR.number_sql(time_col))
        )
    )
    next_in_later_buckets = (
        timeline.groupBy(*bucket_keys)
        .agg(*exprs(f"min({event_time}) AS _first", "any(_is_asked) AS _is_asked"))
        .selectExpr(
            *bucket_keys,
            "_is_asked",
            f"min(_first) {over_clause(keys, '_stretch DESC', FRAME_BEFORE_CURRENT_ROW)} AS _beyond",
        )
        .filter("_is_asked")
        .drop("_is_asked")
    )
    next_events = (
        timeline.selectExpr(
            "*",
            f"min({event_time}) {over_clause(bucket_keys, f'{time_col} DESC', FRAME_BEFORE_CURRENT_ROW)} AS _within",
        )
        .filter("_is_asked")
        .transform(lookup, next_in_later_buckets, bucket_keys)
        .selectExpr(*keys, time_col, f"coalesce(_within, _beyond) AS {output_col}")
    )
    return lookup(df, next_events, [*keys, time_col])
