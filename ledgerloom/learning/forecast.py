"""One-day-ahead forecasts of pool yields.

Yields are noisy around a slowly moving level. A single model for all pools learns how strongly a yield reverts from
the previous day's value towards its moving averages.
"""

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import over_clause
from ledgerloom.functions.periods import Frequency, Instant
from ledgerloom.learning.linear import linear_sql
from ledgerloom.plans.scratch import ScratchSpace

LOOKBACK_DAYS = (3, 7, 28)
FEATURES = tuple(f"gap_{days}d" for days in LOOKBACK_DAYS)
# The fit shrinks towards these simple smoothing coefficients, with the weight of PRIOR_EXAMPLES pseudo-observations.
PRIOR_COEFFICIENTS = (0.45, 0.3, 0.0)
PRIOR_EXAMPLES = 10


def build_examples(daily_apy: DataFrame) -> DataFrame:
    """Build an example for each day with a previous-day yield, using its gaps to the trailing averages as features."""

    def trailing_avg_sql(days: int) -> str:
        return f"avg(apy) {over_clause(['pool'], 'unix_date(day)', f'RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING')}"

    gap_exprs = [
        f"{trailing_avg_sql(days)} - {trailing_avg_sql(1)} AS {name}"
        for days, name in zip(LOOKBACK_DAYS, FEATURES)
    ]
    examples_df = daily_apy.selectExpr(
        "pool",
        "day",
        "apy AS actual_apy",
        f"{trailing_avg_sql(1)} AS previous_apy",
        *gap_exprs,
    )
    return examples_df.filter("previous_apy IS NOT NULL")


def forecast_apy(daily_apy: DataFrame, start: Instant) -> DataFrame:
    """Train on the days before ``start``, and predict each day from then on."""
    examples_df = ScratchSpace(daily_apy.sparkSession, "apy-examples").save(
        build_examples(daily_apy)
    )
    train_filter = f"unix_date(day) < {Frequency.DAY.number_of(start)}"
    change_expr = linear_sql(FEATURES, _fit_ridge(examples_df.filter(train_filter)))
    return examples_df.filter(f"NOT {train_filter}").selectExpr(
        "pool",
        "day",
        "actual_apy",
        "previous_apy",
        f"previous_apy + {change_expr} AS predicted_apy",
    )


def _fit_ridge(train_df: DataFrame) -> np.ndarray:
    """Fit a ridge regression on changes scaled by each example's magnitude, so that outlier yields cannot dominate.

    Returns ``PRIOR_COEFFICIENTS`` for an empty training set. The prior's influence decreases as examples are added.
    """
    scale_expr = f"greatest(abs(previous_apy), {', '.join(f'abs({name})' for name in FEATURES)}, 0.01D)"
    scaled_df = train_df.selectExpr(
        *(f"{name} / {scale_expr} AS {name}" for name in FEATURES),
        f"least(greatest((actual_apy - previous_apy) / {scale_expr}, -1), 1) AS change",
    )
    moment_exprs = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in scaled_df.columns
        for right in scaled_df.columns
    ]
    count, *sums = scaled_df.selectExpr("count(*)", *moment_exprs).first()
    moments = np.reshape(sums, (len(FEATURES) + 1, -1))
    penalty = PRIOR_EXAMPLES * moments.diagonal().mean() / max(count, 1) + 1e-12
    return np.linalg.solve(
        moments[:-1, :-1] + penalty * np.eye(len(FEATURES)),
        moments[:-1, -1] + penalty * np.array(PRIOR_COEFFICIENTS),
    )
