"""Stablecoin pool classification from pool histories: these pools have lower yields and less volatile TVL."""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.learning.linear import linear_sql
from ledgerloom.offchain.yields import (
    explode_chart_points,
    get_latest_listings,
    get_latest_charts,
)
from ledgerloom.plans.concurrency import run_concurrently
from ledgerloom.plans.scratch import ScratchSpace

NUM_FOLDS = 4

# The volatility features span orders of magnitude, so they are log-transformed.
FEATURES = {
    "yield_level": "avg(yield)",
    "yield_spread": "ln(stddev_pop(yield) + 0.001)",
    "yield_step": "ln(avg(abs(yield_change)) + 0.001)",
    "size_level": "avg(size)",
    "size_spread": "ln(stddev_pop(size) + 0.001)",
    "size_step": "ln(avg(abs(size_change)) + 0.001)",
    "lacks_history": "double(count(yield_change) = 0 OR count(size_change) = 0)",
}


def history_features(responses: DataFrame) -> DataFrame:
    """Compute features for every pool with a history, even an empty one. Features that lack enough data are 0."""
    # Append a null record so that pools with an empty history survive the explode. The aggregates ignore it.
    histories_df = get_latest_charts(responses).withColumn(
        "records", F.expr("array_append(records, NULL)")
    )
    time_window = over_clause(["pool"], "observed_at NULLS LAST, position")
    return (
        explode_chart_points(histories_df)
        .selectExpr("*", "asinh(apy) AS yield", "asinh(tvl_usd) AS size")
        .selectExpr(
            "*",
            f"if(observed_at IS NULL, NULL, yield - lag(yield) {time_window}) AS yield_change",
            f"if(observed_at IS NULL, NULL, size - lag(size) {time_window}) AS size_change",
        )
        .groupBy("pool")
        .agg(
            *exprs(
                *(f"coalesce({expr}, 0) AS {name}" for name, expr in FEATURES.items())
            )
        )
    )


def classify_pools(responses: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each pool's listed ``label``, if any, and the out-of-fold ``probability`` that it is a stablecoin pool.

    Pools are hashed into folds by id, and each fold is scored by a logistic regression fitted on the others.
    A pool's own label never leaks into its probability, so the two can be compared to find mislabeled listings.
    """
    if num_folds < 2:
        raise ValueError("at least two folds are needed")
    spark = responses.sparkSession
    labels_df = get_latest_listings(responses, [], ["stablecoin"]).withColumnRenamed(
        "stablecoin", "label"
    )
    pools_df = ScratchSpace(spark, "pool-features").save(
        history_features(responses)
        .join(labels_df, "pool", "left")
        .selectExpr("*", f"pmod(xxhash64(pool), {num_folds:d}) AS fold")
    )
    class_counts = (
        pools_df.groupBy("fold")
        .agg(*exprs("count_if(label) AS stable", "count_if(NOT label) AS volatile"))
        .collect()
    )

    def fit_log_odds_sql(fold: int) -> str:
        n_stable, n_volatile = (
            sum(row[name] for row in class_counts if row.fold != fold)
            for name in ("stable", "volatile")
        )
        if not n_stable or not n_volatile:
            return linear_sql([], [], math.log((n_stable + 1) / (n_volatile + 1)))
        train_df = pools_df.filter(f"fold != {fold} AND label IS NOT NULL").select(
            F.expr("double(label) AS label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
        return linear_sql(list(FEATURES), model.coefficients, model.intercept)

    log_odds_exprs = run_concurrently(
        spark, [partial(fit_log_odds_sql, fold) for fold in range(num_folds)]
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, expr in enumerate(log_odds_exprs)
    )
    return pools_df.selectExpr(
        "pool",
        "label",
        f"1 / (1 + exp(-(CASE fold {when_clauses} END))) AS probability",
    )
