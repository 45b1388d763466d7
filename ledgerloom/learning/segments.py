"""Wallet segmentation by the frequency, token diversity and value of transfer and swap activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import day_number
from ledgerloom.plans.scratch import ScratchSpace

WALLET_KEY = ("network", "wallet")
FEATURES = ("transactions", "tokens", "active_days", "mean_usd", "swap_transactions")
NUM_SEGMENTS = 5
NUM_PARTITIONS = 32


def wallet_traits(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compute activity features for every wallet that has signed a transfer."""
    signed_transfers, signed_swaps = (
        df.withColumnRenamed("origin_from_address", "wallet").filter(
            "wallet IS NOT NULL"
        )
        for df in (transfers, swaps)
    )
    unpivot_expr = """stack(3,
        'transactions', tx_hash, if(amount_usd > 0, amount_usd, NULL),
        'tokens', contract_address, double(NULL),
        'active_days', string(day), double(NULL)) AS (trait, item, usd)"""
    count_features = [feature for feature in FEATURES if feature != "mean_usd"]
    return (
        signed_transfers.withColumn("day", day_number("block_timestamp"))
        .selectExpr(*WALLET_KEY, unpivot_expr)
        .union(
            signed_swaps.selectExpr(
                *WALLET_KEY, "'swap_transactions'", "tx_hash", "NULL"
            )
        )
        .groupBy(*WALLET_KEY, "trait", "item")
        .agg(*exprs("sum(usd) AS usd", "count(usd) AS valued"))
        .groupBy(*WALLET_KEY)
        .agg(
            *exprs(
                *(
                    f"count(item) FILTER (WHERE trait = '{feature}') AS {feature}"
                    for feature in count_features
                ),
                "coalesce(try_divide(sum(usd), sum(valued)), 0) AS mean_usd",
            )
        )
        .filter("tokens > 0")
        .selectExpr(*WALLET_KEY, *FEATURES)
    )


def segment_wallets(
    features_df: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Add each wallet's ``segment``, assigned by k-means on standardized, log-transformed features.

    Segments are numbered from the least active to the most active. Centroid initialization depends on row order,
    so the training data is hash-partitioned into a fixed number of ``partitions`` and sorted within each.
    """
    features_df = ScratchSpace(features_df.sparkSession, "wallet-traits").save(
        features_df
    )
    # Casting to single precision drops the low-order bits of the sums, which vary with summation order.
    log_exprs = [f"double(float(log1p({feature})))" for feature in FEATURES]
    stat_exprs = [
        f"struct(round(avg({expr}), 6), round(stddev_pop({expr}), 6))"
        for expr in log_exprs
    ]
    stats = features_df.selectExpr(*stat_exprs).first()
    scaled_sql = ", ".join(
        f"({expr} - {mean or 0.0!r}D) / {stddev or 1.0!r}D"
        for expr, (mean, stddev) in zip(log_exprs, stats)
    )
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_sql})"))
    )
    k = min(
        num_segments,
        features_df.selectExpr(*log_exprs).distinct().limit(num_segments).count(),
    )
    if k < 2:
        return features_df.withColumn("segment", F.lit(0))

    train_df = vectors_df.repartition(partitions, *WALLET_KEY).sortWithinPartitions(
        *WALLET_KEY
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(train_df)
    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = ", ".join(
        map(str, sorted(range(len(activity_scores)), key=activity_scores.__getitem__))
    )
    segment_expr = (
        f"int(array_position(array({clusters_by_activity}), prediction) - 1) AS segment"
    )
    return model.transform(vectors_df).selectExpr(*features_df.columns, segment_expr)
