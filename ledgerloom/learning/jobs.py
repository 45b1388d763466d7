"""Machine learning jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import FORECAST_START
from ledgerloom.functions.periods import Instant
from ledgerloom.learning.forecast import forecast_apy
from ledgerloom.learning.segments import (
    NUM_PARTITIONS,
    NUM_SEGMENTS,
    segment_wallets,
    wallet_traits,
)
from ledgerloom.learning.stablecoins import NUM_FOLDS, classify_pools
from ledgerloom.offchain.yields import daily_apy
from ledgerloom.sources.tables import read_table, read_tables


def wallet_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = NUM_SEGMENTS,
    partitions: int = NUM_PARTITIONS,
    network: str | None = None,
) -> DataFrame:
    """Cluster wallets by the frequency, token diversity and value of their transfer and swap activity."""
    features_df = wallet_traits(
        *read_tables(spark, data_dir, "token_transfers", "dex_swaps", network=network)
    )
    return segment_wallets(features_df, segments, partitions=partitions)


def pool_apy_forecast(
    spark: SparkSession, data_dir: str, start: Instant = FORECAST_START
) -> DataFrame:
    """Forecast each pool's yield one day ahead with a model trained on all pools' histories."""
    return forecast_apy(
        daily_apy(read_table(spark, data_dir, "yield_responses")), start
    )


def stablecoin_pool_classifier(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Classify stablecoin pools from their histories, including those listed without the stablecoin flag."""
    return classify_pools(read_table(spark, data_dir, "yield_responses"), folds)
