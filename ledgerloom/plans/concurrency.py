"""Helpers that increase parallelism where Spark would otherwise underutilize the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 8


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy input. Spark sizes tasks by bytes and would otherwise create too few."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results. They inherit the caller's job group."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
