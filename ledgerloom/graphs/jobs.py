"""Graph analysis jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graphs import circles, clusters, rank, tracing
from ledgerloom.graphs.edges import value_flows
from ledgerloom.graphs.implied_prices import implied_prices
from ledgerloom.sources.tables import read_table, read_tables


def _read_value_flows(
    spark: SparkSession, data_dir: str, network: str | None
) -> DataFrame:
    return value_flows(
        *read_tables(spark, data_dir, "token_transfers", "dex_swaps", network=network)
    )


def address_clusters(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Cluster each network's addresses into connected components of the value flow graph."""
    return clusters.address_clusters(_read_value_flows(spark, data_dir, network))


def address_flow_rank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = rank.ITERATIONS,
    damping: float = rank.DAMPING,
    network: str | None = None,
) -> DataFrame:
    """Rank each network's addresses using PageRank weighted by USD value."""
    return rank.flow_rank(
        _read_value_flows(spark, data_dir, network), iterations, damping
    )


def fund_tracing(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Trace outflows from the watched wallets to every reachable address."""
    sources = tracing.get_watched_wallets(
        read_table(spark, data_dir, "report_requests", network)
    )
    return tracing.trace_funds(_read_value_flows(spark, data_dir, network), sources)


def implied_token_prices(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Derive daily USD prices for unpriced tokens from their swaps against priced tokens."""
    return implied_prices(
        *read_tables(spark, data_dir, "dex_swaps", "prices_hourly", network=network)
    )


def circular_transfers(
    spark: SparkSession,
    data_dir: str,
    hours: int = circles.MAX_CYCLE_HOURS,
    network: str | None = None,
) -> DataFrame:
    """Detect possible wash activity: two- or three-hop transfer cycles of a token, within a week by default."""
    tables = read_tables(
        spark, data_dir, "token_transfers", "dex_swaps", network=network
    )
    return circles.circular_transfers(*tables, hours)
