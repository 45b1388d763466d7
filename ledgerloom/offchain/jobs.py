"""Job entry points that build tables from the API responses stored in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.offchain import (
    coins,
    csv_export,
    macro,
    markets,
    quality,
    runs,
    saved,
    typed_tables,
    yields,
)
from ledgerloom.offchain.yields import MIN_WEEKLY_VOLUME, RISK_FREE_SERIES, SCREEN_SIZE
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.sources.schemas import RESPONSE_SCHEMAS
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.storage.versions import publish


def pool_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored yield pool listings into one typed table."""
    return yields.pool_snapshot(read_table(spark, data_dir, "yield_responses"))


def pool_screen(
    spark: SparkSession,
    data_dir: str,
    size: int = SCREEN_SIZE,
    min_volume: float = MIN_WEEKLY_VOLUME,
) -> DataFrame:
    """Select each day's liquid stablecoin pools with the largest 7-day yield increase."""
    return yields.pool_screen(
        read_table(spark, data_dir, "yield_responses"), size, min_volume
    )


def pool_yield_history(
    spark: SparkSession, data_dir: str, pools: Iterable[str] | None = None
) -> DataFrame:
    """Combine the latest yield history of every pool into one table."""
    return yields.pool_yield_history(
        read_table(spark, data_dir, "yield_responses"), pools
    )


def screened_pool_yields(
    spark: SparkSession,
    data_dir: str,
    size: int = SCREEN_SIZE,
    min_volume: float = MIN_WEEKLY_VOLUME,
) -> DataFrame:
    """Screen the listings for the top stablecoin pools and return their yield histories."""
    return yields.screened_pool_yields(
        read_table(spark, data_dir, "yield_responses"), size, min_volume
    )


def pool_screen_backtest(
    spark: SparkSession,
    data_dir: str,
    size: int = SCREEN_SIZE,
    min_volume: float = MIN_WEEKLY_VOLUME,
) -> DataFrame:
    """Backtest each day's screen against the selected pools' yields over the following week."""
    return yields.pool_screen_backtest(
        read_table(spark, data_dir, "yield_responses"), size, min_volume
    )


def pool_apy_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's daily yield with its rolling 7-day and 30-day means and its 30-day range."""
    return yields.pool_apy_rolling(read_table(spark, data_dir, "yield_responses"))


def yield_spread(
    spark: SparkSession, data_dir: str, series: str = RISK_FREE_SERIES
) -> DataFrame:
    """Compute each pool's daily yield spread over the short-term interest rate."""
    return yields.yield_spread(
        *read_tables(spark, data_dir, "yield_responses", "macro_responses"), series
    )


def vault_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the yield history of every vault download by following its pagination links."""
    return yields.vault_yield_history(read_table(spark, data_dir, "yield_responses"))


def macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw observations from every stored economic series response."""
    return macro.macro_observations(read_table(spark, data_dir, "macro_responses"))


def macro_series_typed(
    spark: SparkSession,
    data_dir: str,
    array_key: str = "observations",
    date_field: str = "date",
    value_field: str = "value",
) -> DataFrame:
    """Parse the latest version of every economic series into typed dates and values."""
    return macro.macro_series_typed(
        read_table(spark, data_dir, "macro_responses"),
        array_key,
        date_field,
        value_field,
    )


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each observation of every economic series was revised across fetches."""
    return macro.macro_revisions(read_table(spark, data_dir, "macro_responses"))


def coin_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all coins with their contract address on each platform."""
    return coins.coin_list(read_table(spark, data_dir, "market_responses"))


def asset_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all platforms (chains) with the network that each one maps to."""
    return coins.asset_platforms(
        *read_tables(spark, data_dir, "market_responses", "chain_map")
    )


def token_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coin's contract address on each mapped network."""
    return coins.token_contracts(
        *read_tables(spark, data_dir, "market_responses", "chain_map")
    )


def token_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coin's decimals on each mapped network, defaulting to 6."""
    return coins.token_decimals(
        *read_tables(spark, data_dir, "market_responses", "chain_map")
    )


def token_usd_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coin's current USD price from its metadata, defaulting to 1."""
    return coins.token_usd_price(read_table(spark, data_dir, "market_responses"))


def coin_holdings_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the holder count, balance and USD value of every coin's contract on each mapped network."""
    return coins.coin_holdings(
        *read_tables(
            spark, data_dir, "market_responses", "chain_map", "current_balances"
        )
    )


def token_spot_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest spot price of every requested token contract."""
    return markets.token_spot_price(read_table(spark, data_dir, "market_responses"))


def coin_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping time ranges into one price series per coin and currency."""
    return markets.coin_price_history(read_table(spark, data_dir, "market_responses"))


def coin_markets(
    spark: SparkSession,
    data_dir: str,
    ids: Iterable[str] | None = None,
    category: str | None = None,
) -> DataFrame:
    """Assemble every download of the USD market table from its pages."""
    return markets.coin_markets(
        read_table(spark, data_dir, "market_responses"), ids, category
    )


def price_source_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the market data provider's daily prices with on-chain prices."""
    return markets.price_source_gap(
        *read_tables(spark, data_dir, "market_responses", "chain_map", "prices_hourly")
    )


def network_dilution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market capitalization with fully diluted value for the coins on each network."""
    return markets.network_dilution(
        *read_tables(spark, data_dir, "market_responses", "chain_map")
    )


def paged_result_rows(
    spark: SparkSession,
    data_dir: str,
    row_schema: str | StructType = runs.VOLUME_ROW_SCHEMA,
) -> DataFrame:
    """Concatenate the result pages of every warehouse query run into typed rows."""
    return runs.paged_result_rows(
        read_table(spark, data_dir, "query_responses"), row_schema
    )


def stablecoin_volume_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stablecoin volume series for each query run."""
    return runs.sum_field_by_run(
        read_table(spark, data_dir, "query_responses"), "stablecoin_volume"
    )


def query_run_outcomes(
    spark: SparkSession, data_dir: str, max_polls: int = runs.MAX_POLLS
) -> DataFrame:
    """Classify each warehouse query run as completed, failed, timed out or pending."""
    return runs.query_run_outcomes(
        read_table(spark, data_dir, "query_responses"), max_polls
    )


def latest_saved_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result of every saved query, with one row per cell."""
    return saved.latest_saved_result(read_table(spark, data_dir, "query_responses"))


def result_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the columns and types of every saved query across all its stored results."""
    return saved.result_schema_union(read_table(spark, data_dir, "query_responses"))


def saved_result_csv_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the latest result of every saved query to its own CSV file, then read back and profile the files."""
    responses = read_table(spark, data_dir, "query_responses")
    return csv_export.export_and_verify(
        responses, export_dir or new_scratch_path(spark, "csv-export")
    )


def result_typed_tables(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write the result of every run and saved query to its own wide, typed table, and list their columns."""
    tables_dir = tables_dir or new_scratch_path(spark, "typed-tables")
    rows = typed_tables.get_result_rows(read_table(spark, data_dir, "query_responses"))
    typed_tables.write_typed_tables(rows, tables_dir)
    return typed_tables.describe_typed_tables(spark, tables_dir)


def response_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid response with its body and failure reason."""
    invalid_df = quality.find_invalid_responses(
        {name: read_table(spark, data_dir, name) for name in RESPONSE_SCHEMAS}
    )
    path = publish(
        invalid_df, quarantine_dir or new_scratch_path(spark, "response-quarantine")
    )
    return (
        spark.read.schema(invalid_df.schema)
        .parquet(path)
        .select("source_table", "response_id", "endpoint", "reason")
    )


def endpoint_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each endpoint succeeded on the first attempt, only after a retry, or never."""
    return quality.endpoint_reliability(
        {name: read_table(spark, data_dir, name) for name in RESPONSE_SCHEMAS}
    )


def download_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete paginated downloads and the page to resume each from."""
    return quality.download_resume_points(
        *read_tables(spark, data_dir, "query_responses", "market_responses")
    )
