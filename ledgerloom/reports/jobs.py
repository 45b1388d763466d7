"""Jobs that validate and process the report request queue in a data directory.

Chain tables are read from ``chain_dir`` (e.g. the store written by ``network_tables_load``), defaulting to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import END, resolve_report_end
from ledgerloom.functions.periods import Instant
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.reports import answers, validation
from ledgerloom.sources.tables import read_table, read_with_partition_columns
from ledgerloom.storage.versions import publish


def _read_inputs(
    spark: SparkSession, data_dir: str, chain_dir: str | None, *table_names: str
) -> list[DataFrame]:
    fact_tables = (
        read_with_partition_columns(spark, chain_dir or data_dir, name)
        for name in table_names
    )
    return [read_table(spark, data_dir, "report_requests"), *fact_tables]


def request_validation(
    spark: SparkSession, data_dir: str, rejected_dir: str | None = None
) -> DataFrame:
    """Validate all requests, quarantine the invalid ones with a rejection reason, and return the validation report."""
    requests = read_table(spark, data_dir, "report_requests")
    publish(
        validation.get_rejected_requests(requests),
        rejected_dir or new_scratch_path(spark, "rejected-requests"),
    )
    return validation.build_validation_report(requests)


def requested_dex_stats(
    spark: SparkSession,
    data_dir: str,
    end: Instant | None = END,
    chain_dir: str | None = None,
) -> DataFrame:
    """Process all requests for a token's trading statistics."""
    return answers.dex_stats(
        *_read_inputs(spark, data_dir, chain_dir, "dex_swaps"), resolve_report_end(end)
    )


def requested_token_activity(
    spark: SparkSession,
    data_dir: str,
    end: Instant | None = END,
    chain_dir: str | None = None,
) -> DataFrame:
    """Process all requests for a token's active address or transaction counts."""
    return answers.token_activity(
        *_read_inputs(spark, data_dir, chain_dir, "token_transfers"),
        resolve_report_end(end)
    )


def requested_token_prices(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Process all requests for the mean prices of a list of tokens."""
    return answers.token_prices(
        *_read_inputs(spark, data_dir, chain_dir, "prices_hourly")
    )


def requested_pool_tvl(
    spark: SparkSession,
    data_dir: str,
    end: Instant | None = END,
    chain_dir: str | None = None,
) -> DataFrame:
    """Process all requests for a pool's balances and total value locked (TVL)."""
    tables = _read_inputs(
        spark,
        data_dir,
        chain_dir,
        "current_balances",
        "balance_deltas",
        "prices_hourly",
    )
    return answers.pool_tvl(*tables, resolve_report_end(end))


def requested_wallet_flows(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Process all requests for a wallet's flows in its portfolio tokens."""
    return answers.wallet_flows(
        *_read_inputs(spark, data_dir, chain_dir, "token_transfers", "dex_swaps")
    )
