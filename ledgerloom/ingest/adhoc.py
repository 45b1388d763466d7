"""Run ad hoc SQL over the chain tables and persist the full result under a run ID."""

import re
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import quote_identifier
from ledgerloom.operators.filters import filter_by_network
from ledgerloom.storage.files import HadoopDirectory
from ledgerloom.storage.folders import encode_partition_literal
from ledgerloom.storage.network_store import (
    DAY_PARTITION_COLUMN,
    NETWORK_PARTITION_COLUMN,
)
from ledgerloom.storage.versions import CommitLog

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)
_ORDERING_KEYWORD_PATTERN = re.compile(r"\b(order|sort|cluster)\b", re.IGNORECASE)


def with_network_aliases(
    tables: Mapping[str, DataFrame], networks: Iterable[str]
) -> dict[str, DataFrame]:
    """Return ``tables`` plus per-network views named ``<network>_<table>``, such as ``ethereum_dex_swaps``.

    If a table was read with its partition columns, partition pruning limits each view to that network's files.
    """

    def select_network(df: DataFrame, network: str) -> DataFrame:
        if NETWORK_PARTITION_COLUMN in df.columns:
            return df.filter(
                F.col(NETWORK_PARTITION_COLUMN) == encode_partition_literal(network)
            )
        return filter_by_network(df, network)

    network_views = {
        f"{network}_{name}": select_network(df, network)
        for network in networks
        for name, df in tables.items()
    }
    return {
        name: df.drop(NETWORK_PARTITION_COLUMN, DAY_PARTITION_COLUMN)
        for name, df in {**tables, **network_views}.items()
    }


def query_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate a single Spark SQL query with ``tables`` available by name.

    The names are bound as common table expressions, so the session's views are unaffected and queries can run
    concurrently. Because the SQL is parsed as a subquery, a statement that modifies data is a syntax error.
    This guards against mistakes but is not a security sandbox.
    """

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    dfs_by_placeholder = {
        f"table_{index}": df for index, df in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{escape_braces(quote_identifier(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs_by_placeholder)
    )
    return spark.sql(
        f"WITH {ctes} (\n{escape_braces(sql.strip().removesuffix(';'))}\n)",
        **dfs_by_placeholder,
    )


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    runs_dir: str,
    run_id: str | None = None,
) -> str:
    """Run a query, persist its full result and SQL text, and return the run ID.

    A completed run is not executed again, and its ID cannot be reused for a different query.
    """
    run_id = run_id or uuid.uuid4().hex
    run_dir = _run_folder(spark, runs_dir, run_id)
    commit_log = CommitLog(run_dir)
    if commit_log.state:
        if commit_log.state["sql"] != sql:
            raise ValueError(f"run {run_id} holds the result of another query")
        return run_id
    result = query_tables(spark, sql, tables)
    # Store columns by position, since SQL allows names that Parquet rejects, such as duplicates.
    renamed_df = result.toDF(
        *(f"column_{index}" for index in range(len(result.columns)))
    )
    output_df = renamed_df.withColumn("position", F.monotonically_increasing_id())
    output_dir_name = f"rows-{uuid.uuid4().hex}"
    output_df.write.parquet(run_dir.path_of(output_dir_name))
    commit_log.commit(
        {
            "sql": sql,
            "rows": output_dir_name,
            "columns": result.columns,
            "schema": output_df.schema.jsonValue(),
            "finished_at": datetime.now(timezone.utc).isoformat(),
        }
    )
    return run_id


def read_run(
    spark: SparkSession, runs_dir: str, run_id: str, ordered: bool = True
) -> DataFrame:
    """Read a completed run's result. Files do not preserve row order, so ``ordered`` restores any query ordering."""
    run_dir = _run_folder(spark, runs_dir, run_id)
    metadata = CommitLog(run_dir).state
    if not metadata:
        raise KeyError(f"no complete run {run_id} in {runs_dir}")
    result = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        run_dir.path_of(metadata["rows"])
    )
    if ordered and _ORDERING_KEYWORD_PATTERN.search(metadata["sql"]):
        result = result.orderBy("position")
    return result.drop("position").toDF(*metadata["columns"])


def _run_folder(spark: SparkSession, runs_dir: str, run_id: str) -> HadoopDirectory:
    if not _RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"a run id consists of letters, digits, dots, dashes and underscores, not {run_id!r}"
        )
    return HadoopDirectory(spark, f"{runs_dir}/{run_id}")
