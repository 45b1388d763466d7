"""Load the chain tables into a store partitioned by network and day, and audit its row counts."""

import logging
import posixpath
from collections.abc import Collection, Mapping
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import utc_day
from ledgerloom.ingest.increments import Files, group_files_by_part, plan_next_increment
from ledgerloom.ingest.loads import is_late_arrival
from ledgerloom.plans.concurrency import run_concurrently
from ledgerloom.sources.schemas import CHAIN_SCHEMAS
from ledgerloom.sources.tables import (
    read_modified_between,
    read_table,
    list_table_files,
)
from ledgerloom.storage.files import HadoopDirectory
from ledgerloom.storage.network_store import TABLE_LAYOUTS, NetworkStore
from ledgerloom.storage.parquet import ROW_GROUP_BYTES
from ledgerloom.storage.versions import CommitLog, new_version


def store_by_network(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    names: Collection[str] = tuple(CHAIN_SCHEMAS),
    buckets: int = 0,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Sync the store to exactly the named tables of ``data_dir``, in one commit and using the ``NetworkStore`` layout.

    New files are appended to their table as a new part, which is occasionally compacted with the small parts before it.
    A part is also rewritten if its input or output files have changed, and changing the options triggers a full
    rewrite. If nothing has changed, nothing is written.
    """
    if buckets < 0:
        raise ValueError("the number of buckets cannot be negative")
    store_root = HadoopDirectory(spark, store_dir)
    options = {"buckets": buckets, "row_group_bytes": row_group_bytes}
    state = CommitLog(store_root).state
    committed_parts = state.get("parts", {}) if options.items() <= state.items() else {}
    parts = {
        name: _get_intact_parts(store_root, name, committed_parts.get(name, []))
        for name in names
    }
    stored_files = {
        name: [Files(*part["files"]) for part in parts[name]] for name in names
    }
    # List files before reading them, so a file that lands in between is never wrongly recorded as ingested.
    listed_files = group_files_by_part(
        {name: list_table_files(spark, data_dir, [name]) for name in names},
        stored_files,
    )
    increments = {
        name: increment
        for name in names
        if (increment := plan_next_increment(stored_files[name], listed_files[name]))
    }
    if not increments and parts == committed_parts:
        logging.getLogger(__name__).info("%s is up to date", store_dir)
        return
    pending_writes = {
        name: increment
        for name, increment in increments.items()
        if increment.files is not None
    }
    tables = {
        name: read_modified_between(
            spark, data_dir, name, increment.after, increment.files.newest
        )
        for name, increment in pending_writes.items()
    }
    parts |= {
        name: parts[name][: increment.kept] for name, increment in increments.items()
    }
    base_versions = sorted(
        {
            part["version"]
            for retained_parts in parts.values()
            for part in retained_parts
        }
    )
    with new_version(
        spark, store_dir, options | {"parts": parts, "builds_on": base_versions}
    ) as path:
        store = NetworkStore(spark, path, buckets)
        run_concurrently(
            spark,
            [
                partial(store.write, name, df, row_group_bytes)
                for name, df in tables.items()
            ],
        )
        version = posixpath.basename(path)
        for name, increment in pending_writes.items():
            parts[name].append(
                {
                    "version": version,
                    "files": increment.files,
                    "extent": store_root.extent_of(f"{version}/{name}"),
                }
            )


def _get_intact_parts(
    store_root: HadoopDirectory, table_name: str, parts: list[dict]
) -> list[dict]:
    """Return a table's leading parts, stopping at the first whose output files have changed in count or size."""
    return list(
        takewhile(
            lambda part: part["extent"]
            == store_root.extent_of(f"{part['version']}/{table_name}"),
            parts,
        )
    )


def read_network_tables(
    spark: SparkSession, store_dir: str, network: str | None = None
) -> dict[str, DataFrame]:
    """Read the chain tables, keyed by name. If ``network`` is given, only that network's files are scanned."""
    return {name: read_table(spark, store_dir, name, network) for name in CHAIN_SCHEMAS}


def audit_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, distinct and late-arriving rows per table, network and day."""
    return reduce(
        DataFrame.union, (_audit_table(name, df) for name, df in tables.items())
    )


def _audit_table(table_name: str, df: DataFrame) -> DataFrame:
    event_time_col = TABLE_LAYOUTS[table_name].event_time
    is_late = is_late_arrival(event_time_col) if event_time_col else F.lit(False)
    return (
        df.groupBy(*(column for column in df.columns if column != "inserted_at"))
        .agg(F.expr("count(*) AS copies"), F.count_if(is_late).alias("late"))
        .withColumns(
            {
                "table_name": F.lit(table_name),
                "day": utc_day(event_time_col or "timestamp(NULL)"),
            }
        )
        .groupBy("table_name", "network", "day")
        .agg(
            *exprs(
                "sum(copies) AS row_count",
                "count(*) AS distinct_rows",
                "sum(late) AS late_rows",
            )
        )
    )
