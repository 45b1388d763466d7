"""Discover daily loads and apply each one to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import plain_date
from ledgerloom.functions.periods import Span, utc_day
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import escape_glob_path, list_table_files
from ledgerloom.storage.tables import Table, TableStore

LOADS_PER_COMMIT = 31
LATE_AFTER_HOURS = 24

# Maps each input file to the load dates it contains. Files are identified by path, size and modification time.
LANDED_FILES = Table("landed_files", "file string, load date", lambda: F.lit(0))
_FILE_IDENTITY_SQL = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time)) AS file"

MergeFunction = Callable[[TableStore, DataFrame, Sequence[date]], None]


@dataclass(frozen=True)
class LoadSource:
    """Available loads: a fingerprint per date, and a reader that returns the given dates with a ``load`` column."""

    fingerprints: Mapping[date, str]
    read: Callable[[Sequence[date]], DataFrame]


def is_late_arrival(event_time_col: str) -> Column:
    """Return whether a row was ingested more than a day after its event time."""
    return F.expr(
        f"unix_micros(inserted_at) - unix_micros({event_time_col}) > {LATE_AFTER_HOURS * 3_600_000_000}"
    )


def load_date_filter(days: Sequence[date]) -> str:
    """Build a SQL predicate matching rows whose ``load`` is one of ``days``."""
    return "load IN ({})".format(", ".join(f"DATE '{day.isoformat()}'" for day in days))


def _compute_load_fingerprints(df: DataFrame, *hash_cols: str) -> dict[date, str]:
    """Compute a fingerprint per load date. Only one row per date is collected to the driver."""
    return dict(
        df.groupBy("load")
        .agg(F.expr(f"count(*) || ':' || sum(hash({', '.join(hash_cols)}))"))
        .collect()
    )


def _filter_by_load_dates(
    df: DataFrame, arrival_time_col: str, days: Sequence[date]
) -> DataFrame:
    in_range_df = df.filter(
        Span.between(min(days), max(days), "d").covers(arrival_time_col)
    )
    return in_range_df.withColumn("load", utc_day(arrival_time_col)).filter(
        load_date_filter(days)
    )


def loads_from_dataframe(
    df: DataFrame, arrival_time_col: str = "inserted_at"
) -> LoadSource:
    """Split a DataFrame into one load per UTC date of ``arrival_time_col``. Change detection requires a full scan."""
    fingerprints = _compute_load_fingerprints(
        df.withColumn("load", utc_day(arrival_time_col)), *df.columns
    )
    return LoadSource(
        fingerprints, lambda days: _filter_by_load_dates(df, arrival_time_col, days)
    )


def loads_from_landed_files(
    store: TableStore,
    data_dir: str,
    table_name: str,
    arrival_time_col: str = "inserted_at",
) -> LoadSource:
    """Split a table in ``data_dir`` into one load per UTC date of ``arrival_time_col``, using its file listing.

    The store tracks which loads each file contains, so only new or replaced files are scanned. A load is considered
    changed when its set of files changes.
    """
    spark = store.spark
    listing = list_table_files(spark, data_dir, [table_name]).selectExpr(
        "path", _FILE_IDENTITY_SQL
    )

    def collect_escaped_paths(files: DataFrame) -> list[str]:
        """Collect only the file paths, which is no more than Spark's own file index holds in memory."""
        return [
            escape_glob_path(path) for (path,) in set(files.select("path").collect())
        ]

    def read_files(paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(SCHEMAS[table_name]).parquet(*paths)

    if new_paths := collect_escaped_paths(
        listing.join(store.read(LANDED_FILES), "file", "left_anti")
    ):
        with store.transaction():
            store.append(
                LANDED_FILES,
                read_files(new_paths)
                .select(
                    F.expr(_FILE_IDENTITY_SQL), utc_day(arrival_time_col).alias("load")
                )
                .distinct(),
            )
    file_loads = listing.join(store.read(LANDED_FILES), "file").filter(
        "load IS NOT NULL"
    )
    return LoadSource(
        _compute_load_fingerprints(file_loads, "file"),
        lambda days: _filter_by_load_dates(
            read_files(
                collect_escaped_paths(file_loads.filter(load_date_filter(days)))
            ),
            arrival_time_col,
            days,
        ),
    )


def loads_from_json(spark: SparkSession, loads_dir: str, schema: str) -> LoadSource:
    """Discover JSON Lines loads in ``load=YYYY-MM-DD`` directories, using only the file listing.

    Lines that do not match ``schema`` are preserved in the ``bad_line`` column.
    """
    files = (
        spark.read.load(loads_dir, format="binaryFile", recursiveFileLookup=True)
        .withColumn("load", plain_date("regexp_extract(path, '/load=([^/]*)/[^/]*$')"))
        .filter("load IS NOT NULL")
    )

    def read_loads(days: Sequence[date]) -> DataFrame:
        reader = spark.read.schema(f"{schema}, bad_line string, load date").option(
            "basePath", loads_dir
        )
        return reader.json(
            [f"{loads_dir}/load={day}" for day in days],
            columnNameOfCorruptRecord="bad_line",
        )

    return LoadSource(
        _compute_load_fingerprints(files, "path", "length", "modificationTime"),
        read_loads,
    )


def apply_loads(
    store: TableStore,
    loads: LoadSource,
    merge_fn: MergeFunction,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> list[date]:
    """Merge new or changed loads into the store and return their dates.

    A backlog is merged in batches, which rewrites each partition once per batch instead of once per load.
    ``loads_per_commit`` limits the work lost if the job is interrupted. Loads are always processed in full: a
    changed load is merged again as a restatement of its previous version.
    """
    if loads_per_commit < 1:
        raise ValueError("loads_per_commit must be at least 1")
    pending_days = sorted(
        day
        for day, fingerprint in loads.fingerprints.items()
        if store.progress.get(str(day)) != fingerprint
    )
    for offset in range(0, len(pending_days), loads_per_commit):
        batch_days = pending_days[offset : offset + loads_per_commit]
        with store.transaction():
            merge_fn(store, loads.read(batch_days), batch_days)
            store.progress.update(
                {str(day): loads.fingerprints[day] for day in batch_days}
            )
    return pending_days


def is_restatement(store: TableStore, days: Sequence[date]) -> bool:
    """Return whether an earlier version of any of these loads has already been applied."""
    return any(str(day) in store.progress for day in days)


def quarantine_table(schema: str) -> Table:
    """Define the ``quarantine`` table for rejected rows, adding ``reason`` and ``load`` columns to ``schema``."""
    return Table(
        "quarantine",
        f"{schema}, reason string, load date",
        lambda: F.expr("trunc(load, 'month')"),
    )


def quarantine(
    store: TableStore, table: Table, rejected_df: DataFrame, days: Sequence[date]
) -> None:
    """Write the rejected rows for the given loads, replacing any previously quarantined for those loads."""
    if not is_restatement(store, days):
        store.append(table, rejected_df)
        return
    month_partitions = {str(day.replace(day=1)) for day in days}
    retained_df = store.read(table, month_partitions).filter(
        f"NOT {load_date_filter(days)}"
    )
    store.replace(table, retained_df.unionByName(rejected_df), month_partitions)
