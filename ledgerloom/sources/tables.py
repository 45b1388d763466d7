"""Read input tables from a data directory, where ``<name>.parquet`` is a Parquet file or a directory of them.

The store written by ``network_tables_load`` is also a data directory, and may have other tables alongside it. Jobs
specify the network, time range and addresses they need, so store reads skip all other partitions and most row groups.
"""

import re
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.periods import ALL_TIME, TimeRange
from ledgerloom.operators.filters import filter_by_network
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.subjects import ALL_ADDRESSES, AddressFilter
from ledgerloom.storage.network_store import (
    DAY_PARTITION_COLUMN,
    TABLE_LAYOUTS,
    NETWORK_PARTITION_COLUMN,
    NetworkStore,
)

FILES_PER_BATCH = 10_000


class SchemaMismatchError(ValueError):
    """Raised when stored files are missing a declared column or store it with a different type."""


def _join_path(data_dir: str, entry: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{entry}"


def get_table_paths(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """Return a table's paths: one per part for a store table, otherwise its single Parquet path."""
    part_paths = [
        f"{store.path}/{table_name}"
        for store in NetworkStore.holding(spark, data_dir, table_name)
    ]
    return part_paths or [_join_path(data_dir, f"{table_name}.parquet")]


def list_table_files(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of every file in the given tables, without opening any."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reduce(
        DataFrame.union,
        (
            reader.load(get_table_paths(spark, data_dir, name)).drop("content")
            for name in table_names
        ),
    )


def read_with_partition_columns(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    network: str | None = None,
    times: TimeRange = ALL_TIME,
) -> DataFrame:
    """Read a table, keeping a store's partition columns for ``pruning``. May include rows outside ``times``."""
    if stores := NetworkStore.holding(spark, data_dir, table_name):
        return reduce(
            DataFrame.union,
            (
                store.read(table_name, SCHEMAS[table_name], network, times)
                for store in stores
            ),
        )
    return filter_by_network(
        spark.read.schema(SCHEMAS[table_name]).parquet(
            _join_path(data_dir, f"{table_name}.parquet")
        ),
        network,
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    network: str | None = None,
    times: TimeRange = ALL_TIME,
    subject: AddressFilter = ALL_ADDRESSES,
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered by ``network``, ``times`` and ``subject`` addresses."""
    df = read_with_partition_columns(spark, data_dir, table_name, network, times)
    if times != ALL_TIME:
        df = df.filter(times.covers(TABLE_LAYOUTS[table_name].event_time))
        if DAY_PARTITION_COLUMN in df.columns:
            df = df.filter(times.touches(DAY_PARTITION_COLUMN))
    return subject.in_table(table_name, df).drop(
        NETWORK_PARTITION_COLUMN, DAY_PARTITION_COLUMN
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    network: str | None = None,
    times: TimeRange = ALL_TIME,
    subject: AddressFilter = ALL_ADDRESSES,
) -> list[DataFrame]:
    """Read several tables with the same filters and return them in the order given."""
    return [
        read_table(spark, data_dir, name, network, times, subject)
        for name in table_names
    ]


def read_modified_between(
    spark: SparkSession, data_dir: str, table_name: str, after: int | None, through: int
) -> DataFrame:
    """Read the files modified in ``(after, through]``, in epoch microseconds. ``after=None`` means no lower bound.

    No other files are opened. The schema is validated as in ``read_validated_table``, against one of these files.
    """
    if after is None:
        read_validated_table(spark, data_dir, table_name)
    else:
        file_filter = f"unix_micros(modificationTime) BETWEEN {after + 1} AND {through}"
        for file in (
            list_table_files(spark, data_dir, [table_name])
            .filter(file_filter)
            .orderBy("modificationTime")
            .take(1)
        ):
            _validate_schema(
                table_name,
                spark.read.parquet(escape_glob_path(file.path)),
                _get_partition_columns(file.path),
            )
    mtime_col = "_metadata.file_modification_time"
    mtime_filter = f"{mtime_col} <= timestamp_micros({through})"
    if after is not None:
        mtime_filter += f" AND {mtime_col} > timestamp_micros({after})"
    schema = StructType.fromDDL(SCHEMAS[table_name])
    scans = (
        spark.read.schema(schema).parquet(path)
        for path in get_table_paths(spark, data_dir, table_name)
    )
    return reduce(
        DataFrame.union,
        (scan.filter(mtime_filter).select(schema.names) for scan in scans),
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but fail fast on a missing or wrongly typed column. Extra columns are ignored."""
    _validate_schema(
        table_name, spark.read.parquet(get_table_paths(spark, data_dir, table_name)[0])
    )
    return read_table(spark, data_dir, table_name)


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_partition_columns(path: str) -> list[str]:
    """Extract the partition column names from a Hive-style file path."""
    return re.findall(r"/(\w+)=", path)


def _validate_schema(
    table_name: str, df: DataFrame, optional_columns: Collection[str] = ()
) -> None:
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    actual_types = {
        column: expected_types.get(column) for column in optional_columns
    } | dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing at most ``files_per_batch`` files per micro-batch."""
    # The default maxFileAge would skip files copied in with a modification time over a week old.
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source accepts a single file only as a glob pattern.
    return reader.parquet(_join_path(data_dir, f"{{{table_name}.parquet}}"))
