"""Test helpers for building small tables and comparing results against DuckDB."""

import json
import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.catalog import load_sql_statements
from ledgerloom.sources.schemas import SCHEMAS

_ids = count(1)


def at(time_of_day: str = "00:00", day: int = 1) -> datetime:
    """Return a naive UTC timestamp on the given day, where day 1 is 1 January 2024."""
    return datetime.fromisoformat(f"2024-01-01 {time_of_day}") + timedelta(days=day - 1)


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


_COLUMN_DEFAULTS = {
    "network": "net",
    "event_index": 0,
    "block_number": 1,
    "block_timestamp": at(),
    "pool_address": "pool",
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow. Omitted columns get a default if they are required, and null otherwise."""
    schema = _arrow_schema(SCHEMAS[table_name])
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    timestamped_rows = [
        {
            "inserted_at": row.get("block_timestamp") or row.get("price_hour") or at(),
            **row,
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        [_COLUMN_DEFAULTS | row for row in timestamped_rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the given DDL schema, treating naive timestamps as UTC."""
    schema = _arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    )


def land(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Append a Parquet file to a table in ``data_dir``. The write is atomic, as a running stream requires."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / ".landing"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        temp_path,
    )
    temp_path.rename(table_dir / f"part-{next(_ids):06d}.parquet")


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero out files so that reads fail. Sizes and mtimes are preserved, so listings are unchanged."""

    def overwrite(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        overwrite(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            overwrite(file, content)


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Run a query and return the number of rows output by its Parquet scans of one table. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    table_scans = [
        scan
        for scan in scans
        if table_name in scan.relation().location().rootPaths().toString()
    ]
    assert table_scans, f"{table_name} is not scanned"
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return the total uncompressed size of its shuffles in bytes."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if (node_name := node.nodeName()) == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sum(
        node.metrics().apply("dataSize").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def response(endpoint: str, subject: str, body: object, **columns: object) -> dict:
    """Build a stored response row with an increasing ID. A non-null, non-string body is serialized as JSON."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {
        "response_id": next(_ids),
        "call_id": 1,
        "fetched_at": at(),
        "http_status": 200,
    }
    return (
        metadata
        | {"endpoint": endpoint, "subject": subject, "body": body_text}
        | columns
    )


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, normalizing timestamps to naive UTC."""
    columns = (result if isinstance(result, pa.Table) else result.toArrow()).columns
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (i, repr(value)) for i, value in enumerate(row) if not isinstance(value, float)
    ]
    return non_float_values, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_approx_equal(
    result: DataFrame | pa.Table, expected: list[tuple]
) -> None:
    """Assert that rows match in any order, tolerating floating-point differences due to summation order."""
    sorted_actual = sorted(as_tuples(result), key=_sort_key)
    sorted_expected = sorted(expected, key=_sort_key)
    for left, right in zip(sorted_actual, sorted_expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"found {left}, expected {right}"
    assert len(sorted_actual) == len(
        sorted_expected
    ), f"found {len(sorted_actual)} rows, expected {len(sorted_expected)}"


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 4}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS or path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def expected_rows(statement_name: str, data_dir: str | Path) -> list[tuple]:
    """Run one of the library's named SQL statements in DuckDB and return its rows."""
    return as_tuples(run_duckdb(load_sql_statements()[statement_name], data_dir))


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(r", tz=[^\]]*", "", str(field.type)))
        for field in arrow_table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = run_duckdb(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows_approx_equal(actual, as_tuples(expected))
