"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerloom.catalog import get_all_jobs
from ledgerloom.session import build_session
from ledgerloom.sources.schemas import SCHEMAS
from tests.awkward_tables import EdgeCaseTables
from tests.support import measure_shuffle_bytes, land


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Provide a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def own_catalog(spark) -> Iterator[None]:
    """Drop the external tables registered by a module's bucketed stores, since all modules share the session."""
    yield
    for table in spark.catalog.listTables():
        if table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {table.name}")


@pytest.fixture
def plan_of(capsys, configure):
    """Provide a function that returns a DataFrame's physical plan (the final AQE plan if it has been collected)."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return explain


@pytest.fixture
def shuffled_bytes(spark, configure, monkeypatch):
    """Provide a function that returns the total shuffle bytes for a DataFrame and the test's earlier Parquet writes.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bytes_per_write = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        bytes_per_write.append(measure_shuffle_bytes(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return lambda df: sum(bytes_per_write) + measure_shuffle_bytes(df)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that writes lists of rows as tables in a temporary directory and runs the named job on them."""

    def run_job(job: str, **tables: list[dict]) -> DataFrame:
        for table_name, rows in tables.items():
            land(tmp_path, table_name, rows)
        return get_all_jobs()[job](spark, str(tmp_path))

    return run_job


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        land(directory, table_name, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")
