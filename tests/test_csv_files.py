"""Tests that per-target CSV exports produce standard CSV, are published atomically and are idempotent."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from ledgerloom.ingest.jobs import network_report_export
from ledgerloom.offchain.csv_export import export_and_verify
from ledgerloom.offchain.jobs import saved_result_csv_export
from ledgerloom.storage.csv_files import export_rows, export_tables
from ledgerloom.storage.files import HadoopDirectory
from ledgerloom.storage.versions import (
    compute_content_digest,
    get_current_version_path,
    list_stale_versions,
)
from tests.support import (
    as_tuples,
    assert_rows_approx_equal,
    at,
    make_df,
    land,
    response,
    started_jobs,
    table,
)

EDGE_CASE_TEXTS = [
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "\r",
    "#hash",
    "back\\slash",
    "É𝔘",
    "nul\0",
]


def tables(spark, *rows):
    return make_df(
        spark,
        "name string, header array<string>, records array<array<string>>",
        list(rows),
    )


def saved(query_num: str, *rows: dict | None) -> dict:
    return response("saved", query_num, {"result": {"rows": rows}})


def read_csv_files(directory: Path | str) -> list[tuple[str, list[list[str]]]]:
    """Return the parent directory name and records of each non-hidden data file, parsed independently of Spark."""
    parsed_files = []
    for file in Path(directory).rglob("[!.]*"):
        if file.is_file() and "_commits" not in file.parts:
            assert file.suffix == ".csv"
            with file.open(encoding="utf-8", newline="") as csv_file:
                parsed_files.append((file.parent.name, list(csv.reader(csv_file))))
    return sorted(parsed_files)


def test_writes_one_file_per_target_with_varying_column_counts(spark, tmp_path):
    rows = [
        (
            f"w{num_columns:02d}",
            EDGE_CASE_TEXTS[:num_columns],
            [EDGE_CASE_TEXTS[-num_columns:], EDGE_CASE_TEXTS[:num_columns]] * 2,
        )
        for num_columns in range(1, 11)
    ]
    export_tables(
        tables(spark, *rows, ("a/b", ["x", "y"], [[None, ""]]), ("", ["x"], [])),
        "name",
        str(tmp_path),
    )
    expected = [(f"name={name}", [header, *records]) for name, header, records in rows]
    assert read_csv_files(tmp_path) == [
        ("name=a~2Fb", [["x", "y"], ["", ""]]),
        *expected,
        ("name=~", [["x"]]),
    ]


def test_export_rows_writes_one_sorted_file_per_target(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "7"})
    df = spark.range(0, 60, numPartitions=5).selectExpr(
        "string(id % 2) AS parity", "-id AS number"
    )
    export_rows(df, "parity", ["number"], str(tmp_path))
    expected = [
        (
            f"parity={parity}",
            [["number"], *([str(n)] for n in range(-58 - parity, 1, 2))],
        )
        for parity in (0, 1)
    ]
    assert read_csv_files(tmp_path) == expected


def test_driver_filesystem_calls_do_not_scale_with_target_count(
    spark, tmp_path, monkeypatch
):
    accessed_paths = []
    original_locate = HadoopDirectory._locate
    monkeypatch.setattr(
        HadoopDirectory,
        "_locate",
        lambda directory, name: accessed_paths.append(directory.path)
        or original_locate(directory, name),
    )
    for name, num_targets in [("few", 1), ("many", 60)]:
        export_tables(
            tables(spark, *((str(n), ["x"], []) for n in range(num_targets))),
            "name",
            str(tmp_path / name),
        )
        assert len(read_csv_files(tmp_path / name)) == num_targets
    assert (
        sum("/few" in path for path in accessed_paths)
        == sum("/many" in path for path in accessed_paths)
        > 0
    )


def test_listing_and_reading_small_files_uses_bounded_task_count(
    spark, tmp_path, configure
):
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    configure(spark_conf)
    max_tasks = max(16, 2 * spark.sparkContext.defaultParallelism)
    tracker = spark.sparkContext.statusTracker()
    land(
        tmp_path,
        "query_responses",
        [saved(str(i), {"x": i}) for i in range(4 * max_tasks)],
    )
    with started_jobs(spark) as job_ids:
        assert (
            len(saved_result_csv_export(spark, str(tmp_path)).collect())
            == 4 * max_tasks
        )
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= max_tasks
    assert {key: spark.conf.get(key) for key in spark_conf} == spark_conf


def test_export_and_verify_reads_each_response_body_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda body: read_count.add(1) or body, "string"
    ).asNondeterministic()
    responses_df = table(
        spark, "query_responses", [saved("1", {"x": "old"}), saved("1", {"x": "newer"})]
    )
    profile_df = export_and_verify(
        responses_df.withColumn("body", counting_udf("body")), str(tmp_path)
    )
    assert_rows_approx_equal(profile_df, [("1", "x", 1, 1, 1, 5)])
    assert read_count.value == 2


@pytest.mark.parametrize("job", [saved_result_csv_export, network_report_export])
def test_export_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = as_tuples(job(spark, awkward_dir, export_dir=str(tmp_path)))
    first_run_files = read_csv_files(tmp_path)
    assert_rows_approx_equal(
        job(spark, awkward_dir, export_dir=str(tmp_path)), first_run_rows
    )
    assert (
        first_run_files
        and read_csv_files(tmp_path) == first_run_files
        and not list_stale_versions(spark, str(tmp_path))
    )


def test_changed_content_or_corrupt_file_creates_new_version_and_retains_old(
    spark, tmp_path
):
    def export(text: str) -> str:
        return export_tables(
            tables(spark, ("a", ["x"], [[text]])), "name", str(tmp_path)
        )

    first_version = export("old")
    second_version = export("new")
    assert read_csv_files(first_version) == [
        ("name=a", [["x"], ["old"]])
    ] and list_stale_versions(spark, str(tmp_path)) == [first_version]
    next(Path(second_version).rglob("*.csv")).write_text("")
    assert read_csv_files(export("new")) == [("name=a", [["x"], ["new"]])]


def test_failed_write_raises_and_keeps_previous_version_current(spark, tmp_path):
    first_version = export_tables(
        tables(spark, ("a", ["x"], [])), "name", str(tmp_path)
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        export_tables(
            tables(spark, ("b", ["x", "y"], []), ("too long " * 99, ["x"], [])),
            "name",
            str(tmp_path),
        )
    assert get_current_version_path(spark, str(tmp_path)) == first_version


def test_content_digest_ignores_only_row_order(spark):
    def compute_digest(*rows: tuple, ddl: str = "a string, b string") -> str:
        return compute_content_digest(make_df(spark, ddl, list(rows)))

    row_a, row_b = ("x", None), (None, "x")
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    timestamp_digests = [
        compute_digest((at(time_of_day),), ddl="a timestamp")
        for time_of_day in ("00:00", "00:00:00.000001")
    ]
    variant_digests = [
        compute_digest(),
        compute_digest(ddl="a string"),
        compute_digest(row_a),
        compute_digest(row_b),
        compute_digest(row_a, row_a),
        compute_digest(("x", "")),
    ]
    assert len({*timestamp_digests, *variant_digests}) == 8
