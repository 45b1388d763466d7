"""Export one CSV file per partition value, such as a network or a saved query, for any number of partitions.

Spark's CSV writer quotes the fields and names the files, and each task commits its own files, so the driver makes no
per-file calls. Exports are atomic: a failed write raises and changes nothing. They are also idempotent: exporting the
same content again writes nothing, so the directory never holds duplicate records.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.concurrency import repartition_for_parallelism, run_concurrently
from ledgerloom.plans.scratch import ScratchSpace, with_setting
from ledgerloom.storage.files import HadoopDirectory
from ledgerloom.storage.folders import encode_partition_value
from ledgerloom.storage.versions import (
    WRITE_OPTIONS,
    compute_content_digest,
    publish_if_changed,
)

# By default, the driver moves every partition directory at job commit. Moving them at task commit is safe because a
# version is invisible until committed. Jobs writing the same version share its temp directory, so they must skip cleanup.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_TEMP_DIR = "_temporary"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# With Spark's default input partition size, this caps each task at about a thousand files.
_OPEN_COST = "128k"


def export_rows(
    df: DataFrame, partition_col: str, order_by: Sequence[str], export_dir: str
) -> str:
    """Export ``df`` as one file per ``partition_col`` value, sorted by ``order_by``. Return the current version's path.

    The files are ``<path>/<partition_col>=<encoded value>/part-*.csv``, in UTF-8 with a header and without the partition
    column. Each file is written by a single task, so a partition should be report-sized rather than a fact table.
    """
    scratch = ScratchSpace(df.sparkSession, "export")
    staged_df = scratch.save(df)

    def write_version(path: str) -> None:
        _write(staged_df, partition_col, order_by, staged_df.columns, path, header=True)
        HadoopDirectory(df.sparkSession, path).remove(_TEMP_DIR)

    fingerprint = {
        "content": compute_content_digest(staged_df),
        "target": partition_col,
        "order": list(order_by),
    }
    path = publish_if_changed(df.sparkSession, export_dir, fingerprint, write_version)
    scratch.discard(staged_df)
    return path


def export_tables(tables_df: DataFrame, partition_col: str, export_dir: str) -> str:
    """Like ``export_rows``, but each partition has its own set of columns.

    Each row of ``tables_df`` holds a ``partition_col`` value, its ``header`` (a non-empty array of column names) and its
    ``records`` (arrays of nullable strings, each as long as the header). Spark's writer needs a fixed schema, so one
    job runs per distinct column count.
    """
    spark = tables_df.sparkSession
    scratch = ScratchSpace(spark, "export")
    lines_df = tables_df.selectExpr(
        partition_col,
        "array_prepend(records, header) AS lines",
        "size(header) AS width",
    )
    staged_df = scratch.save(
        lines_df.hint("rebalance", "width"), partition_by=["width"]
    )

    def write_tables_of_width(width: int, path: str) -> None:
        exploded_df = staged_df.filter(f"width = {width}").selectExpr(
            partition_col, "posexplode(lines) AS (position, line)"
        )
        fields = [f"line[{index}] AS field_{index}" for index in range(width)]
        _write(
            exploded_df,
            partition_col,
            ["position"],
            [partition_col, *fields],
            path,
            header=False,
        )

    def write_version(path: str) -> None:
        widths = [row.width for row in staged_df.select("width").distinct().collect()]
        # Run one write even without rows, so that an empty export still gets its directory.
        run_concurrently(
            spark,
            [partial(write_tables_of_width, width, path) for width in widths or [1]],
        )
        HadoopDirectory(spark, path).remove(_TEMP_DIR)

    path = publish_if_changed(
        spark, export_dir, {"content": compute_content_digest(staged_df)}, write_version
    )
    scratch.discard(staged_df)
    return path


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Configure reads within the block to list and open many small files per task, as reading an export requires.

    By default Spark starts one listing task per directory and counts each file as 4 MB, so scheduling overhead
    exceeds the actual work. Tasks are still sized by bytes, and large files are split as usual.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with with_setting(spark, _LISTING_TASKS_SETTING, parallelism), with_setting(
        spark, _OPEN_COST_SETTING, _OPEN_COST
    ):
        yield


def _write(
    df: DataFrame,
    partition_col: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    path: str,
    header: bool,
) -> None:
    output_df = repartition_for_parallelism(
        df.withColumn(partition_col, encode_partition_value(F.col(partition_col))),
        partition_col,
    )
    options = (
        WRITE_OPTIONS["csv"]
        | _TASK_COMMIT_OPTIONS
        | {"header": header, "maxRecordsPerFile": 0}
    )
    output_df.sortWithinPartitions(partition_col, *order_by).selectExpr(
        *columns
    ).write.save(path, "csv", "append", partition_col, **options)
