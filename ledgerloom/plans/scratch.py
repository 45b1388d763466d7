"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.files import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ledgerloom-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the folder that ``spark.checkpoint.dir`` names.

    A cluster must name a shared folder. Only a single-machine session may leave the setting out; it then gets a
    temporary folder that lasts as long as the process.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = _local_temp_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting and restore its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


class ScratchSpace:
    """Manage the intermediate tables of one computation.

    Materializing a table truncates its lineage and gives Spark accurate size statistics for choosing join strategies.
    Tables that a returned DataFrame still reads are left for the directory's retention policy to clean up.

    With ``release_shuffles``, a step's shuffle files are deleted as soon as its table is written instead of on JVM
    garbage collection. Peak disk usage is then that of the largest step rather than the sum of all steps.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, release_shuffles: bool = False
    ):
        self._spark = spark
        self._release_shuffles = release_shuffles
        self._folder = HadoopDirectory(spark, new_scratch_path(spark, prefix))
        self._saved: dict[DataFrame, str] = {}

    def save(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, then discard the superseded table ``replacing``, if given."""
        name = uuid.uuid4().hex
        with (
            with_setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true")
            if self._release_shuffles
            else nullcontext()
        ):
            rows.write.parquet(
                self._folder.path_of(name), partitionBy=list(partition_by) or None
            )
        saved = self._spark.read.schema(rows.schema).parquet(self._folder.path_of(name))
        self._saved[saved] = name
        if replacing is not None:
            self.discard(replacing)
        return saved

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files of tables saved by this instance. Other DataFrames are ignored."""
        for table in tables:
            if table in self._saved:
                self._folder.remove(self._saved.pop(table))
