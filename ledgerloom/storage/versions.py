"""Versioned full-refresh outputs: each run writes a new version, and the latest committed version is current."""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.files import HadoopDirectory

_COMMITS_DIR = "_commits"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark's defaults would trim whitespace, escape quotes with a backslash and truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": TIMESTAMP_FORMAT},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
    },
}


class CommitLog:
    """A single-writer log of numbered JSON files. The latest holds the directory's current ``state``."""

    def __init__(self, directory: HadoopDirectory):
        self._folder = directory
        commit_files = [
            name for name in directory.names_in(_COMMITS_DIR) if name.endswith(".json")
        ]
        self.number = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        self.state = (
            directory.read_json(f"{_COMMITS_DIR}/{commit_files[-1]}")
            if commit_files
            else {}
        )

    def commit(self, state: dict) -> str:
        """Commit ``state`` and return the commit file's relative path. Fails if another writer committed first."""
        commit_file = f"{_COMMITS_DIR}/{self.number + 1:012d}.json"
        self._folder.create_json(commit_file, state)
        self.number, self.state = self.number + 1, state
        return commit_file


@contextmanager
def new_version(
    spark: SparkSession, output_dir: str, recipe: dict | None = None
) -> Iterator[str]:
    """Yield a new path under ``output_dir`` and commit it as the current version if the block succeeds.

    ``recipe`` is optional JSON-serializable build metadata. It is committed with any changes the block made to it,
    along with size statistics for the written files. Its ``builds_on`` key may list earlier versions to retain.
    """
    directory = HadoopDirectory(spark, output_dir)
    commit_log = CommitLog(directory)
    version = f"v{commit_log.number + 1:06d}-{uuid.uuid4().hex[:12]}"
    yield directory.path_of(version)
    commit_log.commit(
        {"version": version}
        | ({} if recipe is None else recipe | {"extent": directory.extent_of(version)})
    )
    logging.getLogger(__name__).info("published %s", directory.path_of(version))


def publish_if_changed(
    spark: SparkSession, output_dir: str, recipe: dict, write_fn: Callable[[str], None]
) -> str:
    """Write a new version with ``write_fn`` unless the current one matches ``recipe``. Return the current path.

    The recipe must uniquely identify the content, e.g. through ``compute_content_digest``, so that reruns are
    idempotent. A version whose files have since been deleted or changed size is rewritten.
    """
    directory = HadoopDirectory(spark, output_dir)
    state = CommitLog(directory).state
    if recipe.items() <= state.items() and state["extent"] == directory.extent_of(
        state["version"]
    ):
        logging.getLogger(__name__).info(
            "%s is up to date", directory.path_of(state["version"])
        )
        return directory.path_of(state["version"])
    with new_version(spark, output_dir, recipe) as path:
        write_fn(path)
    return path


def compute_content_digest(df: DataFrame) -> str:
    """Compute a digest of a DataFrame's schema and rows. Row order is ignored, but duplicates affect the result."""
    row_json_expr = f"to_json(struct(*), map('timeZone', 'UTC', 'timestampFormat', \"{TIMESTAMP_FORMAT}\"))"
    checksum_exprs = (
        f"sum(CAST(conv(substr(row_digest, {start}, 16), 16, 10) AS decimal(38, 0)))"
        for start in (1, 17)
    )
    totals = (
        df.selectExpr(f"sha2({row_json_expr}, 256) AS row_digest")
        .selectExpr("count(*)", *checksum_exprs)
        .first()
    )
    return hashlib.sha256(
        f"{df.dtypes} {[int(total or 0) for total in totals]}".encode()
    ).hexdigest()


def get_current_version_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest committed version under ``output_dir``."""
    directory = HadoopDirectory(spark, output_dir)
    state = CommitLog(directory).state
    if "version" not in state:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    return directory.path_of(state["version"])


def list_stale_versions(spark: SparkSession, output_dir: str) -> list[str]:
    """List superseded and uncommitted versions, which a retention job can delete while no writer is active."""
    directory = HadoopDirectory(spark, output_dir)
    state = CommitLog(directory).state
    referenced_versions = {state.get("version"), *state.get("builds_on", [])}
    versions = [
        name
        for name in directory.names_in("")
        if re.fullmatch(r"v\d{6,}-[0-9a-f]{12}", name)
    ]
    return [
        directory.path_of(name) for name in versions if name not in referenced_versions
    ]


def publish(df: DataFrame, output_dir: str, file_format: str = "parquet") -> str:
    """Write ``df`` as the current version of ``output_dir`` in ``parquet``, ``json`` or ``csv``; return its path."""
    if file_format not in WRITE_OPTIONS:
        raise ValueError(
            f"format must be one of {', '.join(WRITE_OPTIONS)}, not {file_format!r}"
        )
    with new_version(df.sparkSession, output_dir) as path:
        df.write.save(path, file_format, **WRITE_OPTIONS[file_format])
    return path


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current version of an output published as Parquet."""
    return spark.read.parquet(get_current_version_path(spark, output_dir))
