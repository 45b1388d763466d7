"""Partitioned Parquet tables maintained by incremental and streaming jobs."""

import copy
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import order_keys_by_selectivity
from ledgerloom.functions.periods import utc_day
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.files import HadoopDirectory
from ledgerloom.storage.parquet import build_lookup_write_options
from ledgerloom.storage.versions import CommitLog

# Session config for the number of hash buckets. The count is fixed when a store is created.
BUCKETS_SETTING = "spark.ledgerloom.store.buckets"
HASH_BUCKETS = 16
MAX_APPENDS = 16
RETAINED_COMMITS = 8
# Above this many keys, Bloom filter false positives hit too many row groups for predicate pushdown to help.
MAX_PUSHED_KEYS = 2000

Partitioner = Callable[[], Column]


def partition_by_day(timestamp: str) -> Partitioner:
    """Partition by UTC date, for tables whose changes are concentrated in recent days."""
    return lambda: utc_day(timestamp)


def partition_by_month(timestamp: str) -> Partitioner:
    """Partition by UTC month, for tables with low daily volume."""
    return lambda: F.trunc(utc_day(timestamp), "month")


@dataclass(frozen=True)
class _HashPartitioner:
    columns: tuple[str, ...]
    searched: str | None = None

    def __call__(self) -> Column:
        return F.xxhash64(*self.columns)


def partition_by_hash(*columns: str) -> Partitioner:
    """Partition by hash bucket, for tables without a time column. Large buckets are split across multiple files."""
    return _HashPartitioner(columns)


def partition_by_lookup_key(*columns: str) -> Partitioner:
    """Partition by hash bucket for key lookups. Files are sorted and Bloom-filtered on the most selective column."""
    return _HashPartitioner(columns, searched=order_keys_by_selectivity(columns)[0])


def _tier(name: str) -> int:
    """Return the compaction tier encoded in a directory name, or 0 if it has never been compacted."""
    match = re.search(r"-tier(\d+)/", name)
    return int(match[1]) if match else 0


@dataclass(frozen=True)
class Table:
    """A table definition: directory name, DDL schema and a partitioner that must yield non-null values."""

    name: str
    schema: str
    partitioner: Partitioner

    def columns(self) -> list[str]:
        """Return the column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows from separate appends. The base implementation returns them unchanged."""
        return rows


@dataclass(frozen=True)
class SummaryTable(Table):
    """A table of aggregates. ``combine`` merges a group's partial aggregates across appends."""

    combine: Callable[[DataFrame], DataFrame]

    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group."""
        return self.combine(rows).selectExpr(*rows.columns)


class TableStore:
    """A set of tables under one directory, committed atomically along with their input progress.

    Make changes inside ``transaction()``. A single commit publishes the new files of all tables together with
    ``progress``, so if a job is interrupted, an input is either applied and recorded or not applied at all.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, store_dir)
        self._log = CommitLog(self.folder)
        self._written: set[str] = set()
        self._retained: deque[set[str]] = deque(maxlen=RETAINED_COMMITS)
        self._load_committed_state()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes on success. Reads inside the block see its uncommitted changes."""
        try:
            yield
            commit_file = self._log.commit(
                {
                    "tables": self._tables,
                    "progress": self.progress,
                    "buckets": self.buckets,
                }
            )
            self._expire(commit_file)
        finally:
            self._load_committed_state()

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Return a mapping from each non-empty partition of a table to its data directories."""
        return self._tables.setdefault(table.name, {})

    def partitions_of(self, table: Table, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: at most one per calendar day or hash bucket."""
        return {
            str(row[0])
            for row in rows.select(self._partition(table)).distinct().collect()
        }

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions, merging appends on read. An unwritten table reads as empty."""
        partition_dirs = [
            names
            for key, names in self.partitions(table).items()
            if partitions is None or key in partitions
        ]
        compacted_df = self._scan(
            table, [names[0] for names in partition_dirs if len(names) == 1]
        )
        unmerged_dirs = [
            name for names in partition_dirs if len(names) > 1 for name in names
        ]
        return (
            compacted_df.union(table.fold(self._scan(table, unmerged_dirs)))
            if unmerged_dirs
            else compacted_df
        )

    def read_unfolded(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but without merging appends, so that callers can filter before merging."""
        partition_dirs = [
            names
            for key, names in self.partitions(table).items()
            if partitions is None or key in partitions
        ]
        return self._scan(table, [name for names in partition_dirs for name in names])

    def search(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the unmerged rows of a ``partition_by_lookup_key`` table whose key appears in ``lookup_df``.

        ``lookup_df`` should be cached or materialized. Only the buckets of its keys are scanned. With at most
        ``MAX_PUSHED_KEYS`` keys, a filter is also pushed down so that Parquet can skip non-matching row groups.
        A semi-join is applied in both cases, so the result is the same.
        """
        if not self.partitions(table):
            return self._scan(table, [])
        join_keys = table.partitioner.columns
        pushdown_col = table.partitioner.searched
        keys_df = lookup_df.selectExpr(*join_keys).distinct()
        key_rows = keys_df.select(F.hex(pushdown_col), self._partition(table)).take(
            MAX_PUSHED_KEYS + 1
        )
        if len(key_rows) > MAX_PUSHED_KEYS:
            return lookup(
                self.read_unfolded(table, self.partitions_of(table, lookup_df)),
                keys_df,
                join_keys,
                "left_semi",
            )
        hex_values = {value for value, _ in key_rows}
        literals = (
            ", ".join(f"string(X'{value}')" for value in hex_values - {None}) or "NULL"
        )
        stored_df = self.read_unfolded(
            table, {str(partition) for _, partition in key_rows}
        )
        predicate = f"{pushdown_col} IN ({literals})" + (
            f" OR {pushdown_col} IS NULL" if None in hex_values else ""
        )
        return lookup(stored_df.filter(predicate), keys_df, join_keys, "left_semi")

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite ``partitions`` (default: the whole table) with ``rows``, which may be derived from them."""
        if partitions is not None and not partitions:
            return
        partition_dirs = self.partitions(table)
        for partition in list(partition_dirs if partitions is None else partitions):
            partition_dirs.pop(partition, None)
        self._write(table, rows)

    def append(
        self, table: Table, rows: DataFrame, shuffled: bool = False
    ) -> tuple[DataFrame, set[str]]:
        """Append pre-merged ``rows`` without comparing them to stored data. Return the new rows and their partitions.

        Compaction is tiered: once a partition has ``MAX_APPENDS`` directories in one tier, they are merged into one
        in the next. Higher tiers are untouched until they fill up, so write amplification is logarithmic in table size.

        Set ``shuffled`` if a shuffle has just balanced the rows across tasks. A ``partition_by_hash`` table then skips
        its own shuffle, at the cost of one file per task and bucket until compaction.
        """
        self._compact(table)
        new_dirs = self._write(table, rows, shuffled=shuffled)
        return self._scan(table, new_dirs.values()), set(new_dirs)

    def stale_paths(self) -> list[str]:
        """List the unreferenced directories left by earlier or interrupted runs.

        A retention job can delete them, but only while nothing is writing to the store.
        """
        referenced_dirs = self._in_use()
        write_dirs = [
            f"{table}/{name}"
            for table in self._tables
            for name in self.folder.names_in(table)
        ]
        partition_dirs = [
            path
            for write_dir in write_dirs
            if write_dir in referenced_dirs
            for path in self._parts_of(write_dir).values()
        ]
        return [
            self.folder.path_of(name)
            for name in write_dirs + partition_dirs
            if name not in referenced_dirs
        ]

    def _partition(self, table: Table) -> Column:
        partition_expr = table.partitioner()
        return (
            F.pmod(partition_expr, self.buckets)
            if isinstance(table.partitioner, _HashPartitioner)
            else partition_expr
        )

    def _compact(self, table: Table) -> None:
        partition_dirs = self.partitions(table)
        for tier in count():
            tier_dirs = {
                key: [name for name in names if _tier(name) == tier]
                for key, names in partition_dirs.items()
            }
            to_compact = {
                key: names
                for key, names in tier_dirs.items()
                if len(names) >= MAX_APPENDS
            }
            if not to_compact:
                return
            for key, names in to_compact.items():
                partition_dirs[key] = [
                    name for name in partition_dirs[key] if name not in names
                ]
            input_dirs = [name for names in to_compact.values() for name in names]
            self._write(table, table.fold(self._scan(table, input_dirs)), tier + 1)

    def _scan(self, table: Table, names: Collection[str]) -> DataFrame:
        if not names:
            return self.spark.sql(
                f"SELECT inline(cast(array() AS array<struct<{table.schema}>>)) LIMIT 0"
            )
        return self.spark.read.schema(table.schema).parquet(
            *map(self.folder.path_of, names)
        )

    def _write(
        self, table: Table, rows: DataFrame, tier: int = 0, shuffled: bool = False
    ) -> dict[str, str]:
        write_dir = f"{table.name}/{uuid.uuid4().hex}-tier{tier}"
        output_df = rows.selectExpr(*table.columns()).withColumn(
            "part", self._partition(table)
        )
        is_hash_partitioned = isinstance(table.partitioner, _HashPartitioner)
        options = {}
        if is_hash_partitioned and (lookup_col := table.partitioner.searched):
            output_df = output_df.hint("rebalance", "part").sortWithinPartitions(
                "part", lookup_col
            )
            options = build_lookup_write_options(unique=[lookup_col])
        elif is_hash_partitioned and shuffled:
            # Dictionary encoding is less effective on small files, and the default codec cannot compress hex strings.
            options = {"compression": "zstd"}
        else:
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").options(**options).parquet(
            self.folder.path_of(write_dir)
        )
        new_dirs = self._parts_of(write_dir)
        for partition, partition_dir in new_dirs.items():
            self.partitions(table).setdefault(partition, []).append(partition_dir)
        self._written.update([write_dir, *new_dirs.values()])
        return new_dirs

    def _parts_of(self, write_dir: str) -> dict[str, str]:
        entries = [
            entry
            for entry in self.folder.names_in(write_dir)
            if entry.startswith("part=")
        ]
        return {
            entry.removeprefix("part="): f"{write_dir}/{entry}" for entry in entries
        }

    def _in_use(self) -> set[str]:
        partition_dirs = {
            name
            for table in self._tables.values()
            for names in table.values()
            for name in names
        }
        return partition_dirs | set(map(posixpath.dirname, partition_dirs))

    def _load_committed_state(self) -> None:
        state = copy.deepcopy(self._log.state)
        self._tables: dict[str, dict[str, list[str]]] = state.get("tables", {})
        self.progress: dict[str, int | str | list[str]] = state.get("progress", {})
        configured_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, str(HASH_BUCKETS))
        )
        self.buckets: int = (
            state.get("buckets", HASH_BUCKETS) if state else configured_buckets
        )

    def _expire(self, commit_file: str) -> None:
        """Delete files this instance wrote, keeping those referenced by recent commits so their readers can finish."""
        self._written.add(commit_file)
        self._retained.append(self._in_use() | {commit_file})
        for name in self._written.difference(*self._retained):
            self.folder.remove(name)
            self._written.remove(name)
