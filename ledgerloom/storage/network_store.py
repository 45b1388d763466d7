"""Store the chain tables in a layout optimized for partition pruning and data skipping.

- Tables are partitioned as ``<table>/chain=<network>/day=<UTC date>``, so other networks and days are not even listed.
- Each file is sorted by the address that reports filter on, so one token, pool or wallet spans few row groups and
  pages. Statistics, dictionaries and Bloom filters let readers skip the rest.
- Optionally, transfers and swaps are co-bucketed by transaction, so excluding swaps needs no shuffle.
- A table may have parts in several store versions, all with the same layout, so that loads are incremental.
"""

import hashlib
import uuid
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import ALL_TIME, TimeRange, utc_day
from ledgerloom.storage.files import HadoopDirectory
from ledgerloom.storage.folders import encode_partition_value, encode_partition_literal
from ledgerloom.storage.parquet import ROW_GROUP_BYTES, build_lookup_write_options
from ledgerloom.storage.versions import CommitLog

# The names under which a stored table exposes its partition columns. Filtering on them prunes whole partitions.
NETWORK_PARTITION_COLUMN = "_network_folder"
DAY_PARTITION_COLUMN = "_day_folder"
BUCKET_KEY = ("tx_hash", "network")
_BUCKETED = "bucketed"


class TableLayout(NamedTuple):
    """A table's event-time column for day partitioning, its sort order within a partition, and its lookup columns."""

    event_time: str | None
    order: tuple[str, ...]
    tokens: tuple[str, ...] = ()
    wallets: tuple[str, ...] = ()
    has_transactions: bool = False


TABLE_LAYOUTS = {
    "token_transfers": TableLayout(
        "block_timestamp",
        ("contract_address",),
        (),
        ("from_address", "to_address"),
        True,
    ),
    "dex_swaps": TableLayout(
        "block_timestamp",
        ("token_in", "token_out"),
        ("token_in", "token_out"),
        ("origin_from_address",),
        True,
    ),
    "prices_hourly": TableLayout("price_hour", ("token_address",)),
    "balance_deltas": TableLayout(
        "block_timestamp", ("user_address", "contract_address")
    ),
    "current_balances": TableLayout(None, ("user_address", "contract_address")),
}


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether ``rows`` comes from a table bucketed by ``BUCKET_KEY``."""
    return _BUCKETED in rows.schema["tx_hash"].metadata


def _is_outside_day_range(
    partition_dir: str, first_day: int | None, last_day: int | None
) -> bool:
    """Return whether a day partition is outside an inclusive epoch-day range. Unparseable dates are left to Spark."""
    try:
        day = (
            date.fromisoformat(partition_dir.removeprefix("day=")) - date(1970, 1, 1)
        ).days
    except ValueError:
        return False
    return (first_day is not None and day < first_day) or (
        last_day is not None and day > last_day
    )


@dataclass(frozen=True)
class NetworkStore:
    """One store version, located at ``path``. Transactions are hashed into ``buckets`` buckets; 0 disables bucketing."""

    spark: SparkSession
    path: str
    buckets: int = 0

    @classmethod
    def holding(
        cls, spark: SparkSession, store_dir: str, name: str
    ) -> list["NetworkStore"]:
        """Return the versions holding the current parts of table ``name``; empty unless ``store_dir`` is a store with it."""
        if name not in TABLE_LAYOUTS:
            return []
        directory = HadoopDirectory(spark, store_dir)
        state = CommitLog(directory).state
        if "parts" in state:
            versions = [part["version"] for part in state["parts"].get(name, [])]
        else:
            versions = (
                [state["version"]]
                if "version" in state and name in directory.names_in(state["version"])
                else []
            )
        return [
            cls(spark, directory.path_of(version), state.get("buckets", 0))
            for version in versions
        ]

    def write(
        self, name: str, rows: DataFrame, row_group_bytes: int = ROW_GROUP_BYTES
    ) -> None:
        """Write ``rows`` unchanged. One shuffle clusters them by day and splits skewed days, even within one token."""
        layout = TABLE_LAYOUTS[name]
        partition_cols = {"chain": encode_partition_value(F.col("network"))}
        sort_cols = list(layout.order)
        if layout.event_time:
            partition_cols["day"] = utc_day(layout.event_time)
            sort_cols.append(layout.event_time)
        bucket_cols = (
            {"bucket": F.pmod(F.hash(*BUCKET_KEY), self.buckets)}
            if self._is_bucketed(name)
            else {}
        )
        if layout.event_time:
            shuffled_df = (
                rows.withColumns(partition_cols | bucket_cols)
                .hint("rebalance", *partition_cols, *bucket_cols)
                .drop(*bucket_cols)
            )
        else:
            # Without day partitions, data skipping relies on address ranges. Sampling their bounds costs a second scan.
            shuffled_df = rows.withColumns(partition_cols).repartitionByRange(
                *partition_cols, *sort_cols, F.xxhash64(*rows.columns)
            )
        options = build_lookup_write_options(
            layout.wallets, layout.tokens, row_group_bytes
        ) | {"path": self._location(name)}
        if bucket_cols:
            writer = shuffled_df.write.bucketBy(self.buckets, *BUCKET_KEY).sortBy(
                *sort_cols
            )
            writer.saveAsTable(
                self._catalog_name(name),
                "parquet",
                partitionBy=list(partition_cols),
                **options,
            )
        else:
            shuffled_df.sortWithinPartitions(
                *partition_cols, *sort_cols
            ).write.partitionBy(*partition_cols).save(format="parquet", **options)

    def read(
        self,
        name: str,
        columns_ddl: str,
        network: str | None = None,
        times: TimeRange = ALL_TIME,
    ) -> DataFrame:
        """Read ``columns_ddl`` plus the partition columns, for one or all networks. May include days outside ``times``."""
        schema = f"{columns_ddl}, chain string" + (
            ", day date" if TABLE_LAYOUTS[name].event_time else ""
        )
        table_path = f"{self.path}/{name}"
        if self._is_bucketed(name):
            df = self.spark.table(self._declared(name, schema))
            # Setting metadata on a key also drops its table qualifier, which a union of parts needs to preserve bucketing.
            for key in BUCKET_KEY:
                df = df.withMetadata(key, {_BUCKETED: True})
            if network is not None:
                df = df.filter(F.col("chain") == encode_partition_literal(network))
        elif network is None and times == ALL_TIME:
            df = self.spark.read.schema(schema).parquet(table_path)
        elif partition_paths := self._folders(
            HadoopDirectory(self.spark, table_path), network, times
        ):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", table_path)
                .parquet(*partition_paths)
            )
        else:
            df = self.spark.sql(
                f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        return df.withColumnsRenamed(
            {"chain": NETWORK_PARTITION_COLUMN, "day": DAY_PARTITION_COLUMN}
        )

    def _folders(
        self, table_dir: HadoopDirectory, network: str | None, times: TimeRange
    ) -> list[str]:
        """Return the partition paths for a network and time range, since Spark lists all input paths before filtering."""
        chain_dirs = [
            entry for entry in table_dir.names_in(".") if entry.startswith("chain=")
        ]
        if network is not None:
            chain_dirs = [
                chain_dir
                for chain_dir in chain_dirs
                if chain_dir == f"chain={encode_partition_literal(network)}"
            ]
        if times == ALL_TIME:
            return [table_dir.path_of(chain_dir) for chain_dir in chain_dirs]
        # The optimizer evaluates constants over a local relation without launching a job.
        day_bounds = (
            self.spark.sql("VALUES (0)")
            .selectExpr(*(f"unix_date({day})" for day in times.outer_days()))
            .first()
        )
        partition_dirs = []
        for chain_dir in chain_dirs:
            day_dirs = [
                entry
                for entry in table_dir.names_in(chain_dir)
                if entry.startswith("day=")
            ]
            matching_dirs = [
                f"{chain_dir}/{day_dir}"
                for day_dir in day_dirs
                if not _is_outside_day_range(day_dir, *day_bounds)
            ]
            partition_dirs += (
                matching_dirs if len(matching_dirs) < len(day_dirs) else [chain_dir]
            )
        return [table_dir.path_of(partition_dir) for partition_dir in partition_dirs]

    def _is_bucketed(self, name: str) -> bool:
        return self.buckets > 0 and TABLE_LAYOUTS[name].has_transactions

    def _location(self, name: str) -> str:
        # The catalog would resolve a relative path against its warehouse directory.
        return HadoopDirectory(self.spark, self.path).qualified(name)

    def _catalog_name(self, name: str) -> str:
        return (
            f"{name}_{hashlib.sha256(self._location(name).encode()).hexdigest()[:16]}"
        )

    def _declared(self, name: str, schema: str) -> str:
        """Register the external table if it is missing and return its catalog name.

        Spark reads bucketing metadata only from the catalog. The table is created under a temporary name and renamed
        after its partitions are recovered, so readers never see it partially registered.
        """
        table = self._catalog_name(name)
        temp_table = f"{name}_draft_{uuid.uuid4().hex}"
        if self.spark.catalog.tableExists(table):
            return table
        location = self._location(name).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {temp_table} ({schema}) USING parquet PARTITIONED BY (chain, day)
            CLUSTERED BY ({", ".join(BUCKET_KEY)}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        self.spark.catalog.recoverPartitions(temp_table)
        try:
            self.spark.sql(f"ALTER TABLE {temp_table} RENAME TO {table}")
        except AnalysisException:
            if not self.spark.catalog.tableExists(table):
                raise
            self.spark.sql(f"DROP TABLE {temp_table}")
        return table
