"""Idempotent upserts whose result does not depend on input order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import top_k
from ledgerloom.storage.tables import Table, TableStore


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with one row per ``key``: the first by the ``ORDER BY`` list ``precedence``.

    The key must determine the partition.
    """

    key: tuple[str, ...]
    precedence: str

    def fold(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence."""
        return top_k(df, self.key, self.precedence, 1).drop("rank")


def upsert(
    store: TableStore, table: KeyedTable, df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Deduplicate ``df`` by key and append it. Return the appended rows and their partitions.

    This is merge-on-read: no stored data is read or rewritten, and key conflicts are resolved on read or compaction.
    """
    return store.append(
        table, table.fold(df.selectExpr(*table.columns())), shuffled=True
    )


def in_force(store: TableStore, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
    """Return the current row for each key among the rows that ``TableStore.search`` finds for ``keys_df``."""
    return table.fold(store.search(table, keys_df))


def insert_if_absent(
    store: TableStore, table: Table, df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Insert the distinct rows of ``df`` that are not yet in ``table``, scanning only the affected partitions.

    Return the inserted rows and the partitions they were written to.
    """
    new_df = df.selectExpr(*table.columns()).distinct()
    if store.partitions(table):
        # Semi-join first, so the stored rows need no shuffle when the incoming batch is small.
        existing_df = lookup(
            store.read(table, store.partitions_of(table, df)),
            new_df,
            new_df.columns,
            "left_semi",
        )
        new_df = lookup(new_df, existing_df, new_df.columns, "left_anti")
    return store.append(table, new_df)
