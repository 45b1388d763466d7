"""Plan incremental loads by comparing the input files with those already ingested.

Each stored part of a table covers the input files modified within one time interval and records their
fingerprint. The file listing is aggregated per interval in Spark, so no files are opened and no file names are
collected to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs

# Compaction threshold: a part is merged with the next one unless it is more than this many times as large.
SIZE_RATIO = 2


class Files(NamedTuple):
    """Summary of a set of input files: ``size`` in bytes, ``newest`` mtime in epoch microseconds, and a fingerprint."""

    size: int = 0
    newest: int = 0
    fingerprint: int = 0

    def plus(self, other: "Files") -> "Files":
        """Combine the summaries of two disjoint file sets. Fingerprints are sums of hashes, so they are additive."""
        return Files(
            self.size + other.size,
            max(self.newest, other.newest),
            self.fingerprint + other.fingerprint,
        )


class Increment(NamedTuple):
    """Write plan: retain the first ``kept`` parts and write any ``files`` newer than ``after`` as a new part."""

    kept: int
    after: int | None
    files: Files | None


def group_files_by_part(
    listings: Mapping[str, DataFrame], stored_parts: Mapping[str, Sequence[Files]]
) -> dict[str, list[Files]]:
    """Summarize each table's listed files per stored part interval, with a final entry for newer files."""

    def assign_part_index(name: str) -> DataFrame:
        part_index_sql = " + ".join(
            ["0", *(f"int(modified > {files.newest})" for files in stored_parts[name])]
        )
        listing = listings[name].selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )
        return listing.withColumns(
            {"name": F.lit(name), "part": F.expr(part_index_sql)}
        )

    summaries = {name: [Files()] * (len(stored_parts[name]) + 1) for name in listings}
    aggregates = exprs(
        "sum(length)",
        "max(modified)",
        "sum(CAST(xxhash64(path, length, modified) AS decimal(38, 0)))",
    )
    for name, part_index, *stats in (
        reduce(DataFrame.union, map(assign_part_index, listings))
        .groupBy("name", "part")
        .agg(*aggregates)
        .collect()
    ):
        summaries[name][part_index] = Files(*map(int, stats))
    return summaries


def plan_next_increment(
    stored_parts: Sequence[Files], listed_parts: Sequence[Files]
) -> Increment | None:
    """Plan the write that syncs a table with the result of ``group_files_by_part``, or return None if up to date.

    If a part's input files were replaced or removed, or a backdated file was added, that part and all later parts
    are rewritten. Small trailing parts are also compacted into the new part. Part sizes therefore decrease
    geometrically, so a table has O(log n) parts and each row of an append-only table is written O(log n) times.
    """
    num_retained = next(
        (
            index
            for index, files in enumerate(stored_parts)
            if files != listed_parts[index]
        ),
        len(stored_parts),
    )
    pending = reduce(Files.plus, listed_parts[num_retained:])
    if stored_parts and num_retained == len(stored_parts) and pending == Files():
        return None
    while (
        num_retained
        and stored_parts[num_retained - 1].size <= SIZE_RATIO * pending.size
    ):
        num_retained -= 1
        pending = pending.plus(stored_parts[num_retained])
    if not num_retained:
        return Increment(0, None, pending)
    return Increment(
        num_retained,
        stored_parts[num_retained - 1].newest,
        None if pending == Files() else pending,
    )
