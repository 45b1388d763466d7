"""Streaming hourly counts of distinct active addresses per token."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import Frequency
from ledgerloom.ingest.loads import is_late_arrival
from ledgerloom.onchain.activity import explode_participants
from ledgerloom.onchain.keys import CONTRACT_KEY
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.storage.merge import insert_if_absent
from ledgerloom.storage.tables import (
    SummaryTable,
    Table,
    TableStore,
    partition_by_day,
    partition_by_month,
)

_HOURLY_KEY_DDL = "network string, contract_address string, dt timestamp"


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*CONTRACT_KEY, "dt").agg(
        F.expr("sum(active_addresses) AS active_addresses")
    )


SEEN_ADDRESSES = Table(
    "seen_addresses", f"address string, {_HOURLY_KEY_DDL}", partition_by_day("dt")
)
HOURLY_COUNTS = SummaryTable(
    "hourly_counts",
    f"{_HOURLY_KEY_DDL}, active_addresses bigint",
    partition_by_day("dt"),
    combine=_sum_hourly_counts,
)
LATE_TRANSFERS = Table(
    "too_late", SCHEMAS["token_transfers"], partition_by_month("inserted_at")
)


def update_active_addresses(store: TableStore, transfers: DataFrame) -> None:
    """Count addresses not yet seen for their token and hour, and quarantine rows ingested more than a day late.

    An hourly window is therefore final one day after it ends, and its addresses are never read again. Lateness is
    based on each row's ingestion time, so a replay produces the same counts as live processing.
    """
    is_late = is_late_arrival("block_timestamp")
    store.append(LATE_TRANSFERS, transfers.filter(is_late))
    on_time_transfers = transfers.filter(~is_late).withColumn(
        "dt", Frequency.HOUR.truncate("block_timestamp")
    )
    new_addresses, _ = insert_if_absent(
        store, SEEN_ADDRESSES, explode_participants(on_time_transfers)
    )
    store.append(
        HOURLY_COUNTS,
        _sum_hourly_counts(
            new_addresses.selectExpr(
                "*", "int(address IS NOT NULL) AS active_addresses"
            )
        ),
    )
