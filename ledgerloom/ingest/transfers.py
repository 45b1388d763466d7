"""A deduplicated transfers table that handles late-arriving, duplicate and corrected rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.ingest.loads import quarantine, quarantine_table
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.storage.merge import KeyedTable, upsert
from ledgerloom.storage.tables import TableStore, partition_by_hash

_LATEST_FIRST_ORDER = "inserted_at DESC, amount_usd DESC NULLS LAST, block_timestamp DESC, contract_address DESC"

TRANSFERS = KeyedTable(
    "transfers",
    SCHEMAS["token_transfers"],
    # Not partitioned by day: a chain reorganization can move a transaction to a block on a different day.
    partition_by_hash("tx_hash", "network", "event_index"),
    key=("tx_hash", "network", "event_index"),
    precedence=f"""{_LATEST_FIRST_ORDER},
        block_number, symbol, from_address, to_address, origin_from_address, origin_to_address, raw_amount, amount""",
)
# A column-pruned view of the same table. Rows that tie on these columns are identical after projection, so the
# remaining tiebreaker columns need not be shuffled.
TRANSFER_VALUES = replace(
    TRANSFERS,
    schema="""network string, tx_hash string, event_index int, block_timestamp timestamp, contract_address string,
        amount_usd double, inserted_at timestamp""",
    precedence=_LATEST_FIRST_ORDER,
)
QUARANTINE = quarantine_table(f"{SCHEMAS['token_transfers']}, bad_line string")

_REJECTION_REASON_SQL = """CASE
    WHEN bad_line IS NOT NULL THEN 'malformed'
    WHEN tx_hash IS NULL THEN 'no_hash'
    WHEN network IS NULL OR event_index IS NULL OR block_timestamp IS NULL OR inserted_at IS NULL THEN 'incomplete'
END AS reason"""


def merge_transfers(store: TableStore, rows: DataFrame, days: Sequence[date]) -> None:
    """Upsert valid rows from JSON loads into the store, and quarantine malformed or incomplete ones.

    The input is read twice, because caching a large backlog would leave too little memory for the merge.
    """
    validated_df = rows.selectExpr("*", _REJECTION_REASON_SQL)
    upsert(store, TRANSFERS, validated_df.filter("reason IS NULL"))
    quarantine(store, QUARANTINE, validated_df.filter("reason IS NOT NULL"), days)
