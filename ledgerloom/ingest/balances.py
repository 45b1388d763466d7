"""Current holdings table, initialized from a snapshot and updated incrementally from balance changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.onchain.prices import get_latest_prices
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.merge import KeyedTable, upsert
from ledgerloom.storage.tables import TableStore, partition_by_hash

HOLDINGS = KeyedTable(
    "holdings",
    """network string, user_address string, contract_address string, block_number bigint, current_bal double,
        source string, inserted_at timestamp""",
    partition_by_hash("network", "user_address"),
    key=("user_address", "contract_address", "network"),
    precedence="block_number DESC, source = 'change' DESC, inserted_at DESC, current_bal DESC",
)


def merge_snapshot(store: TableStore, snapshot: DataFrame) -> None:
    """Initialize the store from a snapshot, unless one has already been applied."""
    if "snapshot" in store.progress:
        return
    valid_balances = snapshot.filter("current_bal IS NOT NULL")
    with store.transaction():
        upsert(
            store,
            HOLDINGS,
            valid_balances.selectExpr(
                "*", "'snapshot' AS source", "timestamp(NULL) AS inserted_at"
            ),
        )
        store.progress["snapshot"] = "applied"


def merge_changes(store: TableStore, rows: DataFrame, days: Sequence[date]) -> None:
    """Upsert a batch of balance changes. A change from an older block never overwrites a newer balance."""
    upsert(
        store,
        HOLDINGS,
        rows.filter("current_bal IS NOT NULL").selectExpr("*", "'change' AS source"),
    )


def revalue_holdings(store: TableStore, prices: DataFrame) -> DataFrame:
    """Return the stored holdings with ``usd_value_now``, which is computed on read because prices change hourly."""
    latest_prices = get_latest_prices(prices).withColumnRenamed(
        "token_address", "contract_address"
    )
    return (
        lookup(
            store.read(HOLDINGS), latest_prices, ["contract_address", "network"], "left"
        )
        .selectExpr("*", "current_bal * price AS usd_value_now")
        .drop("inserted_at", "price")
    )
