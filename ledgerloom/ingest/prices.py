"""Table of the latest price per token and hour, updated with late-arriving and revised prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.ingest.loads import quarantine, quarantine_table
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.storage.merge import KeyedTable, upsert
from ledgerloom.storage.tables import TableStore, partition_by_day

PRICES = KeyedTable(
    "prices",
    "network string, token_address string, price_hour timestamp, symbol string, price double, inserted_at timestamp",
    partition_by_day("price_hour"),
    key=("network", "token_address", "price_hour"),
    precedence="inserted_at DESC, price DESC, symbol NULLS LAST",
)
QUARANTINE = quarantine_table(SCHEMAS["prices_hourly"])


def merge_prices(store: TableStore, rows: DataFrame, days: Sequence[date]) -> None:
    """Upsert a batch of prices. Null and non-positive prices are quarantined and never overwrite a stored price."""
    rejected_df = rows.filter("price IS NULL OR price <= 0").selectExpr(
        "*", "if(price IS NULL, 'no_price', 'not_positive') AS reason"
    )
    upsert(store, PRICES, rows.filter("price > 0"))
    quarantine(store, QUARANTINE, rejected_df, days)
