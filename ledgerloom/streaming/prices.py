"""Streaming daily mean and closing prices, updated whenever an hourly price is revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import utc_day
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.prices import apply_price_revisions
from ledgerloom.storage.tables import SummaryTable, TableStore


def _aggregate_daily_prices(prices: DataFrame) -> DataFrame:
    return (
        apply_price_revisions(prices)
        .withColumn("day", utc_day("price_hour"))
        .groupBy("token_address", "day", "network")
        .agg(
            *exprs(
                "count(*) AS hours",
                "avg(price) AS mean_price",
                "max_by(price, price_hour) AS close_price",
                "collect_list(struct(price_hour, inserted_at, price)) AS in_force",
            )
        )
    )


# Each row stores the latest revision of the day's hourly prices, which is enough to re-aggregate after a new revision.
DAILY_PRICES = SummaryTable(
    "daily_prices",
    """network string, token_address string, day date, hours bigint, mean_price double, close_price double,
        in_force array<struct<price_hour timestamp, inserted_at timestamp, price double>>""",
    lambda: F.col("day"),
    combine=lambda daily_prices: _aggregate_daily_prices(
        daily_prices.selectExpr(*TOKEN_KEY, "inline(in_force)")
    ),
)


def update_daily_prices(store: TableStore, prices: DataFrame) -> None:
    """Append daily aggregates of new prices. The latest revision of each hour is selected when appends are merged."""
    store.append(DAILY_PRICES, _aggregate_daily_prices(prices))
