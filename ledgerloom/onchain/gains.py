"""Realized gains and remaining cost basis, with sales matched to purchases first in, first out (FIFO).

Matching uses running sums instead of a queue of lots. The amount sold without inventory is the running maximum of
cumulative sales minus purchases; all other sales consume the oldest purchases first. Prices are hourly, so trades are
pre-aggregated by hour, which limits a position's window partition to one row per hour even for high-frequency bots.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import Frequency
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.prices import get_closing_prices
from ledgerloom.onchain.trading import orders
from ledgerloom.operators.series import as_of_join
from ledgerloom.plans.scratch import ScratchSpace

POSITION_KEY = ("network", "trader", "token_address")


def hourly_trades(swaps: DataFrame) -> DataFrame:
    """Aggregate ``trades``, amounts ``bought`` and ``sold``, and opening inventory ``needed`` per position and hour.

    ``needed`` is the maximum of cumulative sales minus purchases within the hour. On tied timestamps, purchases come first.
    """
    position_hour_key = [*POSITION_KEY, "period"]
    return (
        orders(
            swaps.filter("origin_from_address IS NOT NULL")
            .drop("inserted_at")
            .distinct()
        )
        .filter("amount > 0")
        .withColumnRenamed("origin_from_address", "trader")
        .groupBy(*POSITION_KEY, "block_timestamp")
        .agg(
            *exprs(
                "count(*) AS trades",
                "sum(if(side = 'buy', amount, 0)) AS bought",
                "sum(if(side = 'sell', amount, 0)) AS sold",
            )
        )
        .withColumn("period", Frequency.HOUR.number("block_timestamp"))
        .selectExpr(
            "*",
            f"sum(sold - bought) {over_clause(position_hour_key, 'block_timestamp', FRAME_THROUGH_CURRENT_ROW)} AS net_sold",
        )
        .groupBy(*position_hour_key)
        .agg(
            *exprs(
                "sum(trades) AS trades",
                "sum(bought) AS bought",
                "sum(sold) AS sold",
                "max(net_sold) AS needed",
            )
        )
    )


def _match_fifo_trades(hours: DataFrame) -> DataFrame:
    """Add each hour's ``unmatched`` sale amount and the amount of its purchases eventually ``consumed`` by sales."""
    preceding_window = over_clause(POSITION_KEY, "period", FRAME_BEFORE_CURRENT_ROW)
    return (
        hours.selectExpr(
            "*",
            f"coalesce(sum(sold - bought) {preceding_window}, 0) AS net_sold_before",
            f"coalesce(sum(bought) {preceding_window}, 0) AS bought_before",
        )
        .selectExpr(
            "*",
            f"greatest(max(net_sold_before + needed) {preceding_window}, 0) - net_sold_before AS stock",
        )
        .selectExpr("*", "greatest(needed - stock, 0) AS unmatched")
        .selectExpr(
            "*", f"sum(sold - unmatched) {over_clause(POSITION_KEY)} AS all_matched"
        )
        .selectExpr(
            "*", "least(greatest(all_matched - bought_before, 0), bought) AS consumed"
        )
    )


def realized_gains(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute proceeds, cost and realized gain per trader and token, plus the open amount and its cost basis.

    Each swap side with a token and a positive amount is a trade, valued at the latest positive price as of that time.
    Re-ingested swaps are deduplicated. Trades before a token's first price contribute only to the trade counts. Sales
    in excess of inventory were acquired elsewhere at an unknown cost: they are reported as ``unmatched_amount`` and
    are not matched to later purchases.
    """
    hours = ScratchSpace(swaps.sparkSession, "gains").save(hourly_trades(swaps))
    priced_amount_exprs = [
        f"if(price IS NULL, 0, {name}) AS {name}"
        for name in ("bought", "sold", "needed")
    ]
    return (
        as_of_join(
            hours, get_closing_prices(prices, Frequency.HOUR), TOKEN_KEY, ["price"]
        )
        .selectExpr(
            *POSITION_KEY,
            "period",
            "trades",
            "coalesce(price, 0) AS usd",
            *priced_amount_exprs,
        )
        .transform(_match_fifo_trades)
        .groupBy(*POSITION_KEY)
        .agg(
            *exprs(
                "sum(trades) AS trades",
                "sum(if(usd = 0, trades, 0)) AS unpriced_trades",
                "sum((sold - unmatched) * usd) AS proceeds_usd",
                "sum(consumed * usd) AS cost_usd",
                "sum((sold - unmatched) * usd) - sum(consumed * usd) AS realized_usd",
                "sum(unmatched) AS unmatched_amount",
                "sum(bought - consumed) AS open_amount",
                "sum((bought - consumed) * usd) AS open_cost_usd",
            )
        )
    )
