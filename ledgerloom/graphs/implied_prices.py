"""Implied prices for unquoted tokens, propagated by breadth-first search over each day's swap graph."""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import utc_day
from ledgerloom.graphs.search import breadth_first_search
from ledgerloom.onchain.trading import filter_priceable_swaps
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace

_TOKEN_DAY_KEY = ("token_address", "network", "day")


def implied_prices(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute a daily USD price for every token that is quoted or is connected to a quoted token through swaps.

    ``hops`` is the shortest path length to a quoted token. An implied price is the volume-weighted average price of
    the token's swaps against tokens that are one hop closer.
    """
    scratch = ScratchSpace(swaps.sparkSession, "implied-prices")
    quoted_prices = scratch.save(
        prices.filter("price > 0")
        .withColumn("day", utc_day("price_hour"))
        .groupBy(*_TOKEN_DAY_KEY)
        .agg(*exprs("0 AS hops", "avg(price) AS price"))
    )
    both_directions_sql = """stack(2, token_in, amount_in, token_out, amount_out, token_out, amount_out, token_in, amount_in)
        AS (token_address, amount, paid_in, paid)"""
    trades = scratch.save(
        filter_priceable_swaps(swaps)
        .withColumn("day", utc_day("block_timestamp"))
        .selectExpr("network", "day", both_directions_sql)
        .groupBy(*_TOKEN_DAY_KEY, "paid_in")
        .agg(*exprs("sum(amount) AS amount", "sum(paid) AS paid"))
        .transform(lookup, quoted_prices, _TOKEN_DAY_KEY, "left_anti")
    )

    def expand_frontier(
        frontier: DataFrame, visited: DataFrame, hops: int
    ) -> DataFrame:
        return (
            lookup(
                trades,
                frontier.withColumnRenamed("token_address", "paid_in"),
                ["network", "paid_in", "day"],
            )
            .groupBy(*_TOKEN_DAY_KEY)
            .agg(*exprs(f"{hops} AS hops", "sum(paid * price) / sum(amount) AS price"))
            .join(visited, list(_TOKEN_DAY_KEY), "left_anti")
        )

    all_prices = breadth_first_search(quoted_prices, expand_frontier, scratch)
    scratch.discard(trades)
    return all_prices.select("network", "day", "token_address", "hops", "price")
