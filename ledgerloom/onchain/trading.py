"""Decentralized exchange (DEX) trading statistics per token, pair and trader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import Frequency, Span, utc_day
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.prices import get_closing_prices
from ledgerloom.onchain.scope import filter_facts_to_span
from ledgerloom.operators.filters import (
    Addresses,
    normalize_addresses,
    filter_by_address,
)
from ledgerloom.operators.ranking import in_order
from ledgerloom.operators.series import as_of_join, fill_with_zeros

# Additive aggregates, which can be summed across groups of orders.
ORDER_TOTALS = {
    "buying_volume": "coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0)",
    "selling_volume": "coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0)",
    "buy_orders": "count(swap_id) FILTER (WHERE side = 'buy')",
    "sell_orders": "count(swap_id) FILTER (WHERE side = 'sell')",
    "sized_buys": "count(amount) FILTER (WHERE side = 'buy')",
    "sized_sells": "count(amount) FILTER (WHERE side = 'sell')",
}
ORDER_AVERAGES = (
    "coalesce(try_divide(buying_volume, sized_buys), 0) AS average_buy",
    "coalesce(try_divide(selling_volume, sized_sells), 0) AS average_sold",
)
ORDER_STATISTICS = (
    "buying_volume",
    "selling_volume",
    "buy_orders",
    "sell_orders",
    "average_buy",
    "average_sold",
)
ORDER_TOTALS_SCHEMA = """buying_volume double, selling_volume double, buy_orders bigint, sell_orders bigint,
    sized_buys bigint, sized_sells bigint"""
ORDER_SUMMARY_SCHEMA = f"{ORDER_TOTALS_SCHEMA}, average_buy double, average_sold double"


def orders(swaps: DataFrame) -> DataFrame:
    """Unpivot each swap into a ``buy`` of the token that left the pool and a ``sell`` of the one that entered it."""
    sides_expr = "stack(2, 'buy', token_out, amount_out, 'sell', token_in, amount_in) AS (side, token_address, amount)"
    return swaps.selectExpr("*", sides_expr).filter("token_address IS NOT NULL")


def summarize_orders(token_orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate orders into totals and averages, grouped by ``keys``.

    An order with a null amount is counted but excluded from the average. An order with a null swap id adds volume
    but is not counted.
    """
    totals = exprs(
        *(f"{agg_expr} AS {name}" for name, agg_expr in ORDER_TOTALS.items())
    )
    return token_orders.groupBy(*keys).agg(*totals).selectExpr("*", *ORDER_AVERAGES)


def combine_summaries(
    summaries: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Merge summaries of disjoint sets of orders by ``keys``, and compute any additional ``aggregates``."""
    totals = exprs(*(f"sum({name}) AS {name}" for name in ORDER_TOTALS), *aggregates)
    return summaries.groupBy(*keys).agg(*totals).selectExpr("*", *ORDER_AVERAGES)


def token_dex_stats(
    swaps: DataFrame,
    span: Span,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Return buy and sell volume, order count and mean order size per token and period, newest first.

    Periods with no trades are filled with zeros.
    """
    tokens = normalize_addresses(token)
    token_orders = orders(filter_by_address(swaps, tokens, "token_in", "token_out"))
    summaries = summarize_orders(
        filter_facts_to_span(token_orders, "token_address", span, network, tokens),
        [*TOKEN_KEY, "period"],
    )
    return (
        fill_with_zeros(summaries, TOKEN_KEY, span, ORDER_STATISTICS)
        .withColumn("dt", span.frequency.start("period"))
        .selectExpr(*TOKEN_KEY, "dt", *ORDER_STATISTICS)
        .transform(in_order, F.desc("dt"))
    )


def token_net_volume(swaps: DataFrame) -> DataFrame:
    """Return each token's daily volume, excluding amounts bought and sold within the same transaction.

    Routers use liquid tokens as intermediate hops, which inflates the order statistics of the major tokens in
    particular. That part is reported as ``routed_volume``. Swaps with a null ``tx_hash`` never count as routed.
    """
    token_day_key = [*TOKEN_KEY, "day"]
    return (
        summarize_orders(
            orders(swaps).withColumn("day", utc_day("block_timestamp")),
            ["tx_hash", *token_day_key],
        )
        .selectExpr(
            "*",
            "if(tx_hash IS NULL, 0, greatest(least(buying_volume, selling_volume), 0)) AS routed",
        )
        .groupBy(*token_day_key)
        .agg(
            *exprs(
                "sum(buying_volume - routed) AS net_buying_volume",
                "sum(selling_volume - routed) AS net_selling_volume",
                "sum(routed) AS routed_volume",
            )
        )
    )


def trader_markouts(
    swaps: DataFrame, prices: DataFrame, horizon_hours: int = 24
) -> DataFrame:
    """Value each trader's buys and sells at the latest price as of ``horizon_hours`` after each swap.

    A consistently positive ``markout_usd`` indicates an informed trader. Every swap is counted, and those with
    both amounts and both prices are valued, even if an amount is zero.
    """
    mark_prices = get_closing_prices(prices, Frequency.HOUR)
    sides_expr = "stack(2, 'buy', token_out, amount_out, 'sell', token_in, amount_in) AS (side, token_address, amount)"
    marked_swaps = (
        swaps.filter("origin_from_address IS NOT NULL")
        .withColumn("period", Frequency.HOUR.number("block_timestamp") + horizon_hours)
        .selectExpr(
            "*", "amount_in IS NOT NULL AND amount_out IS NOT NULL AS sized", sides_expr
        )
        .transform(as_of_join, mark_prices, TOKEN_KEY, ["price"])
        .groupBy(
            "origin_from_address", "network", "token_in", "token_out", "period", "sized"
        )
        .agg(
            *exprs(
                "count_if(side = 'buy') AS swaps",
                "sum(amount * price) FILTER (WHERE side = 'buy') AS bought",
                "sum(amount * price) FILTER (WHERE side = 'sell') AS sold",
            )
        )
    )
    valued_filter = "FILTER (WHERE bought IS NOT NULL AND sold IS NOT NULL)"
    return (
        marked_swaps.withColumnRenamed("origin_from_address", "trader")
        .groupBy("network", "trader")
        .agg(
            *exprs(
                "sum(swaps) AS swaps",
                f"coalesce(sum(swaps) {valued_filter}, 0) AS valued_swaps",
                f"sum(bought) {valued_filter} AS bought_usd",
                f"sum(sold) {valued_filter} AS sold_usd",
                "sum(bought - sold) AS markout_usd",
            )
        )
    )


def filter_priceable_swaps(swaps: DataFrame) -> DataFrame:
    """Keep the swaps that imply a price: those with positive amounts of two different tokens."""
    return swaps.filter("token_in != token_out AND amount_in > 0 AND amount_out > 0")


def get_traded_pairs(swaps: DataFrame) -> DataFrame:
    """Return the distinct pairs of different tokens swapped for one another, with the lower address as ``token_a``."""
    return (
        swaps.filter("token_in != token_out")
        .selectExpr(
            "network",
            "least(token_in, token_out) AS token_a",
            "greatest(token_in, token_out) AS token_b",
        )
        .distinct()
    )


def pair_candles(swaps: DataFrame, freq: str = "h") -> DataFrame:
    """Return OHLCV candles and the volume-weighted average price per pair and period, across all the pair's pools.

    The lower address is the base token, so that trades in both directions are quoted in the same units.
    """
    sort_key = "struct(block_timestamp, tx_hash IS NULL, tx_hash, event_index, price)"
    return (
        filter_priceable_swaps(swaps)
        .withColumn("dt", Frequency.parse(freq).truncate("block_timestamp"))
        .selectExpr(
            "*",
            "least(token_in, token_out) AS base_token",
            "greatest(token_in, token_out) AS quote_token",
            "if(token_in < token_out, amount_in, amount_out) AS base_amount",
            "if(token_in < token_out, amount_out, amount_in) AS quote_amount",
        )
        .selectExpr("*", "quote_amount / base_amount AS price")
        .groupBy("network", "base_token", "quote_token", "dt")
        .agg(
            *exprs(
                f"min({sort_key}).price AS open",
                "max(price) AS high",
                "min(price) AS low",
                f"max({sort_key}).price AS close",
                "sum(base_amount) AS base_volume",
                "sum(quote_amount) AS quote_volume",
                "sum(quote_amount) / sum(base_amount) AS vwap",
                "count(*) AS swaps",
            )
        )
    )
