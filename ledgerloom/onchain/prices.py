"""Resampling, gap filling and applying hourly token prices."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.functions.periods import (
    Frequency,
    Instant,
    Span,
    TimeRange,
    period_start,
    to_utc_strict,
    utc_day,
)
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.operators.filters import Addresses, filter_by_network, filter_by_address
from ledgerloom.operators.ranking import keep_latest
from ledgerloom.operators.series import as_of_join, forward_fill

# Sort order for a token's price rows; the row that sorts last is the latest.
PRICE_ORDER = ("price_hour", "inserted_at", "price")
SPIKE_FACTOR = 2.0


def get_closing_prices(prices: DataFrame, frequency: Frequency) -> DataFrame:
    """Return each token's last positive ``price`` per period, with its ``price_hour``."""
    positive_prices = prices.filter("price > 0").withColumn(
        "period", frequency.number("price_hour")
    )
    return keep_latest(
        positive_prices, [*TOKEN_KEY, "period"], PRICE_ORDER, ["price_hour", "price"]
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return each token's latest positive ``price``."""
    return keep_latest(prices.filter("price > 0"), TOKEN_KEY, PRICE_ORDER, ["price"])


def apply_price_revisions(prices: DataFrame) -> DataFrame:
    """Deduplicate to the latest non-null ``price`` per token and ``price_hour``. Zero counts as a valid price."""
    return keep_latest(
        prices.filter("price IS NOT NULL"),
        [*TOKEN_KEY, "price_hour"],
        PRICE_ORDER,
        ["inserted_at", "price"],
    )


def period_aligned_range(start: Instant, frequencies: Iterable[str]) -> TimeRange:
    """Return an open-ended time range from the earliest period that contains ``start`` at any of the frequencies."""
    period_starts = (
        freq.start_sql(freq.number_of(to_utc_strict(start)))
        for freq in Frequency.parse_all(frequencies)
    )
    return TimeRange(since=f"array_min(array({', '.join(period_starts)}))")


def token_prices(
    prices: DataFrame,
    start: Instant,
    frequencies: Iterable[str] = "h",
    network: str | None = None,
    tokens: Addresses | None = None,
) -> DataFrame:
    """Return the mean price per frequency, symbol and period, from the period containing ``start``, newest first.

    Rows are not deduplicated, and contracts that share a symbol are averaged together. ``token_median_prices`` keeps
    contracts separate and is robust to spikes.
    """
    start = to_utc_strict(start)
    parsed_freqs = Frequency.parse_all(frequencies)
    stack_args = ", ".join(
        f"'{freq.value}', {freq.number_sql('price_hour')}, {freq.number_of(start)}"
        for freq in parsed_freqs
    )
    return (
        filter_by_address(filter_by_network(prices, network), tokens, "token_address")
        .filter(
            period_aligned_range(start, [freq.value for freq in parsed_freqs]).covers(
                "price_hour"
            )
        )
        .selectExpr(
            "*",
            f"stack({len(parsed_freqs)}, {stack_args}) AS (freq, period, first_period)",
        )
        .filter("period >= first_period")
        .groupBy("freq", "network", "period", "symbol")
        .agg(F.expr("avg(price) AS mean_price"))
        .withColumn("time_period", period_start("period", "freq"))
        .selectExpr("freq", "network", "time_period", "symbol", "mean_price")
        .orderBy(F.desc("time_period"), F.asc_nulls_last("symbol"))
    )


def token_median_prices(prices: DataFrame, freq: str = "d") -> DataFrame:
    """Return the exact median, mean, low and high of each contract's hourly prices per day or longer period.

    ``day`` is the first day of the period. An exact median buffers all its values, but there is only one per hour.
    """
    frequency = Frequency.parse(freq)
    if frequency is Frequency.HOUR:
        raise ValueError("an hour has only one price")
    return (
        apply_price_revisions(prices)
        .withColumn("dt", frequency.truncate("price_hour"))
        .withColumn("day", utc_day("dt"))
        .groupBy(*TOKEN_KEY, "day")
        .agg(
            *exprs(
                "count(*) AS hours",
                "median(price) AS median_price",
                "avg(price) AS mean_price",
                "min(price) AS low",
                "max(price) AS high",
            )
        )
    )


def price_spikes(
    prices: DataFrame, factor: float = SPIKE_FACTOR, hours_around: int = 12
) -> DataFrame:
    """Return the hourly prices that are at least ``factor`` times above or below the centered rolling median.

    These outliers are nearly always price feed errors, and they distort any mean or valuation that uses them. A
    sustained level shift is not reported, because the median moves with it.
    """
    centered_window = over_clause(
        TOKEN_KEY,
        "period",
        f"RANGE BETWEEN {hours_around:d} PRECEDING AND {hours_around:d} FOLLOWING",
    )
    return (
        get_closing_prices(prices, Frequency.HOUR)
        .selectExpr("*", f"sort_array(collect_list(price) {centered_window}) AS nearby")
        .selectExpr(
            *TOKEN_KEY,
            "price_hour",
            "price",
            "(nearby[(size(nearby) - 1) DIV 2] + nearby[size(nearby) DIV 2]) / 2 AS usual_price",
        )
        .selectExpr("*", "price / usual_price AS ratio")
        .filter(F.expr("greatest(ratio, usual_price / price)") >= factor)
    )


def prices_gap_filled(prices: DataFrame, hours: Span) -> DataFrame:
    """Forward-fill each token's price to every hour and add its age. Both are null before the token's first price."""
    hours.require(Frequency.HOUR)
    return (
        forward_fill(
            get_closing_prices(prices, Frequency.HOUR), TOKEN_KEY, hours, pad=True
        )
        .withColumn("dt", Frequency.HOUR.start("period"))
        .selectExpr(
            *TOKEN_KEY,
            "dt",
            "if(period >= observed, price, NULL) AS price",
            "if(period >= observed, int(period - observed), NULL) AS age_hours",
        )
    )


def transfer_usd_backfill(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Backfill missing USD amounts using the latest price as of each transfer."""
    unpriced_transfers = (
        transfers.filter("amount_usd IS NULL AND amount IS NOT NULL")
        .selectExpr("*", "contract_address AS token_address")
        .withColumn("period", Frequency.HOUR.number("block_timestamp"))
    )
    return as_of_join(
        unpriced_transfers,
        get_closing_prices(prices, Frequency.HOUR),
        TOKEN_KEY,
        ["price_hour", "price"],
    ).selectExpr(
        "network",
        "tx_hash",
        "event_index",
        "contract_address",
        "block_timestamp",
        "price_hour",
        "amount * price AS filled_usd",
    )
