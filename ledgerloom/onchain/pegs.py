"""Depeg detection for USD stablecoins.

Stablecoins are identified by price history, since any contract can copy a symbol. Detection uses hysteresis: an
episode starts outside a wide band around one dollar and ends only inside a narrow one, so a price that oscillates
around the threshold counts as a single episode.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import Frequency
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.prices import apply_price_revisions
from ledgerloom.onchain.trading import ORDER_TOTALS, orders
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.series import explode_range
from ledgerloom.plans.scratch import ScratchSpace

# To qualify as a stablecoin, a token needs at least this many hourly prices, with at most one in five off peg.
MIN_PRICES = 24
_OFF_PEG_CONDITION = "price NOT BETWEEN 0.99D AND 1.01D"
_RECOVERED_CONDITION = "price BETWEEN 0.995D AND 1.005D"
_EPISODE_KEY = [*TOKEN_KEY, "started_at"]
_VOLUME_COLUMNS = ["selling_volume", "buying_volume"]
# Sentinel hour number that represents all time since the start of an ongoing episode.
_OPEN_END_SENTINEL = 2**62


def depeg_episodes(prices: DataFrame) -> DataFrame:
    """Return each episode's ``started_at``, ``recovered_at`` (null if ongoing), and count, min and max of positive prices.

    Missing hours do not end an episode, and the recovery price is excluded from its statistics.
    """
    depeg_signal = f"CASE WHEN {_OFF_PEG_CONDITION} THEN true WHEN {_RECOVERED_CONDITION} THEN false END"
    running_window, preceding_window = (
        over_clause(TOKEN_KEY, "price_hour", frame)
        for frame in (FRAME_THROUGH_CURRENT_ROW, FRAME_BEFORE_CURRENT_ROW)
    )
    full_window = over_clause(
        TOKEN_KEY,
        "price_hour",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    return (
        apply_price_revisions(prices.filter("price > 0"))
        .selectExpr(
            "*",
            f"count(*) {full_window} >= greatest({MIN_PRICES}, 5 * count_if({_OFF_PEG_CONDITION}) {full_window}) AS is_stablecoin",
            f"last({depeg_signal}, true) {running_window} IS TRUE AS is_open",
            f"last({depeg_signal}, true) {preceding_window} IS TRUE AS was_open",
        )
        .filter("is_stablecoin AND (is_open OR was_open)")
        .selectExpr(
            "*", f"max(if(was_open, NULL, price_hour)) {running_window} AS started_at"
        )
        .groupBy(*_EPISODE_KEY)
        .agg(
            *exprs(
                "max(price_hour) FILTER (WHERE NOT is_open) AS recovered_at",
                "count_if(is_open) AS observations",
                "min(price) FILTER (WHERE is_open) AS low_price",
                "max(price) FILTER (WHERE is_open) AS high_price",
            )
        )
    )


def stablecoin_depegs(prices: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return ``depeg_episodes`` with the token's sell and buy volume from start (inclusive) to recovery (exclusive).

    Orders are matched to episodes with an equi-join on the hour, which spreads a high-volume stablecoin over many tasks.
    """
    episodes = ScratchSpace(prices.sparkSession, "depegs").save(depeg_episodes(prices))
    start_hour, recovery_hour, trade_hour = map(
        Frequency.HOUR.number_sql, ["started_at", "recovered_at", "block_timestamp"]
    )
    first_hour, last_hour = (
        f"if(recovered_at IS NULL, {_OPEN_END_SENTINEL}, {hour})"
        for hour in (start_hour, recovery_hour)
    )
    episode_hours = explode_range(
        episodes.select(*_EPISODE_KEY, "recovered_at"), first_hour, last_hour, "hour"
    )
    depegged_tokens = episodes.groupBy(*TOKEN_KEY).agg(
        F.expr("max(started_at) FILTER (WHERE recovered_at IS NULL) AS open_since")
    )
    volumes = (
        lookup(orders(swaps), depegged_tokens, TOKEN_KEY)
        .selectExpr(
            "*",
            f"if(block_timestamp >= open_since, {_OPEN_END_SENTINEL}, {trade_hour}) AS hour",
        )
        .join(episode_hours, ["token_address", "hour", "network"])
        .filter(
            "block_timestamp >= started_at AND (block_timestamp < recovered_at) IS NOT FALSE"
        )
        .groupBy(*_EPISODE_KEY)
        .agg(*exprs(*(f"{ORDER_TOTALS[name]} AS {name}" for name in _VOLUME_COLUMNS)))
    )
    return episodes.join(volumes, _EPISODE_KEY, "left").fillna(0.0, _VOLUME_COLUMNS)
