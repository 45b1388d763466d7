"""Risk metrics computed from daily closing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import Frequency, day_number_to_date
from ledgerloom.onchain.keys import PAIR_KEY, TOKEN_KEY
from ledgerloom.onchain.prices import get_closing_prices
from ledgerloom.onchain.trading import get_traded_pairs
from ledgerloom.operators.joins import fan_out_join, lookup

TRADING_DAYS_PER_YEAR = 365


def _get_daily_closes(prices: DataFrame) -> DataFrame:
    # Filter null keys up front. Joins would infer these filters on only some branches of the plan, preventing scan reuse.
    return get_closing_prices(
        prices.filter("network IS NOT NULL AND token_address IS NOT NULL"),
        Frequency.DAY,
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return daily closes with the ``log_return`` since the previous calendar day, which is null after a gap."""
    token_window = over_clause(TOKEN_KEY, "period")
    return _get_daily_closes(prices).selectExpr(
        "*",
        f"if(lag(period) {token_window} = period - 1, ln(price / lag(price) {token_window}), NULL) AS log_return",
    )


def _has_variance_expr(column: str) -> str:
    return f"min({column}) < max({column})"


def _correlation_expr(x: str, y: str) -> str:
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({_has_variance_expr(x)} AND {_has_variance_expr(y)}, {pearson}, NULL)"


def token_volatility(prices: DataFrame) -> DataFrame:
    """Return each token's annualized volatility, maximum drawdown and overall growth."""
    return (
        daily_returns(prices)
        .selectExpr(
            "*",
            f"max(price) {over_clause(TOKEN_KEY, 'period', FRAME_THROUGH_CURRENT_ROW)} AS peak",
        )
        .groupBy(*TOKEN_KEY)
        .agg(
            *exprs(
                "count(*) AS days",
                "count(log_return) AS return_days",
                f"stddev_samp(log_return) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility",
                "max(1 - price / peak) AS max_drawdown",
                "max_by(price, period) / min_by(price, period) AS growth",
            )
        )
    )


def _join_pair_series(
    pairs: DataFrame, series: DataFrame, value_column: str
) -> DataFrame:
    """Join each pair to its tokens' values, as ``a`` and ``b``, for every ``period`` in which both have a value."""
    series_a, series_b = (
        series.selectExpr(
            "network",
            "period",
            f"token_address AS token_{side}",
            f"{value_column} AS {side}",
        )
        for side in "ab"
    )
    return lookup(
        fan_out_join(series_a, pairs, ["network", "token_a"]),
        series_b,
        ["network", "token_b", "period"],
    )


def pair_return_correlation(
    swaps: DataFrame, prices: DataFrame, min_days: int = 3
) -> DataFrame:
    """Return the correlation between the daily returns of the two tokens in each traded pair.

    The lower the correlation, the more a liquidity provider loses relative to holding the tokens.
    """
    pairs = get_traded_pairs(swaps)
    return (
        _join_pair_series(
            pairs, daily_returns(prices).filter("log_return IS NOT NULL"), "log_return"
        )
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            *exprs(
                "count(period) AS shared_days",
                f"if(count(period) >= {min_days:d}, {_correlation_expr('a', 'b')}, NULL) AS correlation",
            )
        )
    )


def impermanent_loss(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the loss of a constant-product position in each traded pair relative to holding its tokens, before fees.

    The position is opened on the first day on which both tokens have a close. If their price ratio has since
    changed by a factor r, the loss is 1 - 2 sqrt(r) / (1 + r), so the worst loss is at the minimum or maximum ratio.
    """

    def loss_expr(ratio: str) -> str:
        ratio_change = f"({ratio} / min_by(a / b, period))"
        return f"1 - 2 * sqrt({ratio_change}) / (1 + {ratio_change})"

    return (
        _join_pair_series(get_traded_pairs(swaps), _get_daily_closes(prices), "price")
        .withColumn("day", day_number_to_date("period"))
        .groupBy(*PAIR_KEY)
        .agg(
            *exprs(
                "min(day) AS first_day",
                "max(day) AS last_day",
                f"{loss_expr('max_by(a / b, period)')} AS final_loss",
                f"greatest({loss_expr('min(a / b)')}, {loss_expr('max(a / b)')}) AS worst_loss",
            )
        )
    )


def token_market_beta(prices: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of each token's daily returns on the mean return of its network's tokens."""
    returns = daily_returns(prices).filter("log_return IS NOT NULL")
    market_returns = returns.groupBy("network", "period").agg(
        F.expr("avg(log_return) AS market_return")
    )
    return (
        lookup(returns, market_returns, ["period", "network"])
        .groupBy(*TOKEN_KEY)
        .agg(
            *exprs(
                "count(*) AS return_days",
                f"if({_has_variance_expr('market_return')}, regr_intercept(log_return, market_return), NULL) AS alpha",
                f"if({_has_variance_expr('market_return')}, regr_slope(log_return, market_return), NULL) AS beta",
                f"power({_correlation_expr('log_return', 'market_return')}, 2) AS r_squared",
            )
        )
        .filter(f"return_days >= {min_days:d}")
    )
