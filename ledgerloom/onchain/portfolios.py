"""Risk metrics for each holder's current portfolio, computed by historical simulation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.functions.periods import Frequency
from ledgerloom.onchain.keys import HOLDER_KEY, HOLDING_KEY, TOKEN_KEY
from ledgerloom.onchain.prices import get_closing_prices
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import keep_latest
from ledgerloom.plans.scratch import ScratchSpace

CONFIDENCE_PERCENT = 95


def price_moves(prices: DataFrame) -> DataFrame:
    """Return each token's latest ``close`` and its ``moves``, the fractional losses between consecutive days' closes."""
    token_window = over_clause(TOKEN_KEY, "period")
    return (
        get_closing_prices(prices, Frequency.DAY)
        .selectExpr(
            "*",
            f"if(lag(period) {token_window} = period - 1, 1 - price / lag(price) {token_window}, NULL) AS fall",
        )
        .groupBy(*TOKEN_KEY)
        .agg(
            *exprs(
                "max_by(price, period) AS close",
                "collect_list(struct(period, fall)) FILTER (WHERE fall IS NOT NULL) AS moves",
            )
        )
    )


def value_at_risk(
    current_balances: DataFrame,
    prices: DataFrame,
    confidence_percent: int = CONFIDENCE_PERCENT,
) -> DataFrame:
    """Return each holder's one-day value at risk and expected shortfall at the given confidence level.

    Each day with a return for any token on the network is a scenario, in which tokens without a return keep their value.
    The tail is the worst ``100 - confidence_percent`` percent of scenarios, rounded up. ``var_usd`` is its smallest loss
    and ``shortfall_usd`` its mean loss. Gains are negative losses. Both columns are null for a network with no scenarios.

    Positions are exploded by price move only after the join and are partially aggregated before the next shuffle. The
    list collected per holder therefore has one loss per day, regardless of how many tokens they hold.
    """
    if not 0 <= confidence_percent < 100:
        raise ValueError("the confidence must be from 0 to 99 percent")
    token_moves = ScratchSpace(prices.sparkSession, "price-moves").save(
        price_moves(prices)
    )
    days_by_network = token_moves.selectExpr(
        "network", "explode(moves.period) AS period"
    ).groupBy("network")
    valid_balances = current_balances.filter(
        "contract_address IS NOT NULL AND current_bal IS NOT NULL"
    )
    positions = keep_latest(
        valid_balances, HOLDING_KEY, ["block_number", "current_bal"], ["current_bal"]
    ).filter("current_bal > 0")
    # Each position gets one extra row with a null period, which is used to count and value it.
    scenario_totals = (
        lookup(
            positions.withColumnRenamed("contract_address", "token_address"),
            token_moves,
            TOKEN_KEY,
            "left",
        )
        .selectExpr(
            *HOLDER_KEY,
            "current_bal * close AS exposure",
            "explode_outer(array_append(moves, NULL)) AS move",
        )
        .groupBy(*HOLDER_KEY, F.col("move.period").alias("period"))
        .agg(
            *exprs(
                "count(*) AS held",
                "count(exposure) AS priced",
                "sum(exposure * coalesce(move.fall, 1)) AS usd",
            )
        )
    )
    portfolios = scenario_totals.groupBy(*HOLDER_KEY).agg(
        *exprs(
            "max(held) AS positions",
            "max(held - priced) AS unpriced_positions",
            "coalesce(max(usd) FILTER (WHERE period IS NULL), 0) AS value_usd",
            "collect_list(usd) FILTER (WHERE period IS NOT NULL) AS losses",
        )
    )
    padded_losses_expr = "losses || array_repeat(0D, int(scenarios - size(losses)))"
    tail_size_expr = f"int((scenarios * {100 - confidence_percent:d} + 99) DIV 100)"
    return (
        lookup(
            portfolios,
            days_by_network.agg(F.expr("count(DISTINCT period) AS scenarios")),
            ["network"],
            "left",
        )
        .selectExpr(
            "*",
            f"slice(sort_array({padded_losses_expr}, false), 1, {tail_size_expr}) AS worst",
        )
        .selectExpr(
            *HOLDER_KEY,
            "positions",
            "unpriced_positions",
            "value_usd",
            "array_min(worst) AS var_usd",
            "aggregate(worst, 0D, (total, loss) -> total + loss) / size(worst) AS shortfall_usd",
        )
    )
