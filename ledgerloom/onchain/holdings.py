"""Current and historical token holdings per address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import Frequency, Span, day_number, day_number_to_date
from ledgerloom.onchain.flows import daily_flows
from ledgerloom.onchain.keys import CONTRACT_KEY, HOLDER_KEY, HOLDING_KEY, TOKEN_KEY
from ledgerloom.onchain.prices import get_closing_prices
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import keep_latest, top_k
from ledgerloom.operators.running import add_exclusive_prefix_sums
from ledgerloom.operators.series import (
    forward_fill,
    forward_fill_and_join,
    fill_with_zeros,
    sum_by_period_block,
)
from ledgerloom.plans.scratch import ScratchSpace

# Ordering columns for a holding's balance rows; the row that sorts highest is the latest.
BALANCE_ORDER = ("block_timestamp", "inserted_at", "current_bal")


def get_top_holdings(current_balances: DataFrame, k: int = 2) -> DataFrame:
    """Return each address's top ``k`` priced rows by USD value, with their ``rank``."""
    order_by = "usd_value_now DESC, contract_address NULLS LAST, symbol NULLS LAST"
    return top_k(
        current_balances.filter("usd_value_now IS NOT NULL"), HOLDER_KEY, order_by, k
    )


def top_holdings(current_balances: DataFrame, k: int = 2) -> DataFrame:
    """Return the ``k`` most valuable holdings per address, with their share of its priced portfolio."""
    portfolio_totals = current_balances.groupBy("user_address", "network").agg(
        F.expr("sum(usd_value_now) AS portfolio")
    )
    return (
        get_top_holdings(current_balances, k)
        .join(portfolio_totals, ["user_address", "network"])
        .selectExpr(
            *HOLDER_KEY,
            "rank",
            "contract_address",
            "symbol",
            "usd_value_now",
            "try_divide(usd_value_now, portfolio) AS share",
        )
    )


def balance_panel(balance_deltas: DataFrame, days: Span) -> DataFrame:
    """Return one row per holding and day with the daily mean balance, forward-filled within ``days``."""
    days.require(Frequency.DAY)
    running_window = over_clause(HOLDING_KEY, "period", FRAME_THROUGH_CURRENT_ROW)
    daily_balances = (
        balance_deltas.withColumn("day", day_number("block_timestamp"))
        .selectExpr(
            "*",
            f"if(day BETWEEN {days.first} AND {days.last}, day, {days.last + 1}) AS period",
        )
        .groupBy(*HOLDING_KEY, "period")
        .agg(
            *exprs(
                "count(*) AS changes",
                "avg(current_bal) AS current_bal",
                "max(decimals) AS decimals",
            )
        )
        .selectExpr(
            *HOLDING_KEY,
            "period",
            "changes",
            f"last(current_bal, true) {running_window} AS current_bal",
            f"last(decimals, true) {running_window} AS decimals",
        )
    )
    return (
        forward_fill(daily_balances, HOLDING_KEY, days, pad=True)
        .withColumn("day", day_number_to_date("period"))
        .selectExpr(
            *HOLDING_KEY,
            "day",
            "if(period = observed, changes, 0) AS changes",
            "if(period >= observed, current_bal, NULL) AS current_bal",
            "if(period >= observed, decimals, NULL) AS decimals",
        )
    )


def get_closing_balances(balance_deltas: DataFrame) -> DataFrame:
    """Return the latest ``current_bal`` per holder, ``token_address`` and day."""
    valid_balances = (
        balance_deltas.filter(
            "contract_address IS NOT NULL AND current_bal IS NOT NULL"
        )
        .withColumnRenamed("contract_address", "token_address")
        .withColumn("period", day_number("block_timestamp"))
    )
    return keep_latest(
        valid_balances,
        ["user_address", *TOKEN_KEY, "period"],
        BALANCE_ORDER,
        ["current_bal"],
    )


def daily_positions(balances: DataFrame, prices: DataFrame, days: Span) -> DataFrame:
    """Forward-fill the output of ``get_closing_balances`` and join each day's closing ``price``, null if unknown.

    Only balance changes are shuffled for the price join, not the forward-filled daily rows.
    """
    days.require(Frequency.DAY)
    closing_prices = get_closing_prices(
        prices.filter(days.reaches("price_hour")), Frequency.DAY
    )
    return forward_fill_and_join(
        balances, ["user_address", *TOKEN_KEY], days, closing_prices, TOKEN_KEY, "price"
    ).drop("observed")


def wallet_returns(
    balance_deltas: DataFrame,
    prices: DataFrame,
    transfers: DataFrame,
    swaps: DataFrame,
    days: Span,
) -> DataFrame:
    """Compute each tracked holder's daily portfolio value and its growth net of deposits and withdrawals.

    ``growth`` assumes that deposits occur at the start of the day and withdrawals at the end.
    """
    positions = daily_positions(
        get_closing_balances(balance_deltas.filter(days.reaches("block_timestamp"))),
        prices,
        days,
    )
    flows = daily_flows(transfers.filter(days.covers("block_timestamp")), swaps)
    measures = ["value_usd", "inflow_usd", "outflow_usd"]
    holders = balance_deltas.selectExpr(*HOLDER_KEY).distinct()
    flows = flows.selectExpr(
        "network", "wallet AS user_address", "unix_date(day) AS period", *measures[1:]
    )
    value_blocks = sum_by_period_block(
        positions, HOLDER_KEY, days, "current_bal * price"
    )
    # Explode the period blocks into daily rows only after the last shuffle, once they are partitioned by holder.
    daily_totals = (
        holders.join(
            value_blocks.unionByName(flows, allowMissingColumns=True),
            list(HOLDER_KEY),
            "left",
        )
        .selectExpr("*", "posexplode_outer(sums) AS (place, value_usd)")
        .withColumn(
            "period", F.expr(f"coalesce(block + place, period, {days.last + 1})")
        )
        .groupBy(*HOLDER_KEY, "period")
        .agg(
            *exprs(
                *(f"coalesce(sum({measure}), 0) AS {measure}" for measure in measures)
            )
        )
    )
    return (
        fill_with_zeros(daily_totals, HOLDER_KEY, days, measures)
        .selectExpr(
            "*",
            f"lag(value_usd) {over_clause(HOLDER_KEY, 'period')} + inflow_usd AS invested",
        )
        .withColumn("day", day_number_to_date("period"))
        .selectExpr(
            *HOLDER_KEY,
            "day",
            *measures,
            "if(invested > 0, (value_usd + outflow_usd) / invested, NULL) AS growth",
        )
    )


def holder_concentration(current_balances: DataFrame) -> DataFrame:
    """Compute each token's holder count, top-ten share, Herfindahl index and minimum holders needed for a majority.

    Avoids sorting all of a token's holders in a single task. Equal balances, common after an airdrop, are grouped
    into one level, and prefix sums run over evenly sized range partitions, regardless of skew in the balances.
    """
    valid_balances = current_balances.filter(
        "contract_address IS NOT NULL AND current_bal IS NOT NULL"
    )
    balance_levels = (
        keep_latest(
            valid_balances,
            HOLDING_KEY,
            ["block_number", "current_bal"],
            ["current_bal"],
        )
        .filter("current_bal > 0")
        .groupBy(*CONTRACT_KEY, "current_bal")
        .agg(F.expr("count(*) AS peers"))
    )
    # Range partition bounds are sampled, so materialize the result to keep them stable when it is reused.
    partitioned_levels = balance_levels.repartitionByRange(
        *CONTRACT_KEY, F.desc("current_bal")
    ).withColumn("range", F.spark_partition_id())
    balance_levels = ScratchSpace(balance_levels.sparkSession, "balance-levels").save(
        partitioned_levels
    )
    totals = balance_levels.groupBy(*CONTRACT_KEY).agg(
        F.expr("sum(peers * current_bal) AS total")
    )
    ranked_levels = add_exclusive_prefix_sums(
        balance_levels,
        CONTRACT_KEY,
        order="current_bal DESC",
        chunk="range",
        sums={"richer": "peers", "held_by_richer": "peers * current_bal"},
    )
    # Round, then verify by multiplying back: division alone can miscount when holders own exactly half.
    holders_to_half = (
        "rint(least(greatest(total / 2 - held_by_richer, 0) / current_bal, peers))"
    )
    holders_to_majority = f"least({holders_to_half} + int(held_by_richer + {holders_to_half} * current_bal <= total / 2), peers)"
    return (
        lookup(ranked_levels, totals, CONTRACT_KEY)
        .groupBy(*CONTRACT_KEY)
        .agg(
            *exprs(
                "sum(peers) AS holders",
                "max(total) AS total_balance",
                "sum(least(greatest(10 - richer, 0), peers) * current_bal) / max(total) AS top_ten_share",
                "sum(peers * power(current_bal / total, 2)) AS hhi",
                f"sum(bigint({holders_to_majority})) AS majority_holders",
            )
        )
    )
