"""Total value locked (TVL) in liquidity pools. A pool is any address that appears as a swap's ``pool_address``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.functions.periods import (
    Frequency,
    Span,
    day_number,
    day_number_to_date,
    period_number,
    period_start,
)
from ledgerloom.onchain.holdings import (
    BALANCE_ORDER,
    get_closing_balances,
    daily_positions,
    get_top_holdings,
)
from ledgerloom.onchain.keys import HOLDER_KEY, TOKEN_KEY
from ledgerloom.onchain.prices import get_closing_prices, apply_price_revisions
from ledgerloom.operators.filters import (
    Addresses,
    normalize_addresses,
    filter_by_network,
    filter_by_address,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import keep_latest, top_k
from ledgerloom.operators.series import (
    as_of,
    as_of_join,
    forward_fill,
    explode_range,
    fill_with_zeros,
)
from ledgerloom.plans.scratch import ScratchSpace

# The balance tables identify a pool by user_address.
POOL = HOLDER_KEY
PERIODS_PER_BLOCK = 32
# Coarser frequencies get more salt buckets: they have fewer blocks to spread a token over and fewer prices to replicate.
_SALT_COUNT_EXPR = "CASE freq WHEN 'h' THEN 1 WHEN 'd' THEN 16 ELSE 64 END"


def _filter_to_pools(rows: DataFrame, swaps: DataFrame) -> DataFrame:
    return lookup(
        rows,
        swaps.selectExpr("pool_address AS user_address", "network").distinct(),
        POOL,
        "left_semi",
    )


def get_main_holdings(current_balances: DataFrame) -> DataFrame:
    """Return one row per distinct ``symbol`` in each address's two largest holdings, with the ``contracts`` of both."""
    return (
        get_top_holdings(
            current_balances.filter("network IS NOT NULL AND user_address IS NOT NULL"),
            2,
        )
        .groupBy(*POOL)
        .agg(
            *exprs(
                "collect_set(contract_address) AS contracts",
                "collect_set(symbol) AS symbols",
            )
        )
        .selectExpr(*POOL, "contracts", "explode(symbols) AS symbol")
    )


def build_balance_intervals(
    holdings: DataFrame, balance_deltas: DataFrame
) -> DataFrame:
    """Return each symbol's mean ``current_bal`` per period with its validity interval, ``since`` through ``until``.

    ``holdings`` is the output of ``get_main_holdings`` plus the reporting ``freq``. An interval ends just before the
    next balance change. A null bound is open-ended, and the interval before the first change has a null balance.
    """
    series_key = [*POOL, "freq", "symbol"]
    contracts = holdings.selectExpr(
        *series_key, "explode(contracts) AS contract_address"
    )
    mean_balances = (
        balance_deltas.filter("current_bal IS NOT NULL")
        .join(contracts, ["user_address", "contract_address", "symbol", "network"])
        .withColumn("since", period_number("block_timestamp", "freq"))
        .groupBy(*series_key, "since")
        .agg(F.expr("avg(current_bal) AS current_bal"))
    )
    series_window = over_clause(series_key, "since NULLS FIRST")
    return holdings.unionByName(mean_balances, allowMissingColumns=True).selectExpr(
        *series_key,
        "since",
        f"lead(since) {series_window} - 1 AS until",
        "current_bal",
        f"first(contracts) {series_window} AS contracts",
    )


def join_opening_prices(intervals: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each balance interval to the opening prices of its periods from ``first_period`` to ``last_period``.

    ``prices`` must contain each row once per requested ``freq``. The range join runs as an equi-join on blocks of
    periods, salted by pool to avoid skew from tokens that most pools hold. Duplicate price rows are collapsed
    before the join and counted in ``copies``.
    """
    salted_prices = (
        prices.withColumnsRenamed(
            {"token_address": "contract_address", "price_hour": "dt"}
        )
        .withColumn("period", period_number("dt", "freq"))
        .filter(F.col("dt") == period_start("period", "freq"))
        .groupBy(
            "contract_address", "network", "symbol", "freq", "period", "dt", "price"
        )
        .agg(
            *exprs(
                "count(*) AS copies", f"floor(period / {PERIODS_PER_BLOCK}) AS block"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {_SALT_COUNT_EXPR} - 1)) AS salt")
    )
    clipped_intervals = (
        intervals.withColumn(
            "current_bal", F.expr("if(since >= first_period, current_bal, NULL)")
        )
        .selectExpr(
            "*",
            "greatest(since, first_period) AS low",
            "least(until, last_period) AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "*",
            f"hash(user_address) & ({_SALT_COUNT_EXPR} - 1) AS salt",
            "explode(contracts) AS contract_address",
        )
    )
    return (
        explode_range(
            clipped_intervals,
            f"floor(low / {PERIODS_PER_BLOCK})",
            f"floor(high / {PERIODS_PER_BLOCK})",
            "block",
        )
        .join(
            salted_prices,
            ["contract_address", "block", "salt", "network", "symbol", "freq"],
        )
        .filter("period BETWEEN low AND high")
    )


def value_locked(priced_balances: DataFrame, moment: Sequence[str]) -> DataFrame:
    """Add ``tvl`` and its sum ``total_tvl``, partitioned by the ``moment`` columns that identify a pool and time."""
    return priced_balances.selectExpr(
        "*",
        "current_bal * price AS tvl",
        f"sum(current_bal * price * copies) {over_clause(moment)} AS total_tvl",
    )


def unfold_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return explode_range(rows, "1L", "copies", "copy")


def pool_tvl(
    swaps: DataFrame,
    current_balances: DataFrame,
    balance_deltas: DataFrame,
    prices: DataFrame,
    span: Span,
    network: str | None = None,
    pool: Addresses | None = None,
) -> DataFrame:
    """Return the balance, TVL and total TVL of each pool's two largest holdings, newest first.

    The current two largest holdings are used for all periods. Each period is valued at its opening price, with one
    row per matching price and no row if there is none. Balances from before the span are not carried forward; use
    ``pool_tvl_opening_balances`` for that. An explicitly requested ``pool`` does not need to have any swaps.
    """
    pool_addresses = normalize_addresses(pool)
    holdings = get_main_holdings(
        filter_by_address(
            filter_by_network(current_balances, network), pool_addresses, "user_address"
        )
    )
    if pool_addresses is None:
        holdings = _filter_to_pools(holdings, filter_by_network(swaps, network))
    else:
        # Collects at most two contracts per requested pool. As literals, they can be pushed down to the price scan.
        contract_rows = (
            holdings.selectExpr("explode(contracts) AS contract").distinct().collect()
        )
        prices = prices.filter(
            F.col("token_address").isin([row.contract for row in contract_rows])
        )
    balance_changes = filter_by_address(
        filter_by_network(balance_deltas, network), pool_addresses, "user_address"
    )
    freq = F.lit(span.frequency.value)
    intervals = build_balance_intervals(
        holdings.withColumn("freq", freq),
        balance_changes.filter(span.covers("block_timestamp")),
    )
    priced_balances = join_opening_prices(
        intervals.selectExpr(
            "*", f"{span.first}L AS first_period", f"{span.last}L AS last_period"
        ),
        filter_by_network(prices, network)
        .filter(span.covers("price_hour"))
        .withColumn("freq", freq),
    )
    return (
        # A single key that sorts by time and co-locates a pool's rows lets the window and the sort share one shuffle.
        priced_balances.withColumn(
            "slot", F.expr("shiftleft(-period, 32) + hash(user_address, network)")
        )
        .repartitionByRange("slot")
        .transform(value_locked, ["slot", *POOL])
        .orderBy("slot")
        .transform(unfold_copies)
        .selectExpr(
            "network",
            "user_address AS pool_address",
            "dt",
            "symbol",
            "current_bal",
            "tvl",
            "total_tvl",
        )
    )


def pool_tvl_opening_balances(
    swaps: DataFrame,
    current_balances: DataFrame,
    balance_deltas: DataFrame,
    prices: DataFrame,
    days: Span,
) -> DataFrame:
    """Return the daily TVL of each pool's two largest contracts, carrying forward balances from before ``days``."""
    days.require(Frequency.DAY)
    holding_key = [*POOL, "contract_address"]
    holding_values = (
        current_balances.filter(
            "contract_address IS NOT NULL AND usd_value_now IS NOT NULL"
        )
        .groupBy(*holding_key)
        .agg(F.expr("max(usd_value_now) AS value"))
    )
    top_holdings = top_k(
        _filter_to_pools(holding_values, swaps), POOL, "value DESC, contract_address", 2
    ).selectExpr(*holding_key)

    balance_changes = (
        balance_deltas.filter("current_bal IS NOT NULL")
        .filter(days.reaches("block_timestamp"))
        .withColumn("period", day_number("block_timestamp"))
    )
    in_span = days.covers("block_timestamp")
    mean_balances = (
        balance_changes.filter(in_span)
        .groupBy(*holding_key, "period")
        .agg(F.expr("avg(current_bal) AS current_bal"))
    )
    opening_balances = keep_latest(
        balance_changes.filter(~in_span),
        holding_key,
        BALANCE_ORDER,
        ["period", "current_bal"],
    )
    balances = top_holdings.join(
        mean_balances.unionByName(opening_balances), holding_key, "left"
    ).fillna({"period": days.first})

    midnight_prices = prices.filter(days.covers("price_hour")).filter(
        F.col("price_hour") == Frequency.DAY.truncate("price_hour")
    )
    opening_prices = (
        apply_price_revisions(midnight_prices)
        .withColumn("period", day_number("price_hour"))
        .selectExpr("token_address AS contract_address", "network", "period", "price")
    )
    return (
        lookup(
            forward_fill(balances, holding_key, days, pad=True),
            opening_prices,
            ["contract_address", "network", "period"],
        )
        .withColumns(
            {
                "day": day_number_to_date("period"),
                "current_bal": F.expr("if(period >= observed, current_bal, NULL)"),
            }
        )
        .selectExpr(
            "network",
            "user_address AS pool_address",
            "day",
            "contract_address",
            "current_bal",
            "price",
            "current_bal * price AS tvl",
            f"sum(current_bal * price) {over_clause([*POOL, 'day'])} AS total_tvl",
        )
    )


def pool_turnover(
    swaps: DataFrame, balance_deltas: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each pool's USD volume, end-of-day TVL and their ratio for every day on which it has swaps."""
    pool_day_key = [*POOL, "period"]
    scratch = ScratchSpace(swaps.sparkSession, "turnover")
    sell_volumes = scratch.save(
        swaps.withColumnsRenamed(
            {"pool_address": "user_address", "token_in": "token_address"}
        )
        .withColumn("period", day_number("block_timestamp"))
        .groupBy(*pool_day_key, "token_address")
        .agg(*exprs("count(*) AS swaps", "sum(amount_in) AS sold"))
    )
    balances = scratch.save(
        lookup(
            get_closing_balances(balance_deltas),
            sell_volumes.select(*POOL).distinct(),
            POOL,
            "left_semi",
        )
    )
    holding_key = [*POOL, "token_address"]
    trading_days = sell_volumes.groupBy(*POOL).agg(
        F.expr("collect_set(period) AS periods")
    )
    holding_days = lookup(
        balances.selectExpr(*holding_key).distinct(), trading_days, POOL
    )
    daily_balances = as_of(
        holding_days.selectExpr(*holding_key, "explode(periods) AS period"),
        balances,
        holding_key,
        ["current_bal"],
    )
    amounts = sell_volumes.unionByName(daily_balances, allowMissingColumns=True)
    return (
        as_of_join(
            amounts, get_closing_prices(prices, Frequency.DAY), TOKEN_KEY, ["price"]
        )
        .groupBy(*pool_day_key)
        .agg(
            *exprs(
                "sum(swaps) AS swaps",
                "sum(sold * price) AS volume_usd",
                "sum(current_bal * price) AS tvl",
            )
        )
        .withColumn("day", day_number_to_date("period"))
        .selectExpr(
            "network",
            "user_address AS pool_address",
            "day",
            "swaps",
            "volume_usd",
            "tvl",
            "try_divide(volume_usd, tvl) AS turnover",
        )
    )


def network_tvl(
    swaps: DataFrame, balance_deltas: DataFrame, prices: DataFrame, days: Span
) -> DataFrame:
    """Return the daily TVL across all pools of each network, with the largest pool's share of it."""
    balances = get_closing_balances(
        balance_deltas.filter(days.reaches("block_timestamp"))
    )
    pool_values = (
        daily_positions(_filter_to_pools(balances, swaps), prices, days)
        .filter("current_bal > 0")
        .groupBy(*POOL, "period")
        .agg(
            *exprs(
                "sum(current_bal * price) AS value",
                "count_if(price IS NULL) AS unpriced",
            )
        )
    )
    network_placeholders = swaps.selectExpr("network", f"{days.last + 1}L AS period")
    daily_totals = (
        pool_values.unionByName(network_placeholders, allowMissingColumns=True)
        .groupBy("network", "period")
        .agg(
            *exprs(
                "coalesce(sum(value), 0) AS tvl",
                "count(value) AS pools",
                "sum(unpriced) AS unpriced_holdings",
                "max(value) AS largest",
            )
        )
    )
    return (
        fill_with_zeros(
            daily_totals,
            ["network"],
            days,
            ["tvl", "pools", "unpriced_holdings", "largest"],
        )
        .withColumn("day", day_number_to_date("period"))
        .selectExpr(
            "network",
            "day",
            "tvl",
            "pools",
            "unpriced_holdings",
            "try_divide(largest, tvl) AS top_pool_share",
        )
    )
