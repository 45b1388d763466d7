"""Compute the results for all valid requests of a report type in one pass.

Most requests target a few popular addresses, so each distinct series is computed once and then joined to the
requests that need it. Fact table scans are pruned at runtime to the requested networks and time ranges, down to
individual partitions if the facts were read from a store with ``read_with_partition_columns``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import (
    Frequency,
    Instant,
    period_number,
    period_start,
    to_utc,
)
from ledgerloom.onchain.activity import ACTIVITY_COUNTS, identifiers
from ledgerloom.onchain.flows import (
    explode_signed_legs,
    filter_priced_transfers,
    without_swaps,
)
from ledgerloom.onchain.pools import (
    POOL,
    join_opening_prices,
    build_balance_intervals,
    get_main_holdings,
    unfold_copies,
    value_locked,
)
from ledgerloom.onchain.trading import ORDER_STATISTICS, orders, summarize_orders
from ledgerloom.operators.joins import fan_out_join, lookup
from ledgerloom.operators.series import explode_range
from ledgerloom.plans.concurrency import repartition_for_parallelism
from ledgerloom.plans.scratch import ScratchSpace
from ledgerloom.reports.validation import get_valid_requests
from ledgerloom.sources.pruning import (
    FAR_FUTURE_SECONDS,
    prune_by_network,
    prune_by_time_range,
)

_SUBJECT_KEY = ("address", "network")
_POINT_KEY = (*_SUBJECT_KEY, "freq", "period")


def _add_period_bounds(requests: DataFrame, end: Instant | None) -> DataFrame:
    """Add each request's ``first_period`` and ``last_period``, the period containing ``end`` (default: now)."""
    return requests.withColumn(
        "end_ts", F.current_timestamp() if end is None else F.lit(to_utc(end))
    ).withColumns(
        {
            "first_period": period_number("start_ts", "freq"),
            "last_period": period_number("end_ts", "freq"),
        }
    )


def _period_start_seconds(period: str) -> Column:
    """Return the start of a period in epoch seconds."""
    return F.unix_seconds(period_start(period, "freq"))


def _filter_requested_facts(
    facts: DataFrame, time_col: str, requests: DataFrame
) -> DataFrame:
    """Filter ``facts`` to the requested addresses and periods, and add the requested ``frequencies``.

    The overall time bounds prune the scan, and per-address bounds are applied before any aggregation. Bounds are
    aligned to whole periods, and requests without a ``last_period`` are open-ended.
    """
    upper_bound = (
        _period_start_seconds("greatest(first_period, last_period) + 1")
        if "last_period" in requests.columns
        else F.lit(FAR_FUTURE_SECONDS)
    )
    request_bounds = requests.withColumns(
        {"since": _period_start_seconds("first_period"), "until": upper_bound}
    )
    address_bounds = request_bounds.groupBy(*_SUBJECT_KEY).agg(
        *exprs(
            "sort_array(collect_set(freq)) AS frequencies",
            "min(since) AS since",
            "max(until) AS until",
        )
    )
    in_range = f"unix_seconds({time_col}) >= since AND unix_seconds({time_col}) < until"
    return (
        lookup(
            prune_by_time_range(facts, time_col, request_bounds),
            address_bounds,
            _SUBJECT_KEY,
        )
        .filter(in_range)
        .drop("since", "until")
    )


def _explode_requested_frequencies(
    facts: DataFrame, time_col: str, requests: DataFrame
) -> DataFrame:
    """Apply ``_filter_requested_facts`` and explode each fact into one row per requested ``freq``."""
    return _filter_requested_facts(facts, time_col, requests).selectExpr(
        *facts.columns, "explode(frequencies) AS freq"
    )


def _join_series_to_requests(
    series: DataFrame, requests: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per request and period with zero-filled ``measures``. The first period is always included."""
    repartitioned = repartition_for_parallelism(requests, "request_id")
    periods = explode_range(
        repartitioned, "first_period", "greatest(first_period, last_period)", "period"
    )
    return (
        lookup(periods, series, _POINT_KEY, "left")
        .withColumn("dt", period_start("period", "freq"))
        .selectExpr(
            "request_id",
            "dt",
            *(f"coalesce({measure}, 0) AS {measure}" for measure in measures),
        )
    )


def dex_stats(
    requests: DataFrame, swaps: DataFrame, end: Instant | None = None
) -> DataFrame:
    """Compute gap-filled order statistics for every ``dex_stats`` request."""
    valid_requests = _add_period_bounds(get_valid_requests(requests, "dex_stats"), end)
    requested_orders = _explode_requested_frequencies(
        orders(swaps).withColumnRenamed("token_address", "address"),
        "block_timestamp",
        valid_requests,
    )
    series = summarize_orders(
        requested_orders.withColumn("period", period_number("block_timestamp", "freq")),
        _POINT_KEY,
    )
    return _join_series_to_requests(series, valid_requests, ORDER_STATISTICS)


def token_activity(
    requests: DataFrame, transfers: DataFrame, end: Instant | None = None
) -> DataFrame:
    """Compute gap-filled activity counts for every ``active_addresses`` or ``transactions`` request.

    Each address or transaction hash is shuffled once for all frequencies, along with its set of active hours. It is
    then counted once per period, at its first active hour in that period.
    """
    valid_requests = _add_period_bounds(
        get_valid_requests(requests, "active_addresses", "transactions"), end
    )
    series = (
        _filter_requested_facts(
            transfers.withColumnRenamed("contract_address", "address"),
            "block_timestamp",
            valid_requests,
        )
        .withColumn("hour", Frequency.HOUR.truncate("block_timestamp"))
        .transform(identifiers, *_SUBJECT_KEY, "frequencies", "hour")
        .groupBy("id", "is_hash", *_SUBJECT_KEY)
        .agg(
            *exprs(
                "first(frequencies) AS frequencies",
                "sort_array(collect_set(hour)) AS hours",
            )
        )
        .selectExpr(
            "*",
            "inline(transform(hours, (hour, place) -> struct(hour, get(hours, place - 1) AS earlier)))",
        )
        .selectExpr("*", "explode(frequencies) AS freq")
        .withColumns(
            {
                "period": period_number("hour", "freq"),
                "previous": period_number("earlier", "freq"),
            }
        )
        .filter("period IS DISTINCT FROM previous")
        .groupBy(*_POINT_KEY)
        .agg(*exprs(*ACTIVITY_COUNTS))
    )
    return _join_series_to_requests(
        series, valid_requests, ["active_addresses", "transactions"]
    )


def token_prices(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean price per symbol and period for every ``token_prices`` request."""
    requested_tokens = (
        get_valid_requests(requests, "token_prices")
        .withColumn("first_period", period_number("start_ts", "freq"))
        .selectExpr(
            "request_id",
            "network",
            "freq",
            "first_period",
            "explode(tokens) AS address",
        )
    )
    series = (
        _explode_requested_frequencies(
            prices.withColumnRenamed("token_address", "address"),
            "price_hour",
            requested_tokens,
        )
        .withColumn("period", period_number("price_hour", "freq"))
        .groupBy(*_POINT_KEY, "symbol")
        .agg(*exprs("sum(price) AS price_sum", "count(price) AS price_count"))
    )
    return (
        fan_out_join(series, requested_tokens, [*_SUBJECT_KEY, "freq"])
        .filter("period >= first_period")
        .withColumn("time_period", period_start("period", "freq"))
        .groupBy("request_id", "time_period", "symbol")
        .agg(F.expr("try_divide(sum(price_sum), sum(price_count)) AS mean_price"))
    )


def pool_tvl(
    requests: DataFrame,
    current_balances: DataFrame,
    balance_deltas: DataFrame,
    prices: DataFrame,
    end: Instant | None = None,
) -> DataFrame:
    """Compute balances and total value locked (TVL) for every ``pool_tvl`` request.

    Balances last updated before a request's first period are null in its result. Each pool is priced once per
    frequency, from the earliest start among its requests.
    """
    scratch = ScratchSpace(requests.sparkSession, "requested-pools")
    series_keys = [*POOL, "freq"]
    valid_requests = _add_period_bounds(
        get_valid_requests(requests, "pool_tvl"), end
    ).selectExpr(
        "request_id",
        "address AS user_address",
        "network",
        "freq",
        "first_period",
        "last_period",
    )
    period_bounds = valid_requests.groupBy(*series_keys).agg(
        *exprs("min(first_period) AS first_period", "max(last_period) AS last_period")
    )
    pool_balances = lookup(
        prune_by_network(current_balances, valid_requests),
        valid_requests.select(*POOL).distinct(),
        POOL,
        "left_semi",
    )
    holdings = scratch.save(
        get_main_holdings(pool_balances).join(period_bounds, list(POOL))
    )

    pools = holdings.withColumnRenamed("user_address", "address")
    tokens = holdings.selectExpr("*", "explode(contracts) AS address")
    requested_deltas = _filter_requested_facts(
        balance_deltas.withColumn("address", F.col("user_address")),
        "block_timestamp",
        pools,
    )
    requested_prices = _explode_requested_frequencies(
        prices.withColumn("address", F.col("token_address")), "price_hour", tokens
    )
    balance_intervals = build_balance_intervals(holdings, requested_deltas).join(
        holdings.drop("contracts"), [*series_keys, "symbol"]
    )
    priced_balances = join_opening_prices(balance_intervals, requested_prices).select(
        *series_keys,
        "period",
        "dt",
        "symbol",
        "since",
        "current_bal",
        "price",
        "copies",
    )
    return (
        fan_out_join(priced_balances, valid_requests, series_keys)
        .filter("period >= first_period")
        .withColumn(
            "current_bal", F.expr("if(since >= first_period, current_bal, NULL)")
        )
        .transform(value_locked, ["request_id", "dt"])
        .transform(unfold_copies)
        .selectExpr("request_id", "dt", "symbol", "current_bal", "tvl", "total_tvl")
    )


def wallet_flows(
    requests: DataFrame, transfers: DataFrame, swaps: DataFrame
) -> DataFrame:
    """Compute signed USD flows in the requested tokens, excluding swaps, for every ``wallet_flows`` request."""
    portfolios = get_valid_requests(requests, "wallet_flows").selectExpr(
        "request_id",
        "network",
        "freq",
        "address AS wallet",
        "explode(tokens) AS contract_address",
    )
    transfers = prune_by_network(transfers, portfolios)
    swaps = prune_by_network(swaps, portfolios)
    position_keys = ["network", "wallet", "contract_address"]
    legs = lookup(
        explode_signed_legs(filter_priced_transfers(transfers)),
        portfolios.selectExpr(*position_keys).distinct(),
        position_keys,
        "left_semi",
    )
    return (
        fan_out_join(without_swaps(legs, swaps), portfolios, position_keys)
        .withColumn("period", period_number("block_timestamp", "freq"))
        .withColumn("dt", period_start("period", "freq"))
        .selectExpr(
            "request_id", "dt", "symbol", "signed_usd AS amount_usd", "transaction_type"
        )
    )
