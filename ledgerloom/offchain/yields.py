"""Yield pools and vaults: listings, histories, and a screen for promising stablecoin pools.

Yields are percentages. Pool IDs are assigned by the yield provider and are not on-chain addresses.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.functions.parsing import from_epoch_seconds, iso_timestamp
from ledgerloom.functions.periods import utc_day
from ledgerloom.offchain.macro import get_latest_values
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.paging import follow_page_links
from ledgerloom.operators.ranking import keep_latest, top_k
from ledgerloom.operators.series import as_of_join
from ledgerloom.sources.responses import (
    FETCH_ORDER,
    RECORD_ORDER,
    explode_records,
    get_latest_responses,
    filter_by_endpoint,
    parse_bodies,
    get_successful_responses,
)

LISTING_SCHEMA = """struct<pool string, chain string, project string, symbol string, tvlUsd double, apy double,
    apyPct7D double, volumeUsd7d double, stablecoin boolean>"""
CHART_POINT_SCHEMA = "struct<timestamp string, tvlUsd double, apy double>"
VAULT_PAGE_SCHEMA = (
    "struct<data array<struct<timestamp bigint, apy double>>, next_page bigint>"
)

SCREEN_SIZE = 5
MIN_WEEKLY_VOLUME = 1_000_000.0
RISK_FREE_SERIES = "BILL3M"


def pool_snapshot(responses: DataFrame) -> DataFrame:
    """Return one row per record of every stored pool listing."""
    return explode_records(
        get_successful_responses(responses, "pools", LISTING_SCHEMA), *FETCH_ORDER
    ).selectExpr(
        "response_id",
        "position",
        "fetched_at",
        "record.pool",
        "record.chain",
        "record.project",
        "record.symbol",
        "record.tvlUsd AS tvl_usd",
        "record.apy",
        "record.apyPct7D AS apy_pct_7d",
        "record.volumeUsd7d AS volume_usd_7d",
        "record.stablecoin",
    )


def get_latest_listings(
    responses: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each pool's latest listing record, overall or per ``day`` if ``group_by`` includes it."""
    records = (
        pool_snapshot(responses)
        .filter("pool IS NOT NULL")
        .withColumn("day", utc_day("fetched_at"))
    )
    return keep_latest(records, ["pool", *group_by], RECORD_ORDER, columns)


def _screen_top_pools(
    responses: DataFrame, group_by: Sequence[str], size: int, min_volume: float
) -> DataFrame:
    listings = get_latest_listings(
        responses, group_by, ["stablecoin", "apy", "apy_pct_7d", "volume_usd_7d"]
    )
    eligible_pools = listings.filter("stablecoin").filter(
        F.col("volume_usd_7d") > min_volume
    )
    return top_k(eligible_pools, group_by, "apy_pct_7d DESC NULLS LAST, pool", size)


def pool_screen(
    responses: DataFrame, size: int = SCREEN_SIZE, min_volume: float = MIN_WEEKLY_VOLUME
) -> DataFrame:
    """Return each day's top stablecoin pools by 7-day APY change, among those with weekly volume above ``min_volume``."""
    return _screen_top_pools(responses, ["day"], size, min_volume).selectExpr(
        "day", "rank", "pool", "apy_pct_7d", "volume_usd_7d"
    )


def parse_charts(responses: DataFrame) -> DataFrame:
    """Parse every valid yield history into ``records``, identified by ``pool``."""
    return get_successful_responses(
        responses, "chart", CHART_POINT_SCHEMA
    ).withColumnRenamed("subject", "pool")


def get_latest_charts(responses: DataFrame) -> DataFrame:
    """Return each pool's latest valid yield history. A failed fetch does not supersede an earlier successful one."""
    return get_latest_responses(parse_charts(responses), ["pool"], "records")


def explode_chart_points(histories: DataFrame, *columns: str) -> DataFrame:
    """Explode histories into one row per data point. ``observed_at`` is null if the timestamp cannot be parsed."""
    return (
        explode_records(histories, "pool", *columns)
        .withColumn("observed_at", iso_timestamp("record.timestamp"))
        .selectExpr(
            "pool",
            "position",
            "observed_at",
            "record.apy",
            "record.tvlUsd AS tvl_usd",
            *columns,
        )
    )


def pool_yield_history(
    responses: DataFrame, pools: str | Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Return the yield histories of all pools, or only of ``pools``: IDs, or a DataFrame with a ``pool`` column.

    The pool filter is applied before any response body is parsed.
    """
    responses = filter_by_endpoint(responses, "chart")
    if isinstance(pools, DataFrame):
        responses = lookup(
            responses,
            pools.selectExpr("pool AS subject").distinct(),
            ["subject"],
            "left_semi",
        )
    elif pools is not None:
        responses = responses.filter(
            F.col("subject").isin([pools] if isinstance(pools, str) else list(pools))
        )
    return explode_chart_points(get_latest_charts(responses))


def screened_pool_yields(
    responses: DataFrame, size: int = SCREEN_SIZE, min_volume: float = MIN_WEEKLY_VOLUME
) -> DataFrame:
    """Return the yield histories of the pools that pass the screen on their latest listing."""
    top_pools = _screen_top_pools(responses, [], size, min_volume).selectExpr(
        "pool AS subject", "rank"
    )
    histories = get_latest_responses(
        parse_charts(responses.join(top_pools, "subject")), ["pool", "rank"], "records"
    )
    return explode_chart_points(histories, "rank").selectExpr(
        "rank", "pool", "position", "observed_at", "apy"
    )


def _add_yield_day(points: DataFrame) -> DataFrame:
    return points.filter("apy IS NOT NULL").withColumn("day", utc_day("observed_at"))


def daily_apy(responses: DataFrame) -> DataFrame:
    """Compute each pool's mean ``apy`` per ``day`` from its latest history."""
    points = _add_yield_day(pool_yield_history(responses))
    return (
        points.groupBy("pool", "day")
        .agg(F.expr("avg(apy) AS apy"))
        .filter("day IS NOT NULL")
    )


def pool_apy_rolling(responses: DataFrame) -> DataFrame:
    """Return daily yields with rolling means, minimum and maximum. Windows span calendar days, regardless of gaps."""
    window_7d, window_30d = (
        over_clause(["pool"], "unix_date(day)", f"RANGE {days - 1} PRECEDING")
        for days in (7, 30)
    )
    return daily_apy(responses).selectExpr(
        "*",
        f"avg(apy) {window_7d} AS mean_7d",
        f"avg(apy) {window_30d} AS mean_30d",
        f"min(apy) {window_30d} AS min_30d",
        f"max(apy) {window_30d} AS max_30d",
        f"count(apy) {window_30d} AS days_30d",
    )


def yield_spread(
    responses: DataFrame, macro_responses: DataFrame, series: str = RISK_FREE_SERIES
) -> DataFrame:
    """Compute each pool's daily yield spread over the latest interest rate dated on or before that day."""
    rates = get_latest_values(
        macro_responses.filter(F.col("subject") == series)
    ).selectExpr(
        "series",
        "unix_date(obs_date) AS period",
        "obs_date AS rate_date",
        "value AS rate",
    )
    yields = daily_apy(responses).withColumns(
        {"series": F.lit(series), "period": F.expr("unix_date(day)")}
    )
    return as_of_join(yields, rates, ["series"], ["rate_date", "rate"]).selectExpr(
        "pool", "day", "apy", "rate_date", "rate", "apy - rate AS spread"
    )


def pool_screen_backtest(
    responses: DataFrame,
    size: int = SCREEN_SIZE,
    min_volume: float = MIN_WEEKLY_VOLUME,
    horizon_days: int = 7,
) -> DataFrame:
    """Compare the listed APY of each day's top pools with their realized APY over the next ``horizon_days`` days."""
    top_pools = (
        _screen_top_pools(responses, ["day"], size, min_volume)
        .selectExpr("pool", "day AS picked_on", "rank", "apy AS listed_apy")
        .selectExpr("*", f"explode(sequence(1, {horizon_days:d})) AS days_later")
        .withColumn("day", F.expr("date_add(picked_on, days_later)"))
    )
    realized_yields = (
        _add_yield_day(pool_yield_history(responses, top_pools))
        .groupBy("pool", "day")
        .agg(*exprs("count(*) AS observations", "sum(apy) AS apy_sum"))
    )
    return (
        top_pools.join(realized_yields, ["pool", "day"], "left")
        .groupBy("picked_on", "rank", "pool")
        .agg(
            *exprs(
                "max(listed_apy) AS listed_apy",
                "coalesce(sum(observations), 0) AS observations",
                "sum(apy_sum) / sum(observations) AS realized_apy",
            )
        )
        .withColumnRenamed("picked_on", "day")
    )


def vault_yield_history(responses: DataFrame) -> DataFrame:
    """Return each vault download's data points within its requested time range, following ``next_page`` links."""
    fetches = parse_bodies(
        filter_by_endpoint(responses, "vault"), VAULT_PAGE_SCHEMA
    ).withColumn("doc", F.expr("if(http_status = 200, doc, NULL)"))
    pages = get_latest_responses(
        fetches,
        ["call_id", "page"],
        "subject",
        "request",
        "doc.data AS records",
        "doc.next_page",
    )
    return (
        explode_records(
            follow_page_links(pages, ["call_id"]),
            "call_id",
            "page",
            "subject",
            "request",
        )
        .filter("""record.timestamp BETWEEN coalesce(request.from_ts, record.timestamp)
                AND coalesce(request.to_ts, record.timestamp)""")
        .withColumn("observed_at", from_epoch_seconds("record.timestamp"))
        .selectExpr(
            "call_id",
            "page",
            "position",
            "request.network",
            "lower(subject) AS vault",
            "observed_at",
            "record.apy",
        )
    )
