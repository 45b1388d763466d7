"""Prices and valuations from the market data provider, and comparisons with on-chain prices."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.parsing import from_epoch_millis
from ledgerloom.functions.periods import utc_day
from ledgerloom.offchain.coins import coin_list, get_latest_records, token_contracts
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.paging import explode_numbered_records
from ledgerloom.operators.ranking import keep_latest
from ledgerloom.sources.responses import (
    FETCH_ORDER,
    RECORD_ORDER,
    explode_records,
    get_latest_responses,
    filter_by_endpoint,
    parse_bodies,
    get_successful_responses,
    parse_endpoint_responses,
)

MARKET_ROW_SCHEMA = (
    "struct<id string, symbol string, price double, market_cap double, fdv double>"
)

_QUOTE_CURRENCY_EXPR = "coalesce(request.quote_currency, 'usd') AS quote_currency"


def token_spot_price(responses: DataFrame) -> DataFrame:
    """Return the price from the latest successful response per requested platform, token and currency, or null."""
    request_key = ["platform", "token_address", "quote_currency"]
    quotes_expr = "get(filter(map_entries(doc), entry -> lower(entry.key) = token_address), 0).value"
    price_expr = f"try_cast(try_cast({quotes_expr} AS map<string, variant>)[quote_currency] AS double)"
    spot_prices = (
        parse_bodies(filter_by_endpoint(responses, "spot"), "map<string, variant>")
        .selectExpr(
            "*",
            "request.platform",
            "lower(subject) AS token_address",
            _QUOTE_CURRENCY_EXPR,
        )
        .selectExpr(
            *request_key,
            *FETCH_ORDER,
            f"{price_expr} AS price",
            "http_status <=> 200 AND doc IS NOT NULL AS answered",
        )
    )
    return keep_latest(
        spot_prices,
        request_key,
        ["answered", *FETCH_ORDER],
        ["answered", "price", "fetched_at"],
    ).selectExpr(
        *request_key,
        "if(answered, price, NULL) AS price",
        "if(answered, fetched_at, NULL) AS fetched_at",
    )


def _parse_price_points(responses: DataFrame) -> DataFrame:
    range_responses = get_successful_responses(responses, "range", "array<double>")
    return (
        explode_records(
            range_responses,
            "subject AS coin",
            _QUOTE_CURRENCY_EXPR,
            "request.from_ts",
            "request.to_ts",
            *FETCH_ORDER,
        )
        .selectExpr(
            "*",
            "try_cast(get(record, 0) AS bigint) AS millis",
            "get(record, 1) AS price",
        )
        .withColumn("observed_at", from_epoch_millis("millis"))
        .filter("observed_at IS NOT NULL")
    )


def coin_price_history(responses: DataFrame) -> DataFrame:
    """Build one price series per coin and currency.

    Each response is filtered to its requested time range, and duplicate timestamps keep the latest fetch.
    """
    in_range_df = _parse_price_points(responses).filter(
        "(from_ts IS NULL OR millis >= from_ts * 1000D) AND (to_ts IS NULL OR millis <= to_ts * 1000D)"
    )
    return keep_latest(
        in_range_df, ["coin", "quote_currency", "observed_at"], RECORD_ORDER, ["price"]
    )


def coin_markets(
    responses: DataFrame,
    ids: str | Iterable[str] | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the rows of every paginated download of the market table, numbered within each download.

    ``ids`` filters by coin, and ``category`` by the category that the download requested. Neither filter affects
    row numbers.
    """
    pages = get_latest_responses(
        parse_endpoint_responses(responses, "markets", MARKET_ROW_SCHEMA),
        ["call_id", "page"],
        "request",
        "records",
    )
    rows = explode_numbered_records(pages, ["call_id"], "request").selectExpr(
        "call_id",
        "row_no",
        "if(request.ids IS NOT NULL, 'ids', if(request.category IS NOT NULL, 'category', 'all')) AS scope",
        "request.category",
        "record.id AS coin",
        "record.symbol",
        "record.price",
        "record.market_cap",
        "record.fdv",
    )
    if ids is not None:
        rows = rows.filter(
            F.col("coin").isin([ids] if isinstance(ids, str) else list(ids))
        )
    return rows if category is None else rows.filter(F.col("category") == category)


def price_source_gap(
    responses: DataFrame, chain_map: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare the provider's mean daily USD price for each coin with the on-chain price of the same contract."""
    join_keys = ["token_address", "network", "day"]
    contracts = token_contracts(responses, chain_map).selectExpr(
        "coin", "network", "lower(contract_address) AS token_address"
    )
    market_prices = (
        _parse_price_points(responses)
        .filter("quote_currency = 'usd' AND price > 0")
        .withColumn("day", utc_day("observed_at"))
        .groupBy("coin", "day")
        .agg(F.expr("avg(price) AS market_price"))
    )
    chain_prices = (
        prices.filter("price > 0")
        .withColumn("day", utc_day("price_hour"))
        .groupBy(*join_keys)
        .agg(F.expr("avg(price) AS chain_price"))
    )
    return lookup(
        market_prices.join(contracts, "coin"), chain_prices, join_keys
    ).selectExpr(
        "coin",
        "network",
        "day",
        "token_address",
        "market_price",
        "chain_price",
        "market_price / chain_price AS ratio",
    )


def network_dilution(responses: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Compare total market capitalization with fully diluted value for the coins deployed on each network."""
    deployments = (
        coin_list(responses)
        .filter("contract_address != ''")
        .join(chain_map, "platform")
        .select("coin", "network")
    )
    valuations = (
        get_latest_records(responses, "markets", MARKET_ROW_SCHEMA)
        .filter("market_cap > 0 AND fdv > 0")
        .selectExpr("id AS coin", "market_cap", "fdv")
    )
    return (
        deployments.distinct()
        .join(valuations, "coin", "left")
        .groupBy("network")
        .agg(
            *exprs(
                "count(*) AS coins",
                "count(fdv) AS valued_coins",
                "sum(market_cap) AS market_cap",
                "sum(fdv) AS fdv",
            )
        )
        .selectExpr("*", "market_cap / fdv AS circulating_share")
    )
