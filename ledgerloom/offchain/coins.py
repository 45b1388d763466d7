"""Reference data from the market data provider: coins, their contracts, and the chains they are deployed on.

The provider calls a chain a *platform*; the ``chain_map`` table maps platforms to networks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.documents import is_absent, value_or_default
from ledgerloom.functions.expressions import exprs, over_clause
from ledgerloom.onchain.keys import CONTRACT_KEY, HOLDING_KEY
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import keep_latest
from ledgerloom.sources.responses import (
    FETCH_ORDER,
    RECORD_ORDER,
    explode_records,
    get_latest_responses,
    filter_by_endpoint,
    parse_bodies,
    get_successful_responses,
)

COIN_SCHEMA = (
    "struct<id string, symbol string, name string, platforms map<string, string>>"
)
PLATFORM_SCHEMA = "struct<id string, name string, chain_identifier bigint>"

# Defaults for missing decimals and price assume that the coin is a USD stablecoin.
DEFAULT_DECIMALS = 6
DEFAULT_USD_PRICE = 1.0

_USD_PRICE_PATH = ("current_price", "usd")


def get_latest_records(
    responses: DataFrame, endpoint: str, record_schema: str
) -> DataFrame:
    """Return the fields of the latest record for each ``id``, including ids missing from later responses."""
    records = explode_records(
        get_successful_responses(responses, endpoint, record_schema), *FETCH_ORDER
    ).selectExpr("*", "record.id")
    return keep_latest(
        records.filter("id IS NOT NULL"), ["id"], RECORD_ORDER, ["record"]
    ).selectExpr("record.*")


def coin_list(responses: DataFrame) -> DataFrame:
    """Return each coin's raw contract address per platform. A coin without platforms gets one row with both null."""
    return get_latest_records(responses, "list", COIN_SCHEMA).selectExpr(
        "id AS coin",
        "explode_outer(platforms) AS (platform, contract_address)",
        "symbol",
        "name",
    )


def asset_platforms(responses: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Return every platform with its network, which is null for unmapped platforms."""
    platforms = get_latest_records(
        responses, "platforms", PLATFORM_SCHEMA
    ).withColumnRenamed("id", "platform")
    return platforms.join(chain_map, "platform", "left")


def _metadata(responses: DataFrame, **field_types: str) -> DataFrame:
    """Return the given fields from each ``coin``'s latest metadata document. Other fields are skipped during parsing."""
    fields_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in field_types.items()
    )
    successful_df = (
        filter_by_endpoint(responses, "coin")
        .filter("http_status = 200")
        .withColumnRenamed("subject", "coin")
    )
    documents = parse_bodies(successful_df, f"struct<id string, {fields_ddl}>").filter(
        "doc.id IS NOT NULL"
    )
    return get_latest_responses(
        documents, ["coin"], *(f"doc.{name}" for name in field_types)
    )


def _map_platforms_to_networks(
    coins: DataFrame, platform_map_col: str, chain_map: DataFrame, *extra_cols: str
) -> DataFrame:
    """Explode a map keyed by platform into one ``entry`` per coin and network, keeping the last entry of duplicates."""
    entries = coins.selectExpr(
        "coin",
        *extra_cols,
        f"posexplode({platform_map_col}) AS (position, platform, entry)",
    )
    return keep_latest(
        entries.join(chain_map, "platform"),
        ["coin", "network"],
        ["position"],
        ["entry", *extra_cols],
    )


def token_contracts(responses: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Return each coin's contract address on each mapped network."""
    coins = _metadata(responses, platforms="map<string, string>")
    return _map_platforms_to_networks(coins, "platforms", chain_map).withColumnRenamed(
        "entry", "contract_address"
    )


def token_decimals(responses: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Return each coin's decimals per mapped network. A coin without platform details gets the default on all of them."""
    # The chain map is maintained by hand and has one row per platform, so it is small enough to collect into one row.
    default_details = chain_map.selectExpr(
        "map_from_entries(collect_list(struct(platform, parse_json('{}'))))"
    ).scalar()
    details = F.coalesce(
        F.expr("if(size(detail_platforms) > 0, detail_platforms, NULL)"),
        default_details,
    )
    coins = _metadata(responses, detail_platforms="map<string, variant>").withColumn(
        "details", details
    )
    decimals = value_or_default("entry", ["decimal_place"], "int", DEFAULT_DECIMALS)
    return (
        _map_platforms_to_networks(coins, "details", chain_map)
        .withColumn("decimals", decimals)
        .drop("entry")
    )


def token_usd_price(responses: DataFrame) -> DataFrame:
    """Return each coin's current USD price. ``defaulted`` flags coins whose metadata omits the price."""
    price_cols = {
        "usd_price": value_or_default(
            "market_data", _USD_PRICE_PATH, "double", DEFAULT_USD_PRICE
        ),
        "defaulted": is_absent("market_data", _USD_PRICE_PATH),
    }
    return (
        _metadata(responses, market_data="variant")
        .withColumns(price_cols)
        .drop("market_data")
    )


def coin_holdings(
    responses: DataFrame, chain_map: DataFrame, balances: DataFrame
) -> DataFrame:
    """Aggregate holder count, total balance, USD value and network share per coin and network with a contract.

    Each holder's latest non-null balance is counted if it is positive. Coins that share a contract are each assigned
    its full balance.
    """
    coins = _metadata(
        responses, platforms="map<string, string>", market_data="variant"
    ).withColumn(
        "usd_price",
        value_or_default("market_data", _USD_PRICE_PATH, "double", DEFAULT_USD_PRICE),
    )
    contract_totals = (
        keep_latest(
            balances.filter("current_bal IS NOT NULL"),
            HOLDING_KEY,
            ["block_number", "current_bal"],
            ["current_bal"],
        )
        .filter("current_bal > 0 AND contract_address IS NOT NULL")
        .groupBy(*CONTRACT_KEY)
        .agg(*exprs("count(*) AS holders", "sum(current_bal) AS total_balance"))
    )
    return (
        _map_platforms_to_networks(coins, "platforms", chain_map, "usd_price")
        .filter("entry != ''")
        .selectExpr("coin", "network", "lower(entry) AS contract_address", "usd_price")
        .transform(lookup, contract_totals, CONTRACT_KEY, "left")
        .fillna(0, ["holders", "total_balance"])
        .selectExpr(
            "*",
            "total_balance * usd_price AS value_usd",
            f"try_divide(total_balance, sum(total_balance) {over_clause(['coin'])}) AS network_share",
        )
        .drop("usd_price")
    )
