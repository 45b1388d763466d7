"""Per-token summaries built from several on-chain tables."""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import utc_day
from ledgerloom.onchain.activity import ACTIVITY_COUNTS, identifiers
from ledgerloom.onchain.keys import CONTRACT_KEY, TOKEN_KEY, ZERO_ADDRESS
from ledgerloom.onchain.trading import orders, summarize_orders
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ranking import keep_latest

# A 256-bit amount has up to 78 digits. Split it into 20-digit limbs so each sums in a decimal(38, 0) without overflow.
_AMOUNT_DIGITS = 78
_LIMB_DIGITS = 20
_LIMBS = range(4)


def token_daily_summary(
    swaps: DataFrame, transfers: DataFrame, prices: DataFrame
) -> DataFrame:
    """Summarize trading volume, activity and price for each token and day that has at least one of them."""
    token_day_key = [*TOKEN_KEY, "day"]
    daily_trading = summarize_orders(
        orders(swaps).withColumn("day", utc_day("block_timestamp")), token_day_key
    )
    daily_activity = (
        transfers.withColumnRenamed("contract_address", "token_address")
        .withColumn("day", utc_day("block_timestamp"))
        .transform(identifiers, *token_day_key)
        .distinct()
        .groupBy(*token_day_key)
        .agg(*exprs(*ACTIVITY_COUNTS))
    )
    daily_prices = (
        prices.withColumn("day", utc_day("price_hour"))
        .groupBy(*token_day_key)
        .agg(*exprs("avg(price) AS mean_price"))
    )
    metric_columns = [
        "buying_volume",
        "selling_volume",
        "active_addresses",
        "transactions",
    ]
    previous_day_window = over_clause(
        TOKEN_KEY, "unix_date(day)", "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        daily_trading.unionByName(daily_activity, allowMissingColumns=True)
        .unionByName(daily_prices, allowMissingColumns=True)
        .repartition(*TOKEN_KEY)
        .groupBy(*token_day_key)
        .agg(
            *exprs(
                *(f"coalesce(max({name}), 0) AS {name}" for name in metric_columns),
                "max(mean_price) AS mean_price",
            )
        )
        .selectExpr(
            "*",
            "(buying_volume + selling_volume) * mean_price AS volume_usd",
            f"try_divide(mean_price, max(mean_price) {previous_day_window}) AS price_ratio",
        )
    )


def symbol_collisions(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Find contracts that share a symbol within a network. The one with the most transfers is treated as canonical."""
    symbol_key = ["network", "symbol"]
    usage_counts = (
        transfers.selectExpr(*symbol_key, "contract_address", "true AS is_transfer")
        .union(prices.selectExpr(*symbol_key, "token_address", "false"))
        .filter("symbol IS NOT NULL")
        .groupBy(*symbol_key, "contract_address")
        .agg(
            *exprs(
                "count_if(is_transfer) AS transfer_rows",
                "count_if(NOT is_transfer) AS price_rows",
            )
        )
    )
    colliding_symbols = (
        usage_counts.groupBy(*symbol_key)
        .agg(
            *exprs(
                "count(*) AS contracts",
                "min(struct(-transfer_rows, contract_address)).contract_address AS main",
            )
        )
        .filter("contracts > 1")
    )
    return lookup(usage_counts, colliding_symbols, symbol_key).selectExpr(
        *symbol_key,
        "contract_address",
        "contracts",
        "transfer_rows",
        "price_rows",
        "contract_address = main AS is_main",
    )


def token_supply_changes(transfers: DataFrame) -> DataFrame:
    """Compute daily minted and burned amounts per token, and cumulative net issuance since the start of the data.

    Re-ingested transfers are deduplicated to their latest version, because an error would persist in the running
    total. Transfers with a null hash have no unique key, so they are deduplicated on all columns except
    ``amount_usd`` and ``inserted_at``.
    """
    is_mint, is_burn = (
        f"{address_column} = '{ZERO_ADDRESS}'"
        for address_column in ("from_address", "to_address")
    )
    supply_transfers = transfers.filter(f"{is_mint} OR {is_burn}")
    value_columns = [
        "amount",
        "block_timestamp",
        "contract_address",
        "from_address",
        "to_address",
    ]
    transfers_with_hash = keep_latest(
        supply_transfers.filter("tx_hash IS NOT NULL"),
        ["network", "tx_hash", "event_index"],
        ["inserted_at", *value_columns],
        value_columns,
    )
    transfers_without_hash = (
        supply_transfers.filter("tx_hash IS NULL")
        .drop("amount_usd", "inserted_at")
        .distinct()
    )
    return (
        transfers_with_hash.union(
            transfers_without_hash.select(*transfers_with_hash.columns)
        )
        .filter("amount IS NOT NULL")
        .withColumn("day", utc_day("block_timestamp"))
        .groupBy(*CONTRACT_KEY, "day")
        .agg(
            *exprs(
                f"sum(if({is_mint}, amount, 0)) AS minted",
                f"sum(if({is_burn}, amount, 0)) AS burned",
            )
        )
        .selectExpr(
            "*",
            f"sum(minted - burned) {over_clause(CONTRACT_KEY, 'day', FRAME_THROUGH_CURRENT_ROW)} AS net_issued",
        )
    )


def exact_token_volume(transfers: DataFrame) -> DataFrame:
    """Compute the exact daily sum and maximum of ``raw_amount`` per token, as decimal strings.

    No Spark numeric type holds 256 bits, so amounts are summed limb by limb and the carries are
    propagated once per group.
    """
    padded_width = _LIMB_DIGITS * len(_LIMBS)
    padded_amount = rf"CASE WHEN raw_amount RLIKE r'\A[0-9]{{1,{_AMOUNT_DIGITS}}}\z' THEN lpad(raw_amount, {padded_width}, '0') END"
    totals = (
        transfers.withColumn("day", utc_day("block_timestamp"))
        .selectExpr("*", f"{padded_amount} AS digits")
        .groupBy("contract_address", "network", "day")
        .agg(
            *exprs(
                "count(*) AS all_rows",
                "count(digits) AS valid_rows",
                "max(digits) AS largest",
                *map(_limb_sum_expr, _LIMBS),
            )
        )
        .selectExpr("*", "'0' AS carry", "'' AS settled")
    )
    for limb in _LIMBS:
        sum_with_carry = (
            f"lpad(string(limb_{limb} + cast(carry AS decimal(38, 0))), 38, '0')"
        )
        carry, result_digits = exprs(
            f"left({sum_with_carry}, {38 - _LIMB_DIGITS})",
            f"right({sum_with_carry}, {_LIMB_DIGITS}) || settled",
        )
        totals = totals.withColumns({"carry": carry, "settled": result_digits})
    return totals.selectExpr(
        *CONTRACT_KEY,
        "day",
        "valid_rows",
        "all_rows - valid_rows AS invalid_rows",
        "regexp_replace(carry || settled, '^0+(?=.)', '') AS raw_total",
        "regexp_replace(largest, '^0+(?=.)', '') AS raw_max",
    )


def _limb_sum_expr(limb: int) -> str:
    """Build the SQL sum of one limb (0 is least significant). Most amounts are too short to reach the upper limbs."""
    limb_value = f"cast(substr(digits, {-(limb + 1) * _LIMB_DIGITS}, {_LIMB_DIGITS}) AS decimal(38, 0))"
    return f"sum(if(length(raw_amount) > {limb * _LIMB_DIGITS} AND digits IS NOT NULL, {limb_value}, 0)) AS limb_{limb}"
