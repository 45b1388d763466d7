"""Validation of raw, user-entered report request arguments. Values are not trimmed or auto-corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import plain_timestamp
from ledgerloom.functions.periods import Frequency

REPORT_TYPES = (
    "dex_stats",
    "active_addresses",
    "transactions",
    "token_prices",
    "pool_tvl",
    "wallet_flows",
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``checked``, a struct of normalized arguments, and ``status``, either ``ok`` or the first validation error."""
    unit_map_entries = ", ".join(
        f"'{freq.value}', '{freq.name.lower()}'" for freq in Frequency
    )
    return (
        requests.withColumn("_start", plain_timestamp("start_date"))
        .selectExpr(
            *requests.columns,
            f"""struct(
                lower(coalesce(freq, 'h')) AS freq,
                map({unit_map_entries})[lower(coalesce(freq, 'h'))] AS unit,
                _start AS start_ts,
                lower(address) AS address,
                coalesce(array_distinct(transform(array_compact(token_addresses), token -> lower(token))), array())
                    AS tokens
            ) AS checked""",
        )
        .selectExpr(
            "*",
            f"""CASE
                WHEN report NOT IN {REPORT_TYPES} THEN 'bad_report'
                WHEN checked.unit IS NULL THEN 'bad_freq'
                WHEN checked.start_ts IS NULL AND report != 'wallet_flows' THEN 'bad_start'
                WHEN checked.address IS NULL AND report != 'token_prices' THEN 'no_address'
                WHEN size(checked.tokens) = 0 AND report IN ('token_prices', 'wallet_flows') THEN 'no_tokens'
                ELSE 'ok'
            END AS status""",
        )
    )


def get_valid_requests(requests: DataFrame, *report_types: str) -> DataFrame:
    """Return the valid requests for any of ``report_types``, with their normalized arguments as columns."""
    validated = validate_requests(requests.filter(F.col("report").isin(*report_types)))
    return validated.filter("status = 'ok'").selectExpr(
        "request_id", "network", "checked.*"
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their original values and a rejection ``reason``."""
    return (
        validate_requests(requests)
        .filter("status != 'ok'")
        .selectExpr(*requests.columns, "status AS reason")
    )


def build_validation_report(requests: DataFrame) -> DataFrame:
    """Return each request's validation status along with the arguments that could be parsed."""
    return validate_requests(requests).selectExpr(
        "request_id",
        "status",
        "checked.unit",
        "checked.start_ts",
        "checked.address",
        "size(checked.tokens) AS token_count",
    )
