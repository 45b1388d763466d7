"""Data quality checks for what the response readers silently skip: invalid responses and incomplete downloads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.documents import has_array
from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import utc_day
from ledgerloom.operators.paging import replay_pagination
from ledgerloom.sources.responses import (
    FETCH_ORDER,
    RECORD_PATHS,
    get_latest_responses,
    parse_bodies,
    parse_endpoint_responses,
)


class InvalidResponseError(ValueError):
    """Raised when a response is invalid and the caller requires all responses to be valid."""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each response fails, or null if it is valid for its endpoint."""
    shape_checks = {
        endpoint: has_array("doc", path) for endpoint, path in RECORD_PATHS.items()
    }
    shape_checks["spot"] = F.expr("try_cast(doc AS map<string, variant>) IS NOT NULL")
    shape_checks["coin"] = F.expr("try_variant_get(doc, '$.id', 'string') IS NOT NULL")
    endpoint = F.col("endpoint")
    has_expected_shape = F.coalesce(
        *(F.when(endpoint == name, check) for name, check in shape_checks.items())
    )
    return (
        parse_bodies(responses, "variant")
        .withColumn("right_shape", has_expected_shape)
        .selectExpr(
            *responses.columns,
            """CASE
                WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status != 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'malformed'
                WHEN try_variant_get(doc, '$.error', 'string') IS NOT NULL THEN 'error_reply'
                WHEN right_shape IS NOT TRUE THEN 'wrong_shape'
            END AS reason""",
        )
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that pass validation, the exact complement of ``find_invalid_responses``."""
    return validate_responses(responses).filter("reason IS NULL").drop("reason")


def _validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_tables = [
        table.withColumns(
            {"source_table": F.lit(name), "request": F.to_json("request")}
        )
        for name, table in tables.items()
    ]
    return validate_responses(reduce(DataFrame.unionByName, tagged_tables))


def find_invalid_responses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the invalid responses from all tables, with every column plus ``source_table`` and ``reason``.

    The ``request`` column is serialized to JSON.
    """
    return _validate_tables(tables).filter("reason IS NOT NULL")


def endpoint_reliability(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the fetches per endpoint and day that succeeded on the first attempt, on a retry, or never.

    A fetch is one page of one download, and is attributed to the day of its first attempt. These metrics show
    whether a downloader's request rate and backoff suit its provider.
    """
    source_key = ["source_table", "endpoint"]
    fetches = (
        _validate_tables(tables)
        .groupBy("call_id", "page", "subject", *source_key)
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count_if(http_status = 429) AS rate_limited",
                "min_by(reason IS NULL, struct(fetched_at, response_id)) AS at_once",
                "min(fetched_at) AS started_at",
                "min(fetched_at) FILTER (WHERE reason IS NULL) AS served_at",
            )
        )
    )
    return (
        fetches.withColumn("day", utc_day("started_at"))
        .groupBy(*source_key, "day")
        .agg(
            *exprs(
                "sum(attempts) AS attempts",
                "sum(rate_limited) AS rate_limited",
                "count_if(at_once) AS served_at_once",
                "count_if(NOT at_once AND served_at IS NOT NULL) AS served_on_retry",
                "count_if(served_at IS NULL) AS never_served",
                "max(unix_micros(served_at) - unix_micros(started_at)) DIV 1000000 AS longest_wait_seconds",
            )
        )
    )


def require_valid_responses(responses: DataFrame) -> DataFrame:
    """Return ``responses`` unchanged, or raise ``InvalidResponseError`` if any is invalid.

    Use this to fail fast instead of letting a reader skip invalid responses.
    """
    invalid_row = (
        validate_responses(responses)
        .filter("reason IS NOT NULL")
        .select("response_id", "reason")
        .first()
    )
    if invalid_row is not None:
        raise InvalidResponseError(
            f"response {invalid_row.response_id} is unusable: {invalid_row.reason}"
        )
    return responses


def download_resume_points(
    query_responses: DataFrame, market_responses: DataFrame
) -> DataFrame:
    """Return the page at which each paginated download stopped, and the reason.

    Only an empty page marks a download as complete. A download that stopped at a missing or failed page should be
    resumed from that page; ``rows_stranded`` counts the rows already stored beyond it.
    """
    download_key = ["endpoint", "call_id"]
    # Map invalid page numbers to an unreachable sentinel page, so that the download still gets an output row.
    page_exprs = [
        "if(page >= 1, page, -1) AS page",
        "if(page >= 1, array_size(records), NULL) AS record_count",
    ]
    run_pages, market_pages = (
        parse_endpoint_responses(responses, endpoint, "struct<>").selectExpr(
            *download_key, *FETCH_ORDER, *page_exprs
        )
        for responses, endpoint in [
            (query_responses, "run"),
            (market_responses, "markets"),
        ]
    )
    pages = get_latest_responses(
        run_pages.union(market_pages), [*download_key, "page"], "record_count"
    )
    return (
        replay_pagination(pages, download_key)
        .groupBy(*download_key)
        .agg(
            *exprs(
                """CASE
                    WHEN bool_or(reached AND record_count IS NULL) THEN 'failed_page'
                    WHEN bool_or(reached AND record_count = 0) THEN 'complete'
                    ELSE 'missing_page'
                END AS state""",
                "int(count_if(reached AND record_count > 0) + 1) AS stop_page",
                "coalesce(sum(record_count) FILTER (WHERE reached), 0) AS rows_kept",
                "coalesce(sum(record_count) FILTER (WHERE NOT reached), 0) AS rows_stranded",
            )
        )
    )
