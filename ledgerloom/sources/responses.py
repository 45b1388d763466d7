"""Parse the JSON bodies of stored HTTP responses. A malformed body becomes null and never fails a job."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import quote_identifier
from ledgerloom.operators.ranking import keep_latest

FETCH_ORDER = ("fetched_at", "response_id")
RECORD_ORDER = (*FETCH_ORDER, "position")
# The status check is repeated so that predicate pushdown drops failed responses at the scan.
HAS_RECORDS = "http_status = 200 AND records IS NOT NULL"

# JSON path to each endpoint's array of records; an empty path means the body itself is the array.
RECORD_PATHS = {
    "run": ("result", "rows"),
    "saved": ("result", "rows"),
    "pools": ("data",),
    "chart": ("data",),
    "vault": ("data",),
    "range": ("prices",),
    "observations": ("observations",),
    "markets": (),
    "list": (),
    "platforms": (),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Spark ignores anything after the first JSON value, so each body is parsed inside a wrapper that must stay intact:
# exactly one content value, followed only by the sentinel key. The key is random so that a body cannot forge the wrapper.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_WRAPPED_BODY_SQL = f"""concat('{{"{_SENTINEL_KEY}":{{"content":[', body, '],"{_SENTINEL_KEY}":[]}}}}')"""


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return all responses for an endpoint, including failed ones."""
    return responses.filter(F.col("endpoint") == endpoint)


def parse_bodies(responses: DataFrame, body_type: str) -> DataFrame:
    """Add ``doc``: the body parsed as ``body_type`` if it is exactly one well-formed JSON value, otherwise null.

    A body that matches the schema is parsed only once. Any other body is reparsed as a variant, so that a
    mistyped field nulls only that field rather than the whole response.
    """

    def build_content_sql(parsed_col: str) -> str:
        wrapper = f"{parsed_col}.{_SENTINEL_KEY}"
        is_intact = f"size({wrapper}) = 2 AND size({wrapper}['{_SENTINEL_KEY}']) = 0 AND size({wrapper}['content']) = 1"
        return f"if({is_intact}, get({wrapper}['content'], 0), NULL)"

    wrapper_schema = f"{_SENTINEL_KEY} map<string, array<{body_type}>>"
    typed = F.from_json(
        F.expr(_WRAPPED_BODY_SQL),
        f"{wrapper_schema}, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    untyped = F.try_variant_get(
        F.expr("try_parse_json(_typed.misfit)"), "$", f"struct<{wrapper_schema}>"
    )
    return (
        # The generator blocks predicate pushdown, which would otherwise duplicate the parsing in every filter.
        responses.withColumn("_typed", F.explode(F.array(typed)))
        .withColumn("_untyped", untyped)
        .selectExpr(
            "*",
            f"if(_typed.misfit IS NULL, {build_content_sql('_typed')}, {build_content_sql('_untyped')}) AS doc",
        )
        .drop("_typed", "_untyped")
    )


def extract_records(
    responses: DataFrame, path: Sequence[str], record_type: str
) -> DataFrame:
    """Add ``records``: the array of ``record_type`` at ``path``, or null if it is missing or the status is not 200."""
    keys = [quote_identifier(key) for key in path]
    body_type = f"array<{record_type}>"
    for key in reversed(keys):
        body_type = f"struct<{key} {body_type}>"
    records_sql = f"if(http_status = 200, {'.'.join(['doc', *keys])}, NULL) AS records"
    return parse_bodies(responses, body_type).selectExpr("*", records_sql)


def parse_endpoint_responses(
    responses: DataFrame, endpoint: str, record_type: str
) -> DataFrame:
    """Return all responses for an endpoint with their parsed ``records``, which are null for failed responses."""
    return extract_records(
        filter_by_endpoint(responses, endpoint), RECORD_PATHS[endpoint], record_type
    )


def get_successful_responses(
    responses: DataFrame, endpoint: str, record_type: str
) -> DataFrame:
    """Return an endpoint's responses with non-null ``records``, including empty arrays."""
    return parse_endpoint_responses(responses, endpoint, record_type).filter(
        HAS_RECORDS
    )


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``keys`` and ``columns`` of the most recently fetched response for each key."""
    return keep_latest(responses, keys, FETCH_ORDER, columns)


def explode_records(responses: DataFrame, *columns: str) -> DataFrame:
    """Explode ``records`` into one row each, with the given columns, a zero-based ``position`` and the ``record``."""
    return responses.selectExpr(*columns, "posexplode(records) AS (position, record)")
