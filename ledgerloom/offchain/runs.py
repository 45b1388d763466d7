"""Query runs of a remote warehouse, which are polled until they complete and then fetched page by page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ledgerloom.functions.documents import has_array
from ledgerloom.functions.expressions import exprs, quote_identifier
from ledgerloom.functions.parsing import iso_timestamp
from ledgerloom.operators.paging import explode_numbered_records, replay_pagination
from ledgerloom.operators.ranking import top_k
from ledgerloom.sources.responses import (
    FETCH_ORDER,
    RECORD_PATHS,
    get_latest_responses,
    filter_by_endpoint,
    parse_bodies,
    parse_endpoint_responses,
)

VOLUME_ROW_SCHEMA = (
    "dt timestamp, symbol string, stablecoin_volume double, tx_count bigint"
)
MAX_POLLS = 10


def parse_run_records(responses: DataFrame, record_type: str) -> DataFrame:
    """Parse each run into ``run_id``, ``row_no`` and ``record``, up to its first missing, failed or empty page."""
    fetches = parse_endpoint_responses(responses, "run", record_type).withColumnRenamed(
        "subject", "run_id"
    )
    return explode_numbered_records(
        get_latest_responses(fetches, ["run_id", "page"], "records"), ["run_id"]
    )


def paged_result_rows(
    responses: DataFrame, row_schema: str | StructType = VOLUME_ROW_SCHEMA
) -> DataFrame:
    """Return the rows of every run with the columns of ``row_schema``. Timestamps are parsed from ISO 8601 strings."""
    schema = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    timestamp_cols = {
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    }
    raw_schema = StructType(
        [
            StructField(
                field.name,
                StringType() if field.name in timestamp_cols else field.dataType,
            )
            for field in schema
        ]
    )
    value_cols = [
        (iso_timestamp if name in timestamp_cols else F.expr)(
            f"record.{quote_identifier(name)}"
        )
        for name in schema.names
    ]
    rows = parse_run_records(responses, f"struct<{raw_schema.toDDL()}>").select(
        "run_id", "row_no", *value_cols
    )
    return rows.toDF("run_id", "row_no", *schema.names)


def sum_field_by_run(
    responses: DataFrame, field: str = "stablecoin_volume"
) -> DataFrame:
    """Sum a numeric field over each run's rows, returning zeros for a run with no rows.

    Each page is pre-aggregated as it is parsed, so only one small row per page is shuffled.
    """
    field_ref = f"record.{quote_identifier(field)}"
    fetches = parse_endpoint_responses(
        responses, "run", f"struct<{quote_identifier(field)} double>"
    ).selectExpr(
        "subject AS run_id",
        "coalesce(page, 0) AS page",
        *FETCH_ORDER,
        "array_size(records) AS record_count",
        f"array_size(filter(records, record -> {field_ref} IS NULL)) AS missing",
        f"aggregate(records, 0D, (total, record) -> total + coalesce({field_ref}, 0)) AS total",
    )
    pages = get_latest_responses(
        fetches, ["run_id", "page"], "record_count", "missing", "total"
    )
    sum_cols = {
        "row_count": "record_count",
        "missing_values": "missing",
        "total_volume": "total",
    }
    return (
        replay_pagination(pages, ["run_id"])
        .groupBy("run_id")
        .agg(
            *exprs(
                *(
                    f"coalesce(sum({column}) FILTER (WHERE reached), 0) AS {alias}"
                    for alias, column in sum_cols.items()
                )
            )
        )
    )


def query_run_outcomes(responses: DataFrame, max_polls: int = MAX_POLLS) -> DataFrame:
    """Classify each run as ``completed``, ``failed``, ``timed_out`` (after ``max_polls``) or ``pending``.

    A poll is a fetch of page 1. The first poll that does not report "not yet completed" determines the outcome.
    """
    polls = (
        parse_bodies(filter_by_endpoint(responses, "run").filter("page = 1"), "variant")
        .withColumn("ready", has_array("doc", RECORD_PATHS["run"]))
        .selectExpr(
            "subject AS run_id",
            *FETCH_ORDER,
            "ready",
            "try_variant_get(doc, '$.error.message', 'string') AS message",
        )
        .selectExpr(
            "*",
            "ready OR NOT contains(lower(coalesce(message, '')), 'not yet completed') AS decides",
        )
    )
    poll_struct = "struct(rank, fetched_at, decides, ready, message)"
    return (
        top_k(polls, ["run_id"], ", ".join(FETCH_ORDER), max_polls)
        .groupBy("run_id")
        .agg(
            *exprs(
                "min(fetched_at) AS started_at",
                f"coalesce(min({poll_struct}) FILTER (WHERE decides), max({poll_struct})) AS final",
            )
        )
        .selectExpr(
            "run_id",
            f"""CASE
                WHEN final.ready THEN 'completed'
                WHEN final.decides THEN 'failed'
                WHEN final.rank = {max_polls:d} THEN 'timed_out'
                ELSE 'pending'
            END AS outcome""",
            "final.rank AS polls",
            "(unix_micros(final.fetched_at) - unix_micros(started_at)) DIV 1000000 AS waited_seconds",
            "if(final.decides AND NOT final.ready, final.message, NULL) AS error_message",
        )
    )
