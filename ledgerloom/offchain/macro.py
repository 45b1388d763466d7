"""Parse economic time series, whose dates and values arrive as strings and can be revised by later fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import exprs, over_clause, quote_identifier
from ledgerloom.functions.parsing import decimal_number, plain_date
from ledgerloom.functions.periods import Frequency
from ledgerloom.operators.ranking import keep_latest
from ledgerloom.sources.responses import (
    FETCH_ORDER,
    HAS_RECORDS,
    explode_records,
    get_latest_responses,
    extract_records,
)

OBSERVATION_SCHEMA = "struct<date string, value string, published string>"


def _parse_valid_responses(
    responses: DataFrame,
    array_key: str = "observations",
    record_schema: str = OBSERVATION_SCHEMA,
) -> DataFrame:
    return extract_records(responses, [array_key], record_schema).filter(HAS_RECORDS)


def macro_observations(responses: DataFrame) -> DataFrame:
    """Return the raw observations of every response, filtered to the requested dates only if both bounds are set."""
    return (
        explode_records(
            _parse_valid_responses(responses), "response_id", "subject", "request.*"
        )
        .withColumn("obs_date", plain_date("record.date"))
        .filter(
            "start_date IS NULL OR end_date IS NULL OR obs_date BETWEEN start_date AND end_date"
        )
        .selectExpr(
            "response_id",
            "position",
            "subject AS series",
            "record.date AS date_text",
            "record.value AS value_text",
            "record.published",
        )
    )


def _typed(
    observations: DataFrame, date_field: str = "date", value_field: str = "value"
) -> DataFrame:
    return observations.withColumns(
        {
            "obs_date": plain_date(f"record.{quote_identifier(date_field)}"),
            "value": decimal_number(f"record.{quote_identifier(value_field)}"),
        }
    )


def macro_series_typed(
    responses: DataFrame,
    array_key: str = "observations",
    date_field: str = "date",
    value_field: str = "value",
    text_fields: Sequence[str] = ("published",),
) -> DataFrame:
    """Parse the latest response of every series into typed dates and values.

    A malformed date or value becomes null without affecting other rows. ``array_key`` names the observations array in
    the body, ``date_field`` and ``value_field`` the fields to parse, and ``text_fields`` any others to keep as strings.
    """
    fields = [
        quote_identifier(field)
        for field in dict.fromkeys([date_field, value_field, *text_fields])
    ]
    record_schema = f"struct<{', '.join(f'{field} string' for field in fields)}>"
    latest_df = get_latest_responses(
        _parse_valid_responses(responses, array_key, record_schema),
        ["subject"],
        "records",
    )
    return _typed(
        explode_records(latest_df, "subject AS series"), date_field, value_field
    ).selectExpr(
        "series",
        "position",
        "obs_date",
        "value",
        *(f"record.{quote_identifier(field)}" for field in text_fields),
    )


def get_latest_values(responses: DataFrame) -> DataFrame:
    """Return the last valid ``value`` per ``series`` and ``obs_date`` from each series' latest response."""
    valid_df = macro_series_typed(responses, text_fields=()).filter(
        "obs_date IS NOT NULL AND value IS NOT NULL"
    )
    return keep_latest(valid_df, ["series", "obs_date"], ["position"], ["value"])


def macro_revisions(responses: DataFrame) -> DataFrame:
    """Return the first and latest fetched values and the revision count for each series and date.

    Benchmark rates are polled constantly, so fetches are pre-aggregated by hour before being compared across hours.
    """
    observation_key = ["series", "obs_date"]
    observations = explode_records(
        _parse_valid_responses(responses), "subject AS series", *FETCH_ORDER
    )
    fetches = (
        _typed(observations)
        .filter("obs_date IS NOT NULL AND value IS NOT NULL")
        .withColumn("hour", Frequency.HOUR.number("fetched_at"))
        .repartition(*observation_key, "hour")
        .groupBy(*observation_key, "hour", *FETCH_ORDER)
        .agg(*exprs("max_by(value, position) AS first_value"))
        .selectExpr(
            "*",
            "first_value AS latest_value",
            "1L AS fetches",
            "0L AS revisions",
            "timestamp(NULL) AS revised_at",
        )
    )
    return _merge_fetch_runs(
        _merge_fetch_runs(fetches, [*observation_key, "hour"]), observation_key
    ).drop(*FETCH_ORDER)


def _merge_fetch_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive runs of fetches into one row per key, counting a value change between runs as a revision."""
    changed_expr = (
        f"first_value != lag(latest_value) {over_clause(keys, ', '.join(FETCH_ORDER))}"
    )
    return (
        runs.selectExpr(
            "*",
            f"{changed_expr} AS changed",
            f"row_number() {over_clause(keys, ', '.join(FETCH_ORDER))} AS turn",
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                *(f"min({column}) AS {column}" for column in FETCH_ORDER),
                "min_by(first_value, turn) AS first_value",
                "max_by(latest_value, turn) AS latest_value",
                "sum(fetches) AS fetches",
                "sum(revisions) + count_if(changed) AS revisions",
                "max(coalesce(revised_at, if(changed, fetched_at, NULL))) AS revised_at",
            )
        )
    )
