"""Results of saved queries, which have no declared schema.

Each row is represented as a map from key to variant. Unlike a struct, a map preserves key order, allows keys
that differ only in case, and lets all queries share one DataFrame.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.documents import json_kind
from ledgerloom.functions.expressions import exprs
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.responses import (
    explode_records,
    get_latest_responses,
    get_successful_responses,
)

VARIANT_RECORD_TYPE = "map<string, variant>"


def parse_saved_results(responses: DataFrame) -> DataFrame:
    """Parse every valid saved query response into ``records``, identified by ``query_num``."""
    return get_successful_responses(
        responses, "saved", VARIANT_RECORD_TYPE
    ).withColumnRenamed("subject", "query_num")


def get_latest_results(responses: DataFrame) -> DataFrame:
    """Return the latest valid result for each query, even if it is empty."""
    return get_latest_responses(
        parse_saved_results(responses), ["query_num"], "records"
    )


def result_rows(results: DataFrame) -> DataFrame:
    """Explode results into rows of ``query_num``, 1-based ``row_no`` and ``record``."""
    return explode_records(results, "query_num").selectExpr(
        "query_num", "position + 1 AS row_no", "record"
    )


def explode_record_fields(rows: DataFrame) -> DataFrame:
    """Explode each ``record`` into one row per key: 0-based ``key_no``, ``column_name``, ``value`` and JSON ``kind``."""
    entries = rows.selectExpr(
        "*", "posexplode(record) AS (key_no, column_name, value)"
    ).drop("record")
    return entries.withColumn("kind", json_kind("value"))


def latest_saved_result(responses: DataFrame) -> DataFrame:
    """Return each query's latest result in long format: one row per cell, with a value column per scalar JSON type."""
    return explode_record_fields(result_rows(get_latest_results(responses))).selectExpr(
        "query_num",
        "row_no",
        "column_name",
        "kind",
        "if(kind = 'string', cast(value AS string), NULL) AS text_value",
        "if(kind = 'number', cast(value AS double), NULL) AS number_value",
        "if(kind = 'boolean', cast(value AS boolean), NULL) AS bool_value",
    )


def result_schema_union(responses: DataFrame) -> DataFrame:
    """List every key in a query's stored results, with its type and its non-null, null and absent row counts."""
    # Append a null sentinel entry to every row, so that rows and cells are counted in a single pass.
    entries_sql = "array_append(coalesce(map_entries(record), array()), NULL)"
    kind_counts = (
        result_rows(parse_saved_results(responses))
        .selectExpr("query_num", f"explode({entries_sql}) AS entry")
        .selectExpr("query_num", "entry.key AS column_name", "entry.value")
        .withColumn("kind", json_kind("value"))
        .groupBy("query_num", "column_name", "kind")
        .count()
    )
    row_counts = kind_counts.groupBy("query_num").agg(
        *exprs("sum(if(kind IS NULL, count, 0)) AS row_count")
    )
    non_null_kind = "nullif(kind, 'null')"
    column_stats = kind_counts.groupBy("query_num", "column_name").agg(
        *exprs(
            f"if(min({non_null_kind}) < max({non_null_kind}), 'mixed', coalesce(min({non_null_kind}), 'null')) AS value_type",
            "sum(if(kind != 'null', count, 0)) AS value_rows",
            "sum(if(kind = 'null', count, 0)) AS null_rows",
        )
    )
    return lookup(
        column_stats.filter("value_rows + null_rows > 0"), row_counts, ["query_num"]
    ).selectExpr(
        *column_stats.columns, "row_count - value_rows - null_rows AS absent_rows"
    )
