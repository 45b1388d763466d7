"""Wide, typed tables built from query results with unknown schemas.

There may be millions of results, each with its own columns, so no job is run per result. A single aggregation
infers all schemas into a *catalog*, and a single write stores each table in its own JSON Lines partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs, over_clause, quote_identifier
from ledgerloom.functions.parsing import iso_timestamp, iso_timestamp_sql, plain_date
from ledgerloom.offchain.runs import parse_run_records
from ledgerloom.offchain.saved import (
    VARIANT_RECORD_TYPE,
    explode_record_fields,
    get_latest_results,
    result_rows,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace
from ledgerloom.storage.folders import encode_partition_value, write_partitioned_text
from ledgerloom.storage.versions import get_current_version_path, new_version

CATALOG_SCHEMA = """result_id string, column_no int, source_key string, column_name string, data_type string,
    filled_rows bigint"""
ROW_NUMBER_COLUMN = "_row_no"

# Candidate types from narrowest to widest, each with the predicate that all of a column's non-null values must satisfy.
_TYPE_PREDICATES = {
    "boolean": "kind = 'boolean'",
    "bigint": "stored_as = 'BIGINT'",
    "decimal(38,0)": r"stored_as RLIKE r'^(BIGINT|DECIMAL\((19|[23]\d),0\))$'",
    "double": "kind = 'number'",
    "date": "as_date IS NOT NULL",
    # A bare eight-digit string is more likely an identifier than a date.
    "timestamp": "as_time IS NOT NULL AND length(text) > 8",
    "string": "kind = 'string'",
}


def get_result_rows(responses: DataFrame) -> DataFrame:
    """Union the rows of all runs and latest saved query results, keyed by ``run-<id>`` and ``saved-<number>``."""
    run_rows = parse_run_records(responses, VARIANT_RECORD_TYPE).selectExpr(
        "'run-' || run_id AS result_id", "row_no", "record"
    )
    return run_rows.union(
        result_rows(get_latest_results(responses)).selectExpr(
            "'saved-' || query_num", "row_no", "record"
        )
    )


def infer_catalog(rows: DataFrame) -> DataFrame:
    """Infer the schema of each result from ``rows`` of ``result_id``, ``row_no`` and a schemaless ``record``.

    Each column gets the narrowest type that fits all its values, or ``variant`` if they are nested or of mixed
    types. Column names are the keys in lower snake case. Names that collide, such as those for ``Users`` and
    ``users``, are disambiguated by column number.
    """
    cells = (
        explode_record_fields(rows)
        .withColumnRenamed("column_name", "source_key")
        .selectExpr(
            "*",
            "if(kind = 'string', cast(value AS string), NULL) AS text",
            "schema_of_variant(value) AS stored_as",
        )
    )
    type_cases = " ".join(
        f"WHEN bool_and({predicate}) FILTER (WHERE kind != 'null') THEN '{data_type}'"
        for data_type, predicate in _TYPE_PREDICATES.items()
    )
    is_first_occurrence = (
        f"column_no = min(column_no) {over_clause(['result_id', 'name'])}"
    )
    snake_case = r"trim(BOTH '_' FROM regexp_replace(lower(source_key), r'[^\p{L}\p{M}\p{N}]+', '_'))"
    return (
        cells.withColumns(
            {"as_date": plain_date("text"), "as_time": iso_timestamp("text")}
        )
        .groupBy("result_id", "source_key")
        .agg(
            *exprs(
                "min(struct(row_no, key_no)) AS first_seen",
                "count_if(kind != 'null') AS filled_rows",
                f"CASE {type_cases} WHEN bool_and(kind = 'null') THEN 'string' ELSE 'variant' END AS data_type",
            )
        )
        .selectExpr(
            "*",
            f"row_number() {over_clause(['result_id'], 'first_seen')} AS column_no",
            f"coalesce(nullif({snake_case}, ''), 'unnamed') AS name",
        )
        .selectExpr(
            "result_id",
            "column_no",
            "source_key",
            f"if({is_first_occurrence}, name, name || '__' || column_no) AS column_name",
            "data_type",
            "filled_rows",
        )
    )


def write_typed_tables(rows: DataFrame, output_dir: str) -> str:
    """Overwrite ``output_dir`` with the catalog and one table per result, and return the new version's path."""
    spark = rows.sparkSession
    scratch = ScratchSpace(spark, "result-rows")
    rows = scratch.save(rows)
    timestamp_sql = iso_timestamp_sql("cast(value AS string)")
    value_sql = f"if(columns[key].data_type = 'timestamp', coalesce(cast({timestamp_sql} AS variant), value), value)"
    record_sql = f"transform_keys(transform_values(record, (key, value) -> {value_sql}), (key, _) -> columns[key].column_name)"
    line_sql = f"to_json(map_concat(map('{ROW_NUMBER_COLUMN}', cast(row_no AS variant)), coalesce({record_sql}, map()))) AS line"
    with new_version(spark, output_dir) as path:
        infer_catalog(rows).sortWithinPartitions("result_id").write.parquet(
            f"{path}/catalog"
        )
        column_mappings = (
            _read_catalog(spark, path)
            .groupBy("result_id")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(source_key, struct(column_name, data_type)))) AS columns"
                )
            )
        )
        json_lines = lookup(rows, column_mappings, ["result_id"], "left").selectExpr(
            "result_id", line_sql
        )
        write_partitioned_text(json_lines, "result_id", f"{path}/tables")
    scratch.discard(rows)
    return path


def read_typed_table(spark: SparkSession, output_dir: str, result_id: str) -> DataFrame:
    """Read one result as a wide table. ``_row_no`` gives the original row order."""
    path = get_current_version_path(spark, output_dir)
    catalog_entries = _read_catalog(spark, path).filter(F.col("result_id") == result_id)
    columns = sorted(
        catalog_entries.withColumn(
            "folder", encode_partition_value(F.col("result_id"))
        ).collect()
    )
    if not columns:
        raise KeyError(f"no table for the result {result_id!r}")
    schema = ", ".join(
        [
            f"{ROW_NUMBER_COLUMN} bigint",
            *(f"{quote_identifier(c.column_name)} {c.data_type}" for c in columns),
        ]
    )
    return spark.read.json(
        f"{path}/tables/result_id={columns[0].folder}", schema=schema, mode="FAILFAST"
    )


def describe_typed_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current catalog, including each column's non-null count."""
    return _read_catalog(spark, get_current_version_path(spark, output_dir))


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{path}/catalog")
