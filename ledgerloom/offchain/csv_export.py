"""Export each saved query to a CSV file with its own header. A result comes from one response, which bounds its size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.offchain.saved import (
    explode_record_fields,
    get_latest_results,
    result_rows,
)
from ledgerloom.plans.scratch import ScratchSpace
from ledgerloom.storage.csv_files import export_tables, packing_small_files
from ledgerloom.storage.folders import PARTITION_VALUE_SQL, decode_partition_value

_HEADER_EXPR = "array_distinct(flatten(transform(array_compact(records), record -> map_keys(record))))"
# Matches a quoted or unquoted RFC 4180 field, including its trailing comma or newline.
_TERMINATED_FIELD_PATTERN = r'\G(?:"(?:[^"]++|"")*+"|[^,"\n]*+)[,\n]'


def _cell_text_expr(value: str) -> str:
    # In a single-column file, write a missing value as a quoted empty string because readers skip blank lines.
    return f"""CASE
        WHEN {value} IS NULL OR is_variant_null({value}) THEN if(size(header) = 1, '', NULL)
        WHEN left(to_json({value}), 1) = '"' THEN cast({value} AS string)
        ELSE to_json({value})
    END"""


def _add_headers(results: DataFrame) -> DataFrame:
    return results.selectExpr("*", f"{_HEADER_EXPR} AS header").filter(
        "size(header) > 0"
    )


def export_csv(results: DataFrame, export_dir: str) -> str:
    """Replace the export in ``export_dir`` with one UTF-8 file per result that has columns, and return its path.

    Files are written to ``<path>/query_num=<number>/part-*.csv``, and the path is also logged.

    Columns are ordered by first appearance. Strings are quoted where required, nested values are written as JSON, and
    null or missing values are empty. A failed write raises and leaves the previous export current. Results that are
    already in the current export are not rewritten.
    """
    fields_expr = f"transform(transform(header, name -> record[name]), cell -> {_cell_text_expr('cell')})"
    records_expr = f"transform(records, record -> {fields_expr}) AS records"
    tables = _add_headers(results).selectExpr("query_num", "header", records_expr)
    return export_tables(tables, "query_num", export_dir)


def _unquote_expr(field: str) -> str:
    return f"""if(startswith({field}, '"'),
        replace(substr({field}, 2, length({field}) - 3), '""', '"'),
        left({field}, length({field}) - 1))"""


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per cell: ``query_num``, ``row_no``, ``column_no``, ``column_name`` and ``text``.

    The header is row 0. Spark's CSV reader is not used because it needs a single schema for all files, which would
    pad every file to the width of the widest.
    """
    return (
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        .select(
            decode_partition_value(PARTITION_VALUE_SQL),
            F.regexp_extract_all("value", F.lit(_TERMINATED_FIELD_PATTERN), 0),
        )
        .toDF("query_num", "fields")
        .selectExpr(
            "*",
            r"array_position(transform(fields, field -> endswith(field, '\n')), true) AS width",
        )
        .selectExpr(
            "*",
            f"transform(slice(fields, 1, width), field -> {_unquote_expr('field')}) AS header",
        )
        .selectExpr(
            "query_num", "width", "header", "posexplode(fields) AS (position, field)"
        )
        .selectExpr(
            "query_num",
            "position DIV width AS row_no",
            "int(position % width) + 1 AS column_no",
            "header[int(position % width)] AS column_name",
            f"{_unquote_expr('field')} AS text",
        )
    )


def _profile_columns(csv_cells: DataFrame) -> DataFrame:
    # Group by the column name, since aggregating a string would force a sort-based aggregation of each task's cells.
    return csv_cells.groupBy("query_num", "column_no", "column_name").agg(
        *exprs(
            "max(row_no) AS row_count",
            "count_if(row_no > 0 AND text != '') AS filled_cells",
            "sum(length(text)) FILTER (WHERE row_no > 0) AS chars",
        )
    )


def export_and_verify(responses: DataFrame, export_dir: str) -> DataFrame:
    """Export the latest result of every saved query, then read the files back and profile each column.

    ``text_chars`` is set only for string columns, since other types have more than one text representation.
    """
    spark = responses.sparkSession
    scratch = ScratchSpace(spark, "csv-results")
    # Materialize the results: the export and the type check both use them, and computing them parses every stored body.
    results = scratch.save(get_latest_results(responses))
    path = export_csv(results, export_dir)
    column_key = ["query_num", "column_name"]
    column_types = (
        explode_record_fields(result_rows(results))
        .groupBy(*column_key)
        .agg(F.expr("bool_and(kind IN ('string', 'null')) AS is_text"))
    )
    with packing_small_files(spark):
        profile = (
            _profile_columns(read_csv_cells(spark, path))
            .join(column_types, column_key, "left")
            .selectExpr(
                *column_key,
                "column_no",
                "row_count",
                "filled_cells",
                "if(is_text, chars, NULL) AS text_chars",
            )
        )
        return scratch.save(profile, replacing=results)
