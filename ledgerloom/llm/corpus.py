"""DataFrame transformations shared by the corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)

# SQL expressions over the output of ``wrap_documents``. Null text is treated as an empty string.
TEXT = "coalesce(CAST(document.text AS STRING), '')"
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"
VALID_TEXT = f"make_valid_utf8({TEXT})"
# Document IDs may be null or duplicated, so results are joined back on a digest of the text.
TEXT_DIGEST = f"unhex(sha2({TEXT_BYTES}, 256))"

SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"
SPANS_OR_EMPTY = f"coalesce(spans, CAST(array() AS {SPANS_TYPE}))"
SPANS_LENGTH = "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full input row, nested in a ``document`` struct to avoid column name collisions."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "struct(*) AS document")


def distinct_texts(wrapped_docs: DataFrame) -> DataFrame:
    """Deduplicate ``wrap_documents`` output by text, returning each text's bytes, digest, row count and minimum ID.

    ``text_id`` is a compact, non-deterministic surrogate key, so materialize the result before using it.
    """
    return (
        wrapped_docs.selectExpr(
            "doc_id", f"{TEXT_DIGEST} AS digest", f"{TEXT_BYTES} AS text"
        )
        .groupBy("digest")
        .agg(
            *exprs(
                "first(text) AS text", "count(*) AS copies", "min(doc_id) AS first_id"
            )
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def merge_spans(ranges: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges into a sorted ``spans`` array for each ``key_col`` value."""
    prev_max_stop = (
        f"max(stop) {over_clause([key_col], 'start', FRAME_BEFORE_CURRENT_ROW)}"
    )
    return (
        ranges.selectExpr(
            key_col,
            "start",
            "stop",
            f"if(start <= {prev_max_stop}, NULL, start) AS opening",
        )
        .selectExpr(
            key_col,
            f"max(opening) {over_clause([key_col], 'start', FRAME_THROUGH_CURRENT_ROW)} AS opening",
            "stop",
        )
        .groupBy(key_col, "opening")
        .agg(F.expr("max(stop) AS stop"))
        .groupBy(key_col)
        .agg(
            F.expr("sort_array(collect_list(struct(opening AS start, stop))) AS spans")
        )
    )
