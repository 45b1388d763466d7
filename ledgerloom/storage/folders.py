"""Encode free-text keys as partition directory names."""

from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The encoded partition value of the directory that a row was read from.
PARTITION_VALUE_SQL = "split_part(split_part(_metadata.file_path, '/', -2), '=', 2)"


def encode_partition_value(key: Column) -> Column:
    """URL-encode a key for any file system, using ``~`` as the escape character. An empty key becomes ``~``."""
    encoded = F.translate(F.regexp_replace(F.url_encode(key), r"\*", "%2A"), "%", "~")
    return F.regexp_replace(encoded, "^$", "~")


def encode_partition_literal(key: str) -> str:
    """Encode a Python string the same way as ``encode_partition_value``."""
    return quote_plus(key).replace("~", "%7E").replace("%", "~") or "~"


def decode_partition_value(encoded_sql: str) -> Column:
    """Decode the output of ``encode_partition_value`` back to the original key."""
    return F.expr(
        f"url_decode(replace(if({encoded_sql} = '~', '', {encoded_sql}), '~', '%'))"
    )


def write_partitioned_text(lines_df: DataFrame, key: str, path: str) -> None:
    """Write a text column to ``<path>/<key>=<encoded value>/``. Large partitions are split into multiple files."""
    lines_df.withColumn(key, encode_partition_value(F.col(key))).hint(
        "rebalance", key
    ).write.partitionBy(key).text(path)
