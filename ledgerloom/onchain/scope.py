"""Token and period filters for gap-filled token reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import ALL_TIME, Span, TimeRange
from ledgerloom.operators.filters import Addresses, filter_by_network, filter_by_address


def required_time_range(
    span: Span, network: str | None, tokens: Addresses | None
) -> TimeRange:
    """Return the input range ``filter_facts_to_span`` needs: the span if network and tokens are given, else all history."""
    return ALL_TIME if network is None or tokens is None else span.times()


def filter_facts_to_span(
    facts: DataFrame,
    token_column: str,
    span: Span,
    network: str | None,
    tokens: list[str] | None,
) -> DataFrame:
    """Filter facts to the selected tokens and ``span``, and add a ``period`` column.

    A token with no activity in the span still needs zero-filled rows, so it gets a placeholder row one period past
    the end. Placeholders come from ``tokens`` if both it and ``network`` are given, and otherwise from the facts
    outside the span, of which only the key columns are read.
    """
    facts = filter_by_address(filter_by_network(facts, network), tokens, token_column)
    in_span = span.covers("block_timestamp")
    if network is not None and tokens:
        placeholder_keys = facts.sparkSession.range(1, numPartitions=1).select(
            F.lit(network), F.explode(F.lit(tokens))
        )
    else:
        placeholder_keys = facts.filter(~in_span).selectExpr("network", token_column)
    placeholders = placeholder_keys.toDF("network", token_column).selectExpr(
        "*", f"{span.last + 1}L AS period"
    )
    span_facts = facts.filter(in_span).withColumn(
        "period", span.frequency.number("block_timestamp")
    )
    return span_facts.unionByName(placeholders, allowMissingColumns=True)
