"""Helpers for building columns from Spark SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [F.expr(expression) for expression in expressions]


def quote_identifier(name: str) -> str:
    """Quote a field name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def order_keys_by_selectivity(keys: Sequence[str]) -> list[str]:
    """Move the low-cardinality ``network`` key last, since sorting is fastest when the first key rarely ties."""
    return sorted(keys, key=lambda key: key == "network")


def over_clause(
    keys: Sequence[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window partitioned by ``keys``."""
    partition_clause = (
        f"PARTITION BY {', '.join(order_keys_by_selectivity(keys))}" if keys else ""
    )
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
