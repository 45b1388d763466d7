"""Order size quantiles, which describe the distribution better than a mean skewed by a few very large orders."""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import exprs
from ledgerloom.onchain.keys import TOKEN_KEY
from ledgerloom.onchain.trading import orders


def order_size_quantiles(swaps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 order sizes per token and side, with a rank error of at most ``1 / accuracy``."""
    return (
        orders(swaps)
        .filter("amount IS NOT NULL")
        .groupBy("token_address", "network", "side")
        .agg(
            *exprs(
                "count(*) AS orders",
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {accuracy:d}) AS sizes",
            )
        )
        .selectExpr(
            *TOKEN_KEY,
            "side",
            "orders",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )
