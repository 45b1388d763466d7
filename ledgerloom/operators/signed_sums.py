"""Sums of doubles that support exact retraction of terms.

In floating point, ``0.1 + 1e30 - 1e30`` is 0, so a stored total cannot be corrected by adding a negated term. Instead,
terms are bucketed by magnitude into 40-bit bands, and each band is summed exactly as a decimal. A total is stored as a
short array of partial sums (``parts``), usually just one: a single band covers a tenth of a cent to a billion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs

_UNITS_TYPE = "decimal(38, 20)"
PARTS_TYPE = f"array<struct<band int, terms bigint, units {_UNITS_TYPE}>>"
_BAND_BITS = 40
# Band 0 starts at 2^-_FRACTION_BITS, where 20 decimal places still preserve the full precision of a double.
_FRACTION_BITS = 10
# The scale factor of any lower band would underflow a double.
_LOWEST_BAND = -26
_SCALE_TEMPLATE = f"pow(2, {_BAND_BITS} * {{}})"


def to_sum_parts(
    df: DataFrame, keys: Sequence[str], value: str, sign: str
) -> DataFrame:
    """Convert each finite ``value`` to a partial sum for its group. A ``sign`` of 1 adds it and -1 retracts it."""
    band_expr = f"greatest(int(floor((coalesce(log2(abs({value})), 0) + {_FRACTION_BITS}) / {_BAND_BITS})), {_LOWEST_BAND})"
    units_expr = f"CAST({sign} * {value} / {_SCALE_TEMPLATE.format('band')} AS {_UNITS_TYPE}) AS units"
    return df.withColumn("band", F.expr(band_expr)).selectExpr(
        *keys, "band", f"bigint({sign}) AS terms", units_expr
    )


def aggregate_sum_parts(
    parts: DataFrame, keys: Sequence[str], count: str, total: str
) -> DataFrame:
    """Aggregate partial sums per group into a term ``count``, a ``total`` and ``parts`` that can be re-aggregated.

    Groups whose terms have all been retracted are dropped.
    """
    total_expr = f"aggregate(parts, 0D, (so_far, part) -> so_far + double(part.units) * {_SCALE_TEMPLATE.format('part.band')})"
    return (
        parts.groupBy(*keys, "band")
        .agg(*exprs("sum(terms) AS terms", "sum(units) AS units"))
        .filter("terms != 0 OR units != 0")
        .groupBy(*keys)
        .agg(
            *exprs(
                f"sum(terms) AS {count}",
                "sort_array(collect_list(struct(band, terms, units))) AS parts",
            )
        )
        .selectExpr(*keys, count, f"{total_expr} AS {total}", "parts")
    )
