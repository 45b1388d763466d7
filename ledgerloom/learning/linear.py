"""Scoring fitted linear models with SQL expressions."""

from collections.abc import Iterable, Sequence

# Task completion order affects the low-order bits of fitted coefficients. Rounding keeps reruns reproducible.
_DECIMALS = 6


def linear_sql(
    features: Sequence[str], coefficients: Iterable[float], intercept: float = 0.0
) -> str:
    """Return the SQL expression for ``intercept + dot(coefficients, features)``."""
    terms = [
        f"{weight:.{_DECIMALS}f}D * {feature}"
        for feature, weight in zip(features, coefficients)
    ]
    return " + ".join([f"{intercept:.{_DECIMALS}f}D", *terms])
