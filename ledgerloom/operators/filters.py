"""Optional network and address filters. Passing ``None`` disables a filter."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Addresses = str | Iterable[str]


def normalize_addresses(addresses: Addresses | None) -> list[str] | None:
    """Lowercase one or more addresses to match their stored form, then deduplicate and sort them."""
    if addresses is None:
        return None
    return sorted(
        {
            address.lower()
            for address in ([addresses] if isinstance(addresses, str) else addresses)
        }
    )


def filter_by_network(df: DataFrame, network: str | None) -> DataFrame:
    """Return the rows for the given network."""
    return df if network is None else df.filter(F.col("network") == network)


def filter_by_address(
    df: DataFrame, addresses: Addresses | None, *columns: str
) -> DataFrame:
    """Return the rows where any of ``columns`` matches one of ``addresses``. An empty list matches no rows.

    Only ``addresses`` is lowercased. The columns are compared as is to allow predicate pushdown.
    """
    normalized_addresses = normalize_addresses(addresses)
    if normalized_addresses is None:
        return df
    condition: Column = F.lit(False)
    for column in columns:
        condition = condition | F.col(column).isin(normalized_addresses)
    return df.filter(condition)
