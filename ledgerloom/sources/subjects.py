"""Address filters that restrict input tables to the tokens, wallets, pools or traders a report covers.

A job passes its filter to every read. Tables with matching address columns are filtered directly on those columns, so
predicate pushdown can skip Parquet row groups. Other tables stay unfiltered: a wallet's flows depend on all swaps.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.operators.filters import (
    Addresses,
    normalize_addresses,
    filter_by_address,
)

_SWAPS = ("dex_swaps", "ordered_swaps")
_BALANCES = ("balance_deltas", "current_balances")
_HOLDER_COLUMNS = dict.fromkeys(_BALANCES, ("user_address",))
_TOKEN_COLUMNS = {
    **dict.fromkeys(("token_transfers", *_BALANCES), ("contract_address",)),
    **dict.fromkeys(_SWAPS, ("token_in", "token_out")),
    "prices_hourly": ("token_address",),
}


class AddressFilter(NamedTuple):
    """The ``addresses`` to keep (None for all) and the ``columns`` to match them against in each table."""

    addresses: list[str] | None
    columns: Mapping[str, tuple[str, ...]]

    def in_table(self, table_name: str, df: DataFrame) -> DataFrame:
        """Filter an input table by address. Tables without configured address columns are returned unchanged."""
        return (
            filter_by_address(df, self.addresses, *self.columns[table_name])
            if table_name in self.columns
            else df
        )

    def without_counterparts(self, report_df: DataFrame, column: str) -> DataFrame:
        """Drop report rows for swap or transfer counterparties, whose data is incomplete after filtering."""
        return filter_by_address(report_df, self.addresses, column)


ALL_ADDRESSES = AddressFilter(None, {})


def build_token_filter(addresses: Addresses | None) -> AddressFilter:
    """Build a filter for token contracts, matching their transfers, swaps in either direction, prices and balances."""
    return AddressFilter(normalize_addresses(addresses), _TOKEN_COLUMNS)


def build_wallet_filter(addresses: Addresses | None) -> AddressFilter:
    """Build a filter for wallets, matching their balances and their sent or received transfers."""
    return AddressFilter(
        normalize_addresses(addresses),
        _HOLDER_COLUMNS | {"token_transfers": ("from_address", "to_address")},
    )


def build_pool_filter(addresses: Addresses | None) -> AddressFilter:
    """Build a filter for liquidity pools, matching their balances and swaps."""
    return AddressFilter(
        normalize_addresses(addresses),
        _HOLDER_COLUMNS | dict.fromkeys(_SWAPS, ("pool_address",)),
    )


def build_trader_filter(addresses: Addresses | None) -> AddressFilter:
    """Build a filter for transaction signers, matching their swaps."""
    return AddressFilter(
        normalize_addresses(addresses), dict.fromkeys(_SWAPS, ("origin_from_address",))
    )
