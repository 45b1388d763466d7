"""Streaming hourly inflows and outflows per wallet, computed from the transfer and swap streams.

Hourly totals are partitioned by day, and each batch appends its deltas. Either stream may lag the other indefinitely,
so there is no cutoff for late rows. Instead, two state tables are looked up by transaction key:

- A transfer is counted unless its transaction has a swap in the same batch or in ``SWAP_TRANSACTIONS``.
- A transaction's first swap retracts any of its legs already in ``COUNTED_FLOWS`` by appending their negation.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.periods import Frequency, Span
from ledgerloom.onchain.flows import (
    explode_signed_legs,
    swap_transactions,
    filter_priced_transfers,
    without_swaps,
)
from ledgerloom.onchain.keys import TRANSACTION_KEY
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.signed_sums import (
    PARTS_TYPE,
    aggregate_sum_parts,
    to_sum_parts,
)
from ledgerloom.plans.scratch import cached
from ledgerloom.storage.tables import (
    SummaryTable,
    Table,
    TableStore,
    partition_by_day,
    partition_by_lookup_key,
)
from ledgerloom.streaming.runner import get_batch_keys, get_stream_rows, union_streams

_FLOW_KEY = ("network", "wallet", "dt", "transaction_type")
_FLOW_KEY_DDL = "network string, wallet string, dt timestamp, transaction_type string"


def _sum_flows(sum_parts: DataFrame) -> DataFrame:
    return aggregate_sum_parts(
        sum_parts, _FLOW_KEY, count="transfers", total="amount_usd"
    )


SWAP_TRANSACTIONS = Table(
    "swapped",
    "network string, tx_hash string",
    partition_by_lookup_key(*TRANSACTION_KEY),
)
COUNTED_FLOWS = Table(
    "counted",
    f"tx_hash string, {_FLOW_KEY_DDL}, amount_usd double",
    partition_by_lookup_key(*TRANSACTION_KEY),
)
HOURLY_FLOWS = SummaryTable(
    "hourly_flows",
    f"{_FLOW_KEY_DDL}, transfers bigint, amount_usd double, parts {PARTS_TYPE}",
    partition_by_day("dt"),
    combine=lambda totals: _sum_flows(totals.selectExpr(*_FLOW_KEY, "inline(parts)")),
)


def build_flow_stream(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Union the signed legs of priced transfers and the transaction keys of swaps into one stream."""
    legs = explode_signed_legs(
        filter_priced_transfers(transfers).withColumn(
            "dt", Frequency.HOUR.truncate("block_timestamp")
        )
    )
    return union_streams(
        legs=legs.selectExpr("tx_hash", *_FLOW_KEY, "signed_usd AS amount_usd"),
        swaps=swaps.selectExpr(*TRANSACTION_KEY),
    )


def update_wallet_flows(store: TableStore, batch: DataFrame) -> None:
    """Append a micro-batch's hourly flows and retract those matching its swaps, without reading existing totals."""
    swaps = get_stream_rows(batch, "swaps")
    legs = get_stream_rows(batch, "legs")
    transaction_keys = get_batch_keys(batch, TRANSACTION_KEY).filter(
        "tx_hash IS NOT NULL"
    )
    # A single lookup serves both streams and returns at most one row per transaction in the batch.
    with cached(store.search(SWAP_TRANSACTIONS, transaction_keys)) as existing_swaps:
        new_swaps, _ = store.append(
            SWAP_TRANSACTIONS,
            lookup(
                swap_transactions(swaps), existing_swaps, TRANSACTION_KEY, "left_anti"
            ),
        )
        retracted_legs = store.search(COUNTED_FLOWS, new_swaps)
        new_legs, _ = store.append(
            COUNTED_FLOWS, without_swaps(legs, swaps.unionByName(existing_swaps))
        )
    deltas = new_legs.selectExpr("*", "1 AS direction").union(
        retracted_legs.selectExpr("*", "-1")
    )
    store.append(
        HOURLY_FLOWS,
        _sum_flows(to_sum_parts(deltas, _FLOW_KEY, "amount_usd", "direction")),
    )


def hourly_flows(store: TableStore, span: Span | None = None) -> DataFrame:
    """Read the flows per wallet, hour and direction. If given, ``span`` filters rows and prunes daily partitions."""
    if span is None:
        return store.read(HOURLY_FLOWS).drop("parts")
    days = [day for day in store.partitions(HOURLY_FLOWS) if span.touches(day)]
    return store.read(HOURLY_FLOWS, days).filter(span.covers("dt")).drop("parts")
