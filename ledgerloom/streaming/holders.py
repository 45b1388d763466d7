"""Streaming USD portfolio value per holder, computed from the balance change and price streams.

Balances are stored twice, bucketed by holder and by token. A price update looks up the token's holders, then their
other holdings, then the prices of those holdings. Each lookup scans only the buckets containing its keys.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import exprs
from ledgerloom.onchain.keys import CONTRACT_KEY, HOLDER_KEY
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import cached
from ledgerloom.storage.merge import KeyedTable, in_force, upsert
from ledgerloom.storage.tables import (
    TableStore,
    partition_by_hash,
    partition_by_lookup_key,
)
from ledgerloom.streaming.runner import get_stream_rows, union_streams

BALANCES = KeyedTable(
    "balances",
    """network string, user_address string, contract_address string, block_number bigint, inserted_at timestamp,
        current_bal double""",
    partition_by_lookup_key(*HOLDER_KEY),
    key=("user_address", "contract_address", "network"),
    precedence="block_number DESC, inserted_at DESC, current_bal DESC",
)
BALANCES_BY_TOKEN = replace(
    BALANCES,
    name="balances_by_token",
    partitioner=partition_by_lookup_key(*CONTRACT_KEY),
)
PRICES = KeyedTable(
    "prices",
    "network string, contract_address string, price_hour timestamp, inserted_at timestamp, price double",
    partition_by_lookup_key(*CONTRACT_KEY),
    key=("contract_address", "network"),
    precedence="price_hour DESC, inserted_at DESC, price DESC",
)
HOLDER_VALUES = KeyedTable(
    "holder_values",
    """network string, user_address string, holdings bigint, unpriced_holdings bigint, value_usd double,
        block_number bigint, revision bigint""",
    partition_by_hash(*HOLDER_KEY),
    key=HOLDER_KEY,
    precedence="revision DESC",
)


def build_holder_stream(balance_deltas: DataFrame, prices: DataFrame) -> DataFrame:
    """Union non-null balances and positive token prices into one stream."""
    valid_prices = prices.filter("price > 0 AND token_address IS NOT NULL")
    return union_streams(
        balances=balance_deltas.filter("current_bal IS NOT NULL").selectExpr(
            *BALANCES.columns()
        ),
        prices=valid_prices.withColumnRenamed(
            "token_address", "contract_address"
        ).selectExpr(*PRICES.columns()),
    )


def update_holder_values(store: TableStore, batch: DataFrame) -> None:
    """Upsert a micro-batch's balances and prices, and recompute the value of each affected holder.

    Writes are append-only. Stale prices are ignored, unchanged prices trigger no recomputation, and an address that
    has sold its entire balance of a token no longer counts as a holder of it.
    """
    with cached(
        _upsert_prices(store, get_stream_rows(batch, "prices"))
    ) as changed_prices:
        repriced_balances = in_force(store, BALANCES_BY_TOKEN, changed_prices).filter(
            "current_bal > 0"
        )
        changed_balances, changed_partitions = upsert(
            store, BALANCES, get_stream_rows(batch, "balances")
        )
        if changed_partitions:
            store.append(
                BALANCES_BY_TOKEN,
                changed_balances.filter("contract_address IS NOT NULL"),
            )
        with cached(
            repriced_balances.union(changed_balances).selectExpr(*HOLDER_KEY)
        ) as affected_holders:
            _recompute_holder_values(store, affected_holders)


def _upsert_prices(store: TableStore, incoming_prices: DataFrame) -> DataFrame:
    """Store the prices that supersede the current ones, and return the tokens whose price changed."""
    existing_prices = in_force(store, PRICES, incoming_prices)
    upserted_prices, _ = store.append(
        PRICES,
        PRICES.fold(existing_prices.union(incoming_prices)).subtract(existing_prices),
    )
    return upserted_prices.selectExpr(*CONTRACT_KEY, "price").subtract(
        existing_prices.selectExpr(*CONTRACT_KEY, "price")
    )


def _recompute_holder_values(store: TableStore, holders: DataFrame) -> None:
    store.progress["revision"] = store.progress.get("revision", 0) + 1
    with cached(in_force(store, BALANCES, holders)) as holdings:
        latest_prices = in_force(
            store, PRICES, holdings.filter("current_bal > 0")
        ).selectExpr(*CONTRACT_KEY, "price")
        holder_values = (
            lookup(holdings, latest_prices, CONTRACT_KEY, "left")
            .groupBy(*HOLDER_KEY)
            .agg(
                *exprs(
                    "count_if(current_bal > 0) AS holdings",
                    "count_if(current_bal > 0 AND price IS NULL) AS unpriced_holdings",
                    "coalesce(sum(current_bal * price) FILTER (WHERE current_bal > 0), 0) AS value_usd",
                    "max(block_number) AS block_number",
                )
            )
        )
        store.append(
            HOLDER_VALUES,
            holder_values.selectExpr("*", f"{store.progress['revision']}L AS revision"),
        )
