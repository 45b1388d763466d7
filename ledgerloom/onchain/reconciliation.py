"""Reconciliation of recorded balances against transfers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.onchain.keys import HOLDING_KEY
from ledgerloom.operators.ranking import keep_latest

BLOCKS_PER_CHUNK = 16_384
TOLERANCE = 1e-6


def balance_reconciliation(
    balance_deltas: DataFrame,
    transfers: DataFrame,
    tolerance: float = TOLERANCE,
    blocks_per_stretch: int = BLOCKS_PER_CHUNK,
) -> DataFrame:
    """Count, per holding, the steps between consecutive recorded balances that do not match its transfers.

    A step is broken if the change in balance and the net amount transferred differ by more than ``tolerance``
    times the largest value involved. Exchange wallets change in nearly every block, so to avoid skew each holding
    is first reconciled in chunks of ``blocks_per_stretch`` blocks, and only the partial results are then merged.
    """
    chunked_ledger = _build_ledger(balance_deltas, transfers).selectExpr(
        "*", f"block_number DIV {blocks_per_stretch:d} AS stretch"
    )
    partial_results = _reconcile_steps(
        chunked_ledger, [*HOLDING_KEY, "stretch"], tolerance
    )
    return (
        _reconcile_steps(partial_results, HOLDING_KEY, tolerance)
        .filter("steps IS NOT NULL")
        .selectExpr(*HOLDING_KEY, "steps", "broken_steps", "first_broken_block")
    )


def _build_ledger(balance_deltas: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return one entry per holding and block, with the amounts ``received`` and ``sent`` and any recorded ``balance``."""
    entry_key = [*HOLDING_KEY, "block_number"]
    valid_balances = balance_deltas.filter(
        "contract_address IS NOT NULL AND current_bal IS NOT NULL"
    )
    balances = keep_latest(
        valid_balances, entry_key, ["inserted_at", "current_bal"], ["current_bal"]
    )
    transfer_entries = (
        transfers.filter("amount IS NOT NULL")
        .drop("amount_usd", "inserted_at")
        .distinct()
        .selectExpr(
            "*",
            "stack(2, to_address, amount, 0D, from_address, 0D, amount) AS (user_address, received, sent)",
        )
        .filter("user_address IS NOT NULL")
        .selectExpr(*entry_key, "NULL AS current_bal", "received", "sent")
    )
    return (
        balances.selectExpr("*", "0D AS received", "0D AS sent")
        .unionByName(transfer_entries)
        .groupBy(*entry_key)
        .agg(
            *exprs(
                "max(current_bal) AS balance",
                "sum(received) AS received",
                "sum(sent) AS sent",
            )
        )
        .selectExpr(
            "*",
            "bigint(NULL) AS steps",
            "bigint(NULL) AS broken_steps",
            "bigint(NULL) AS first_broken_block",
        )
    )


def _reconcile_steps(
    ledger: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Reduce each group to at most three ledger entries, which can be passed to this function again.

    The entries hold the transfers up to the first balance, the result for all steps from there to the last balance,
    and the transfers after it. A step that ends in an already reconciled entry reuses that entry's result. Each step
    sums its own transfers, because differences of running totals would lose precision after one very large transfer.
    """
    opening_expr = "if(balance IS NULL, NULL, struct(block_number, balance))"
    segments = (
        ledger.selectExpr(
            "*",
            f"last({opening_expr}, true) {over_clause(keys, 'block_number', FRAME_BEFORE_CURRENT_ROW)} AS opening",
        )
        .selectExpr(
            "*", "opening.block_number AS opened_at", "opening.balance AS earlier"
        )
        .groupBy(*keys, "opened_at", "earlier")
        .agg(
            *exprs(
                *(f"max({name}) AS {name}" for name in ("block_number", "balance")),
                *(
                    f"sum({name}) AS {name}"
                    for name in ("received", "sent", "steps", "broken_steps")
                ),
                "min(first_broken_block) AS first_broken_block",
            )
        )
    )
    mismatch_expr = f"""abs((balance - earlier) - (received - sent))
        > {float(tolerance)!r}D * greatest(abs(balance), abs(earlier), abs(received), abs(sent))"""
    return (
        segments.selectExpr(
            "*",
            f"{mismatch_expr} AS broken",
            "earlier IS NULL AS is_head",
            "balance IS NULL AS is_tail",
        )
        .groupBy(*keys, "is_head", "is_tail")
        .agg(
            *exprs(
                "max(block_number) AS block_number",
                "max_by(balance, block_number) AS balance",
                "sum(received) AS received",
                "sum(sent) AS sent",
                "sum(coalesce(steps, 1)) FILTER (WHERE broken IS NOT NULL) AS steps",
                "sum(coalesce(broken_steps, int(broken))) AS broken_steps",
                "min(if(steps IS NULL AND broken, block_number, first_broken_block)) AS first_broken_block",
            )
        )
        .drop("is_head", "is_tail")
    )
