"""Detection of sandwich attacks, in which an attacker trades before and after a swap to profit from its price impact.

Swaps are grouped by block, pool and trade direction. A *sandwich* of a swap has two legs, both by one other trader:
an earlier swap in the same direction (the *front-run*) and a later swap in the opposite direction (the *back-run*).
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.operators.intervals import cell_index_expr, explode_cells
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace

_POOL_BLOCK_KEY = ("network", "block_number", "pool_address")
_DIRECTION_KEY = (*_POOL_BLOCK_KEY, "token_in", "token_out")
_CELL_KEY = (*_DIRECTION_KEY, "level", "cell")
_SANDWICH_COLUMNS = ("attacker", "front_tx_index", "back_tx_index", "attacker_net")
_TIGHTEST_FIRST_ORDER = "-bigint(front_tx_index), back_tx_index, attacker"


def _get_candidate_legs(swaps: DataFrame) -> DataFrame:
    """Return the cheapest ``front`` and highest-paying ``back`` leg per direction, trader and ``tx_index``, or null if none."""
    legs_expr = """stack(2, true, token_in, token_out, amount_in, false, token_out, token_in, amount_out)
        AS (is_front, token_in, token_out, amount)"""
    return (
        swaps.selectExpr(
            *_POOL_BLOCK_KEY, "origin_from_address AS attacker", "tx_index", legs_expr
        )
        .groupBy(*_DIRECTION_KEY, "attacker", "tx_index")
        .agg(
            *exprs(
                "if(any(is_front), struct(tx_index, min(if(is_front, amount, NULL)) AS amount), NULL) AS front",
                "if(every(is_front), NULL, struct(tx_index, max(if(is_front, NULL, amount)) AS amount)) AS back",
            )
        )
    )


def _build_sandwich_intervals(swaps: DataFrame) -> DataFrame:
    """Return the ``tx_index`` intervals, ``low`` through ``high``, over which a trader's tightest sandwich is constant.

    Within a direction, a trader's intervals are disjoint: one for each of their transactions and one for the gap after it.
    """
    preceding_window = over_clause(
        [*_DIRECTION_KEY, "attacker"], "tx_index", FRAME_BEFORE_CURRENT_ROW
    )
    following_window = over_clause(
        [*_DIRECTION_KEY, "attacker"], "tx_index DESC", FRAME_BEFORE_CURRENT_ROW
    )
    intervals_expr = """stack(2,
        bigint(tx_index), bigint(tx_index), earlier_front,
        tx_index + 1L, next_index - 1L, coalesce(front, earlier_front)) AS (low, high, opening)"""
    return (
        _get_candidate_legs(swaps)
        .selectExpr(
            "*",
            f"last(front, true) {preceding_window} AS earlier_front",
            f"last(back, true) {following_window} AS closing",
            f"last(tx_index) {following_window} AS next_index",
        )
        .selectExpr("*", intervals_expr)
        .filter("opening IS NOT NULL AND closing IS NOT NULL AND low <= high")
        .selectExpr(
            *_DIRECTION_KEY,
            "low",
            "high",
            "attacker",
            "opening.tx_index AS front_tx_index",
            "closing.tx_index AS back_tx_index",
            "closing.amount - opening.amount AS attacker_net",
        )
    )


def _rank_sandwiches_per_cell(intervals: DataFrame) -> DataFrame:
    """Return each cell's ``traders`` count and its two tightest sandwiches, since at most one can be the victim's own."""
    return (
        explode_cells(intervals, "low", "high")
        .selectExpr(
            *_CELL_KEY,
            *_SANDWICH_COLUMNS,
            f"row_number() {over_clause(_CELL_KEY, _TIGHTEST_FIRST_ORDER)} AS rank",
            f"count(*) {over_clause(_CELL_KEY)} AS traders",
        )
        .filter("rank <= 2")
    )


def sandwich_attacks(ordered_swaps: DataFrame) -> DataFrame:
    """Return each sandwiched swap with its tightest sandwich and the number of ``attackers`` that sandwich it.

    The tightest sandwich has the latest front-run, then the earliest back-run, the lowest attacker address and the highest
    ``attacker_net`` (back-run proceeds minus front-run cost). Amounts do not affect whether a swap counts as sandwiched.
    Re-ingested swaps are deduplicated, and swaps without a ``tx_index``, a trader or two different tokens are ignored.

    The cost is O(n log m) for n swaps in a block of m transactions, even if all its traders sandwich one another.
    """
    swaps = ordered_swaps.filter(
        "tx_index IS NOT NULL AND origin_from_address IS NOT NULL AND token_in != token_out"
    )
    scratch = ScratchSpace(swaps.sparkSession, "sandwiches")
    intervals = scratch.save(_build_sandwich_intervals(swaps))
    cells = scratch.save(_rank_sandwiches_per_cell(intervals))
    victims = swaps.drop("inserted_at").withColumnRenamed(
        "origin_from_address", "victim"
    )
    self_sandwiches = intervals.selectExpr(
        *_DIRECTION_KEY, "attacker AS victim", "low AS tx_index", "1 AS own"
    )
    tightest_expr = f"min_by(struct({', '.join(_SANDWICH_COLUMNS)}), struct({_TIGHTEST_FIRST_ORDER})) FILTER (WHERE attacker != victim)"
    return (
        victims.join(
            cells.select(*_DIRECTION_KEY, "level").distinct(), list(_DIRECTION_KEY)
        )
        .selectExpr("*", f"{cell_index_expr('tx_index')} AS cell")
        .join(cells, list(_CELL_KEY))
        .distinct()
        .groupBy(*victims.columns)
        .agg(
            *exprs(
                f"{tightest_expr} AS wrap",
                "sum(traders) FILTER (WHERE rank = 1) AS traders",
            )
        )
        .filter("wrap IS NOT NULL")
        .transform(
            lookup, self_sandwiches, [*_DIRECTION_KEY, "victim", "tx_index"], "left"
        )
        .selectExpr(
            *_POOL_BLOCK_KEY,
            *(
                "swap_id",
                "tx_hash",
                "tx_index",
                "event_index",
                "token_in",
                "token_out",
                "victim",
            ),
            "wrap.*",
            "traders - coalesce(own, 0) AS attackers",
        )
    )
