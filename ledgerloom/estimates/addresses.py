"""Sketch-based estimates of distinct address counts, address overlap and heavy hitters."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.functions.periods import Frequency, period_start
from ledgerloom.onchain.activity import explode_participants
from ledgerloom.onchain.keys import CONTRACT_KEY, PAIR_KEY
from ledgerloom.onchain.trading import get_traded_pairs
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.concurrency import repartition_for_parallelism
from ledgerloom.storage.tables import SummaryTable, TableStore, partition_by_month

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
# 2^13 hashes in a theta sketch: 64 KB, exact up to that many addresses and with an error of 1.1% beyond.
THETA_PRECISION = 13
# A frequent-items sketch of this size has a maximum error of 0.03% of the total count.
MAX_TRACKED_ADDRESSES = 10_000
MERGE_GROUPS = 512

# Hash addresses first, because the sketches ignore empty strings.
_HASHED_ADDRESS = "if(address IS NULL, NULL, xxhash64(address))"


def _union_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("contract_address", "dt", "network").agg(
        F.expr("hll_union_agg(sketch, true) AS sketch")
    )


SKETCHES = SummaryTable(
    "daily_sketches",
    "network string, contract_address string, dt timestamp, sketch binary",
    partition_by_month("dt"),
    combine=_union_sketches,
)


def daily_sketches(transfers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active addresses per token and day. ``dt`` is the start of the day."""
    return (
        explode_participants(
            transfers.withColumn("dt", Frequency.DAY.truncate("block_timestamp"))
        )
        .groupBy("contract_address", "dt", "network")
        .agg(F.expr(f"hll_sketch_agg({_HASHED_ADDRESS}, {HLL_PRECISION}) AS sketch"))
    )


def merge_sketches(
    store: TableStore, transfers: DataFrame, days: Sequence[date]
) -> None:
    """Merge a batch of loaded transfers into the stored sketches. This is idempotent, as sketches ignore duplicates."""
    store.append(SKETCHES, daily_sketches(transfers))


def estimate_active_addresses(
    sketches: DataFrame, frequencies: Iterable[str]
) -> DataFrame:
    """Estimate active addresses per token and period by rolling up the daily sketches."""
    freqs = Frequency.parse_all(frequencies)
    if Frequency.HOUR in freqs:
        raise ValueError("daily sketches cannot answer for hours")
    stack_args = ", ".join(f"'{freq.value}', {freq.number_sql('dt')}" for freq in freqs)
    return (
        sketches.selectExpr(
            *CONTRACT_KEY,
            "sketch",
            f"stack({len(freqs)}, {stack_args}) AS (freq, period)",
        )
        .groupBy("contract_address", "period", "freq", "network")
        .agg(
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS active_estimate"
            )
        )
        .withColumn("dt", period_start("period", "freq"))
        .selectExpr("freq", *CONTRACT_KEY, "dt", "active_estimate")
    )


def estimate_shared_users(swaps: DataFrame, transfers: DataFrame) -> DataFrame:
    """For each traded pair, estimate how many addresses use either token (union) and both tokens (intersection)."""
    sketches = (
        explode_participants(transfers)
        .groupBy("contract_address", "network")
        .agg(F.expr(f"theta_sketch_agg({_HASHED_ADDRESS}, {THETA_PRECISION}) AS users"))
        .selectExpr("*", "theta_sketch_estimate(users) AS size")
    )

    def join_sketch_column(pairs: DataFrame, column: str, token_col: str) -> DataFrame:
        lookup_df = sketches.selectExpr(
            "network",
            f"contract_address AS {token_col}",
            f"{column} AS {token_col}_{column}",
        )
        return lookup(pairs, lookup_df, ["network", token_col], "left")

    overlap_sql = (
        "theta_sketch_estimate(theta_intersection(smaller_users, larger_users))"
    )
    return (
        repartition_for_parallelism(get_traded_pairs(swaps), "token_a", "token_b")
        .transform(join_sketch_column, "size", "token_a")
        .transform(join_sketch_column, "size", "token_b")
        .fillna(0, ["token_a_size", "token_b_size"])
        .selectExpr("*", "if(token_a_size < token_b_size, token_a, token_b) AS smaller")
        .selectExpr("*", "if(token_a_size < token_b_size, token_b, token_a) AS larger")
        # A major token appears in most pairs. Join the larger sketch last to avoid shuffling it once per pair.
        .transform(join_sketch_column, "users", "smaller")
        .transform(join_sketch_column, "users", "larger")
        .selectExpr(
            "*", f"least({overlap_sql}, token_a_size, token_b_size) AS shared_estimate"
        )
        .selectExpr(
            *PAIR_KEY,
            "token_a_size + token_b_size - shared_estimate AS union_estimate",
            "shared_estimate",
        )
    )


def find_frequent_addresses(
    transfers: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of their network's signer and callee occurrences.

    The threshold is lowered by 10% so that sketch error causes no false negatives; addresses just below ``min_share``
    may also be returned. Each task builds one sketch per network, and these are merged in a two-stage aggregation.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    max_tracked = max(MAX_TRACKED_ADDRESSES, int(50 / min_share))
    top_k = int(1.25 / min_share) + 1
    return (
        explode_participants(transfers)
        .filter("address IS NOT NULL")
        .selectExpr(
            "network",
            "address",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
        .groupBy("network", "merge_group")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(address, {max_tracked}) AS sketch",
                "count(*) AS appearances",
            )
        )
        .groupBy("network")
        .agg(
            *exprs(
                f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
                "sum(appearances) AS network_appearances",
            )
        )
        .selectExpr(
            "network",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
            "network_appearances",
        )
        .toDF("network", "address", "appearances_estimate", "network_appearances")
        .filter(
            F.col("appearances_estimate")
            >= 0.9 * min_share * F.col("network_appearances")
        )
    )
