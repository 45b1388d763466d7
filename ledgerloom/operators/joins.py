"""Equi-joins for heavily skewed keys such as tokens, routers and exchange wallets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import order_keys_by_selectivity

SUBSCRIBERS_PER_SALT = 16
# Bloom filter size in 64-bit words (8 MiB). The false positive rate is about 0.1% at 1M keys and 6% at 10M.
SIEVE_WORDS = 1 << 20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key, using null-safe equality.

    Adaptive query execution (AQE) can split a skewed partition only if both sides come directly from a shuffle.
    A table just aggregated by ``keys`` would keep its partitioning and prevent that. The null-safe comparison
    forces a new shuffle on both sides, so skew handling still applies. There is no broadcast hint; Spark decides
    whether to broadcast ``table`` based on its size.
    """
    aliases = {key: f"_table_{key}" for key in order_keys_by_selectivity(keys)}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of ``keys``. Hashes can collide, so follow up with an exact match."""
    return f"xxhash64({', '.join(keys)})"


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose key is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    Use this to reduce the input to an exact join or aggregation. The keys must have the same types on both sides. They
    are broadcast as a Bloom filter of at most ``SIEVE_WORDS`` words, so more keys only raise the false positive rate.
    """
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )

    def add_bloom_columns(table: DataFrame) -> DataFrame:
        hashed = table.selectExpr("*", f"{key_hash(keys)} AS _hash")
        return hashed.selectExpr(
            "*", f"pmod(_hash, {SIEVE_WORDS}) AS _word", f"{bitmask} AS _bits"
        ).drop("_hash")

    bloom_filter = (
        add_bloom_columns(keys_df)
        .groupBy("_word")
        .agg(F.bit_or("_bits"))
        .toDF("_place", "_set")
    )
    might_contain = F.expr("_word = _place AND (_set & _bits) = _bits")
    return (
        add_bloom_columns(rows)
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_word", "_bits")
    )


def fan_out_join(
    rows: DataFrame, subscribers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to ``subscribers`` with per-key salting, e.g. when many requests need the same token's prices.

    A many-to-many join can produce a huge output for a key whose inputs are both small, so Spark detects no skew.
    Each key gets a number of salt buckets proportional to its subscriber count, and its rows are replicated once per
    bucket. This limits the fan-out per bucket, and keys with few subscribers are not replicated at all.
    """
    salt_counts = subscribers.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {SUBSCRIBERS_PER_SALT}) AS _slices")
    )
    salted = lookup(subscribers, salt_counts, keys).selectExpr(
        *subscribers.columns, "pmod(xxhash64(*), _slices) AS _slice"
    )
    replicated = lookup(rows, salt_counts, keys).selectExpr(
        *rows.columns, "explode(sequence(0, _slices - 1)) AS _slice"
    )
    # Force a sort-merge join; a broadcast join would leave the replicated rows in their original partitions.
    return replicated.join(
        salted.hint("merge"), [*order_keys_by_selectivity(keys), "_slice"]
    ).drop("_slice")
