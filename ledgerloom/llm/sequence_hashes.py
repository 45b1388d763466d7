"""Composable polynomial hashes: the fingerprint of a concatenation can be computed from those of its parts.

A fingerprint is a struct of a ``length`` and four hash lanes. Each lane evaluates the polynomial whose coefficients are
the item hashes at a random base ``B``, modulo a prime. Under the product

    (m, u) * (n, v) = (m + n, u + B^m * v)

fingerprints form a monoid, and the fingerprint of a concatenation is the product of its parts' fingerprints. All
expressions are built as Spark SQL strings.
"""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators.running import add_exclusive_prefix_sums

# Small enough that the product of two residues fits in a long.
PRIME = 2**31 - 1
_LANES = ("a", "b", "c", "d")
_ITEMS_PER_CHUNK = 4096


def _fingerprint_expr(length: str, values: Iterable[str]) -> str:
    lane_fields = ", ".join(
        f"'{lane}', {value}" for lane, value in zip(_LANES, values, strict=True)
    )
    return f"named_struct('length', {length}, {lane_fields})"


EMPTY_FINGERPRINT = _fingerprint_expr("0L", ["0L"] * len(_LANES))


def fingerprint_key_exprs(fingerprint: str, prefix: str) -> list[str]:
    """Pack the lanes into two longs, ``<prefix>_high`` and ``<prefix>_low``, which sort and join faster than a struct."""
    a, b, c, d = (f"{fingerprint}.{lane}" for lane in _LANES)
    return [
        f"shiftleft({a}, 31) + {b} AS {prefix}_high",
        f"shiftleft({c}, 31) + {d} AS {prefix}_low",
    ]


class SequenceHasher:
    """A seeded set of hash functions and polynomial bases. Use a different ``seed`` to resolve a hash collision."""

    def __init__(self, seed: int, prime: int = PRIME):
        rng = random.Random(seed)
        self._seed, self._prime = seed, prime
        self._points = {lane: rng.randrange(1, prime) for lane in _LANES}

    def of_item(self, *columns: str) -> str:
        """Return SQL for the fingerprint of a single item made up of ``columns``, which must not be null."""
        hashes = (
            f"xxhash64({self._seed}L, '{lane}', {', '.join(columns)})"
            for lane in _LANES
        )
        return _fingerprint_expr(
            "1L", (f"pmod({value}, {self._prime})" for value in hashes)
        )

    def product(self, left: str, right: str) -> str:
        """Return SQL for the fingerprint of a concatenation, given the fingerprint columns ``left`` and ``right``."""
        shifted_right = {
            lane: self._shifted(f"{right}.{lane}", lane, f"{left}.length")
            for lane in _LANES
        }
        values = (
            f"({left}.{lane} + {shifted_right[lane]}) % {self._prime}"
            for lane in _LANES
        )
        return _fingerprint_expr(f"{left}.length + {right}.length", values)

    def running_products(
        self,
        items: DataFrame,
        keys: Sequence[str],
        position_col: str,
        item_col: str,
        **extra_sums: str,
    ) -> DataFrame:
        """Add each item's exclusive (``before``) and inclusive (``through``) prefix product within its group.

        Positions must be consecutive and start at 0. Each entry of ``extra_sums`` adds an exclusive prefix sum of its
        expression in the same shuffle. Long sequences are processed in chunks, and only the per-chunk products are
        combined.
        """
        term_exprs = [
            f"{self._shifted(f'{item_col}.{lane}', lane, position_col)} AS _term_{lane}"
            for lane in _LANES
        ]
        lane_sums = {f"_sum_{lane}": f"_term_{lane}" for lane in _LANES}
        chunk_expr = f"{position_col} DIV {_ITEMS_PER_CHUNK}"
        prefix_sums = add_exclusive_prefix_sums(
            items.selectExpr("*", *term_exprs),
            keys,
            position_col,
            chunk_expr,
            lane_sums | extra_sums,
        )
        exclusive_expr = _fingerprint_expr(
            position_col, (f"{total} % {self._prime}" for total in lane_sums)
        )
        inclusive_expr = _fingerprint_expr(
            f"{position_col} + 1",
            (
                f"({total} + {term}) % {self._prime}"
                for total, term in lane_sums.items()
            ),
        )
        return prefix_sums.selectExpr(
            *items.columns,
            *extra_sums,
            f"{exclusive_expr} AS before",
            f"{inclusive_expr} AS through",
        )

    def _shifted(self, value: str, lane: str, exponent: str) -> str:
        """Return SQL for ``value * base ** exponent`` modulo the prime, using the lane's base and repeated squaring."""
        factor = f"if(getbit({exponent}, digit) = 1, {self._points[lane]}L, 1L)"
        bit_positions = f"sequence(length(bin({exponent})) - 1, 0, -1)"
        power = f"aggregate({bit_positions}, 1L, (power, digit) -> power * power % {self._prime} * {factor} % {self._prime})"
        return f"{value} * {power} % {self._prime}"
