"""Detect possible wash trading: transfers that return a token to its sender, directly or through a third address.

Temporal cycles of flows can far outnumber the flows themselves, so they are never enumerated.

1. Flows are aggregated into *edges* between addresses, and cycles of two or three edges are found ignoring time order.
   A first pass does this on hashed addresses, so full rows are shuffled only for flows that may be on a cycle.
2. Within a cycle, the fastest temporal cycle through a flow uses the next flow on each downstream edge, or the previous
   flow on each upstream edge. Two as-of lookups in each direction are therefore enough.
3. An edge between two exchanges may form a triangle with each of their customers. Such a *hot* edge (``is_busy``) is
   searched only from its first flow after each customer flow, and the result is propagated to subsequent flows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.graphs.edges import IS_HOLDER_TRANSFER
from ledgerloom.onchain.flows import exclude_swap_transfers
from ledgerloom.onchain.keys import CONTRACT_KEY
from ledgerloom.operators.events import add_next_event
from ledgerloom.operators.intervals import cell_index_expr, explode_cells
from ledgerloom.operators.joins import fan_out_join, key_hash, lookup, prefilter_by_keys
from ledgerloom.plans.scratch import ScratchSpace

MAX_CYCLE_HOURS = 168
# A triangle's edge is hot above this multiple of the other two edges' flow count, roughly where propagation breaks even.
HOT_EDGE_RATIO = 64
_FLOW_COLUMNS = (
    *CONTRACT_KEY,
    "tx_hash",
    "event_index",
    "block_timestamp",
    "from_address",
    "to_address",
    "amount",
)
_EDGE_KEY = ("from_address", "to_address", *CONTRACT_KEY)
# An edge's position in a cycle of `length` edges.
_CYCLE_POSITION_COLUMNS = ("edge", "ahead", "behind", "length", "is_busy")
# Timestamps are epoch microseconds, negated for backward searches, and grouped into buckets of about an hour.
_TIME_BUCKET = "shiftright(t, 32)"


def circular_transfers(
    transfers: DataFrame,
    swaps: DataFrame,
    hours: int = MAX_CYCLE_HOURS,
    busy_ratio: int = HOT_EDGE_RATIO,
) -> DataFrame:
    """Return each distinct flow on a temporal cycle, with its minimum ``circle_length`` and ``return_seconds``.

    A flow is a non-swap transfer of a positive amount between two holders. A temporal cycle is a chain of two or three
    flows of one token, with strictly increasing timestamps, that returns to the first sender within ``hours``.
    Amounts need not match. ``busy_ratio`` affects only performance, never the result.
    """
    if busy_ratio < 1:
        raise ValueError(
            "only the largest edge of a triangle can be busy, so the ratio must be at least 1"
        )
    scratch = ScratchSpace(transfers.sparkSession, "circles")
    max_micros = hours * 3_600_000_000
    candidates = _find_candidate_transfers(
        transfers.filter(f"amount > 0 AND {IS_HOLDER_TRANSFER}"),
        swaps,
        max_micros,
        scratch,
    )
    non_swaps = exclude_swap_transfers(candidates, swaps)
    flows = scratch.save(
        non_swaps.select(*_FLOW_COLUMNS)
        .distinct()
        .selectExpr("*", "unix_micros(block_timestamp) AS at")
    )
    edges = scratch.save(
        _aggregate_edges(flows, _EDGE_KEY).withColumn(
            "edge", F.monotonically_increasing_id()
        )
    )
    positions = scratch.save(
        _get_cycle_positions(edges, max_micros, busy_ratio, scratch)
    )
    cycle_edges = lookup(
        edges.select(*_EDGE_KEY, "edge"),
        positions.select("edge").distinct(),
        ["edge"],
        "left_semi",
    )
    flows = scratch.save(lookup(flows, cycle_edges, _EDGE_KEY), replacing=flows)
    edge_times = flows.select("edge", "at").distinct()
    results = scratch.save(
        _search_temporal_cycles(
            _get_search_starts(edge_times, positions, scratch),
            edge_times,
            max_micros,
            scratch,
        )
    )

    cycle_stats = (
        results.filter("NOT is_busy")
        .unionByName(
            _propagate_hot_edge_results(
                results.filter("is_busy"), edge_times, max_micros
            ),
            allowMissingColumns=True,
        )
        .selectExpr("*", "least(finish - at, at - origin, around) AS duration")
        .filter(f"duration <= {max_micros}")
        .groupBy("edge", "at")
        .agg(
            *exprs(
                "min(length) AS circle_length",
                "min(duration) DIV 1000000 AS return_seconds",
            )
        )
    )
    return lookup(flows, cycle_stats, ["edge", "at"]).drop("edge", "at")


def _aggregate_edges(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return flows.groupBy(*keys).agg(
        *exprs("count(*) AS size", "min(at) AS first", "max(at) AS last")
    )


def _find_candidate_transfers(
    transfers: DataFrame, swaps: DataFrame, max_micros: int, scratch: ScratchSpace
) -> DataFrame:
    """Prefilter ``transfers`` to a superset of those on the edges of a cycle.

    Hash collisions merge addresses but cause no false negatives: a cycle's edges stay on a cycle or become self-loops.
    """
    endpoints = ["from_address", "to_address"]
    hashed = transfers.selectExpr(
        "*", *(f"{key_hash([*CONTRACT_KEY, col])} AS {col}_hash" for col in endpoints)
    )
    flows = exclude_swap_transfers(hashed, swaps).selectExpr(
        *(f"{col}_hash AS {col}" for col in endpoints),
        "unix_micros(block_timestamp) AS at",
    )
    edges = scratch.save(_aggregate_edges(flows, endpoints).drop("size"))
    keyed_edges = edges.selectExpr("*", f"{key_hash(endpoints)} AS edge")
    cycle_edges = _find_cycles(
        keyed_edges, [], "edge, first, last", max_micros, scratch
    ).selectExpr("explode(cycle.edge) AS edge")
    self_loops = keyed_edges.filter("from_address = to_address").select("edge")
    candidate_edges = scratch.save(
        cycle_edges.union(self_loops).distinct(), replacing=edges
    )
    return prefilter_by_keys(
        hashed.selectExpr(
            "*", f"{key_hash([f'{col}_hash' for col in endpoints])} AS edge"
        ),
        candidate_edges,
        ["edge"],
    )


def _find_cycles(
    edges: DataFrame,
    scope: Sequence[str],
    fields: str,
    max_micros: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find each ``cycle`` of two or three edges with equal ``scope`` columns, as an array of the edges' ``fields``.

    Triangles are enumerated only from their lowest-degree vertex, which avoids self-joining the edges of a hub.
    """
    endpoints = edges.selectExpr(
        *scope, "explode(array(from_address, to_address)) AS address"
    )
    degrees = endpoints.groupBy("address", *scope).agg(
        F.expr("struct(count(*) AS edges, address) AS rank")
    )
    for address_col, rank_col in (("from_address", "source"), ("to_address", "target")):
        edges = lookup(
            edges, degrees.toDF(address_col, *scope, rank_col), [address_col, *scope]
        )
    ranked_edges = scratch.save(
        edges.selectExpr(*scope, "source", "target", f"struct({fields}) AS arc")
    )

    def alias_edges(source_col: str, target_col: str, edge_col: str) -> DataFrame:
        return ranked_edges.toDF(*scope, source_col, target_col, edge_col)

    out_edges = alias_edges("apex", "second", "a").filter("apex < second")
    two_cycles = out_edges.join(
        alias_edges("second", "apex", "b"), ["apex", "second", *scope]
    )
    triangles = (
        out_edges.join(
            alias_edges("third", "apex", "c").filter("apex < third"), ["apex", *scope]
        )
        .filter(f"greatest(a.first, c.first) - least(a.last, c.last) <= {max_micros}")
        .join(alias_edges("second", "third", "b"), ["second", "third", *scope])
        .selectExpr("array(a, b, c)")
    )
    return two_cycles.selectExpr("array(a, b) AS cycle").union(triangles)


def _get_cycle_positions(
    edges: DataFrame, max_micros: int, busy_ratio: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``_CYCLE_POSITION_COLUMNS`` per edge and cycle, with its ``first`` timestamp and hot-neighbour flags."""
    edge_cols = ("own", "next", "previous")
    total_size = "own.size + next.size + previous.size"
    is_hot_exprs = [
        f"length = 3 AND {col}.size > {busy_ratio:d} * ({total_size} - {col}.size)"
        for col in edge_cols
    ]
    return (
        _find_cycles(
            edges, CONTRACT_KEY, "edge, size, first, last", max_micros, scratch
        )
        .selectExpr(
            "cycle", "size(cycle) AS length", "posexplode(cycle) AS (turn, own)"
        )
        .selectExpr(
            "*",
            "cycle[(turn + 1) % length] AS next",
            "cycle[pmod(turn - 1, length)] AS previous",
        )
        .selectExpr(
            "own.edge",
            "next.edge",
            "previous.edge",
            "length",
            *is_hot_exprs,
            "own.first",
        )
        .toDF(*_CYCLE_POSITION_COLUMNS, "is_busy_ahead", "is_busy_behind", "first")
    )


def _get_search_starts(
    edge_times: DataFrame, positions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each position's start times (``at``): all flow times, or on a hot edge only where the result can change."""
    regular_starts = scratch.save(
        fan_out_join(edge_times, positions.filter("NOT is_busy"), ["edge"])
    )
    change_points = (
        positions.filter("is_busy")
        .selectExpr(*_CYCLE_POSITION_COLUMNS, "first - 1 AS t")
        .union(
            regular_starts.filter("is_busy_ahead").selectExpr(
                "ahead", "behind", "edge", "length", "true", "at"
            )
        )
        .union(
            regular_starts.filter("is_busy_behind").selectExpr(
                "behind", "edge", "ahead", "length", "true", "at - 1"
            )
        )
    )
    hot_starts = add_next_event(
        change_points,
        edge_times.withColumnRenamed("at", "t"),
        ["edge"],
        "t",
        "at",
        _TIME_BUCKET,
    )
    return regular_starts.select(*_CYCLE_POSITION_COLUMNS, "at").union(
        scratch.save(
            hot_starts.select(*_CYCLE_POSITION_COLUMNS, "at").dropna().distinct()
        )
    )


def _search_temporal_cycles(
    starts: DataFrame, edge_times: DataFrame, max_micros: int, scratch: ScratchSpace
) -> DataFrame:
    """For each start, find the earliest ``finish`` of a cycle starting there, the latest ``origin`` of one ending there,
    and the shortest duration ``around`` it. These also apply to the edge's later flows, until the ``next`` downstream flow.
    """

    def explode_directions(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(1, -1)) AS way").selectExpr(
            "*", "way * at AS t"
        )

    def add_next_hop(df: DataFrame, edge_expr: str, output_col: str) -> DataFrame:
        events = explode_directions(edge_times).withColumnRenamed("edge", "along")
        return add_next_event(
            df.withColumn("along", F.expr(edge_expr)),
            events,
            ["along", "way"],
            "t",
            output_col,
            _TIME_BUCKET,
        )

    first_hop = add_next_hop(
        explode_directions(starts), "if(way = 1, ahead, behind)", "near"
    )
    first_hop = scratch.save(
        first_hop.filter(f"near IS NOT NULL AND (is_busy OR near - t <= {max_micros})")
    )
    return (
        add_next_hop(
            first_hop.withColumn("t", F.col("near")),
            "if(way = 1, behind, ahead)",
            "far",
        )
        .selectExpr("*", "way * if(length = 2, near, far) AS other_end")
        .groupBy(*_CYCLE_POSITION_COLUMNS, "at")
        .agg(
            *exprs(
                "min(other_end) FILTER (WHERE way = 1) AS finish",
                "min(other_end) FILTER (WHERE way = -1) AS origin",
                "if(length = 3 AND count(*) = 2, sum(near), NULL) AS around",
                "min(near) FILTER (WHERE way = 1) AS next",
            )
        )
    )


def _propagate_hot_edge_results(
    results: DataFrame, edge_times: DataFrame, max_micros: int
) -> DataFrame:
    """Aggregate the best hot-edge results per interval cell and join them to the edge's flow times in that cell."""
    within_limit = results.filter(
        f"finish - next < {max_micros} OR at - origin <= {max_micros} OR around <= {max_micros}"
    )
    cells = (
        explode_cells(within_limit, "at", f"coalesce(next - 1, origin + {max_micros})")
        .groupBy("edge", "level", "cell", "length")
        .agg(
            *exprs(
                "min(finish) AS finish",
                "max(origin) AS origin",
                "min(around) AS around",
            )
        )
    )
    levels = cells.groupBy("edge").agg(F.expr("collect_set(level) AS levels"))
    times_by_level = lookup(edge_times, levels, ["edge"]).selectExpr(
        "edge", "at", "explode(levels) AS level"
    )
    return lookup(
        times_by_level.selectExpr("*", f"{cell_index_expr('at')} AS cell"),
        cells,
        ["cell", "edge", "level"],
    )
