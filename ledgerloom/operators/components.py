"""Connected components by randomized contraction.

In each iteration, every node picks the lowest-hash node within two hops as its leader, and the graph is contracted
to the edges between leaders. The hash seed changes each iteration, so even a long chain converges in O(log n)
iterations. The neighbours of high-degree nodes are aggregated, never collected into an array.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return every ``node`` that has an edge to another node, with a ``leader`` that identifies its component.

    ``src_col`` and ``dst_col`` are the endpoints of an undirected edge. Each ``group_keys`` group is a separate graph.
    """
    scratch = ScratchSpace(df.sparkSession, "components")
    edges = scratch.save(_to_undirected_edges(df, src_col, dst_col, group_keys))
    levels = []
    for seed in count():
        leaders = scratch.save(_elect_leaders(edges, seed, group_keys))
        levels.append(leaders)
        edges = scratch.save(
            _contract_edges(edges, leaders, group_keys), replacing=edges
        )
        if edges.isEmpty():
            break

    components = levels[-1]
    for level in reversed(levels[:-1]):
        roots = components.selectExpr(*group_keys, "node AS leader", "leader AS root")
        components = lookup(level, roots, ["leader", *group_keys], "left").selectExpr(
            *group_keys, "node", "coalesce(root, leader) AS leader"
        )
    components = scratch.save(components)
    scratch.discard(edges, *levels)
    return components


def _to_undirected_edges(
    df: DataFrame, src_col: str, dst_col: str, group_keys: Sequence[str]
) -> DataFrame:
    return (
        df.filter(f"{src_col} != {dst_col}")
        .selectExpr(
            *group_keys,
            f"least({src_col}, {dst_col}) AS a",
            f"greatest({src_col}, {dst_col}) AS b",
        )
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int, group_keys: Sequence[str]) -> DataFrame:
    """Assign each node a leader: its min-hash neighbour or that neighbour's own, whichever has the lower hash.

    The leader's hash is never greater than the node's.
    """
    min_neighbours = (
        edges.selectExpr(*group_keys, "stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node", *group_keys)
        .agg(
            F.expr(
                f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS near"
            )
        )
    )
    second_hops = min_neighbours.selectExpr(*group_keys, "node AS near", "near AS far")
    near_rank, far_rank = (
        f"named_struct('rank', xxhash64({seed}, {column}), 'node', {column})"
        for column in ("near", "far")
    )
    return lookup(min_neighbours, second_hops, ["near", *group_keys]).selectExpr(
        *group_keys, "node", f"least({near_rank}, {far_rank}).node AS leader"
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(
            edges,
            leaders.selectExpr(
                *group_keys, f"node AS {endpoint}", f"leader AS leader_{endpoint}"
            ),
            [endpoint, *group_keys],
        )
    return _to_undirected_edges(edges, "leader_a", "leader_b", group_keys)
