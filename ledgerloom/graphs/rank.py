"""PageRank weighted by USD value, computed per network.

Score that is distributed uniformly across a network (the teleport share and the scores of dangling nodes) is
routed through one virtual *teleport node*, identified by the ``pot`` column. Each iteration is then a single join
and aggregation with no separate global sum, so several iterations can run in one query plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.graphs.edges import NODE_KEY
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace

ITERATIONS = 20
DAMPING = 0.85
ITERATIONS_PER_PLAN = 7


def flow_rank(
    flows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each address's ``score`` after ``iterations`` from a uniform start. Scores sum to 1 per network."""
    if iterations < 0 or not 0 <= damping <= 1:
        raise ValueError(
            "iterations must not be negative, and damping must lie between 0 and 1"
        )
    scratch = ScratchSpace(flows.sparkSession, "flow-rank")
    edges = scratch.save(
        flows.groupBy("network", "from_address", "to_address").agg(
            F.expr("sum(amount_usd) AS usd")
        )
    )
    # Materialize to keep the generated node IDs stable. The iterations shuffle these IDs instead of addresses.
    nodes = scratch.save(
        edges.selectExpr(
            "network", "stack(2, from_address, usd, to_address, 0D) AS (address, sent)"
        )
        .groupBy(*NODE_KEY)
        .agg(F.expr("sum(sent) AS sent"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    teleport_nodes = nodes.groupBy("network").agg(
        *exprs("-1 - min(node) AS pot", "count(*) AS members")
    )
    transitions = scratch.save(
        _build_transition_weights(
            edges, lookup(nodes, teleport_nodes, ["network"]), float(damping)
        ),
        replacing=edges,
    )

    # All score starts on the teleport nodes, so one extra iteration is needed to reach the uniform distribution.
    scores = checkpoint = teleport_nodes.selectExpr("pot AS node", "1D AS score")
    for remaining in range(iterations, -1, -1):
        contributions = lookup(transitions, scores, ["node"]).selectExpr(
            "target AS node", "score * share AS score"
        )
        scores = contributions.groupBy("node").agg(F.expr("sum(score) AS score"))
        if remaining % ITERATIONS_PER_PLAN == 0:
            scores = checkpoint = scratch.save(scores, replacing=checkpoint)
    scratch.discard(transitions)
    return nodes.join(scores, "node").selectExpr("network", "address", "score")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of each ``node``'s score that reaches each ``target`` in one iteration.

    Whenever an address receives score, the fraction it will redistribute uniformly is credited to the teleport
    node in the same iteration.
    """
    senders = nodes.selectExpr(
        "network", "address AS from_address", "node AS sender", "sent AS sender_total"
    )
    edge_weights = (
        lookup(edges, senders, ["network", "from_address"])
        .withColumnRenamed("to_address", "address")
        .transform(lookup, nodes, NODE_KEY)
        .selectExpr(
            "sender",
            "node",
            "pot",
            "sent",
            f"{damping!r}D * usd / sender_total AS share",
        )
    )
    teleport_weights = nodes.selectExpr(
        "pot AS sender", "node", "pot", "sent", "1D / members AS share"
    )
    teleport_fraction_sql = f"if(sent > 0, {1 - damping!r}D, 1D)"
    return (
        edge_weights.unionByName(teleport_weights)
        .selectExpr(
            "sender",
            f"stack(2, node, share, pot, share * {teleport_fraction_sql}) AS (target, paid)",
        )
        .groupBy("sender", "target")
        .agg(F.expr("sum(paid) AS share"))
        .withColumnRenamed("sender", "node")
    )
