"""Trace funds forward in time through the value flow graph."""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import exprs
from ledgerloom.graphs.edges import NODE_KEY
from ledgerloom.graphs.search import breadth_first_search
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.scratch import ScratchSpace

_MIN_TIMESTAMP = -(2**63) + 1


def get_watched_wallets(requests: DataFrame) -> DataFrame:
    """Return the wallets named in ``wallet_flows`` requests, including requests that are otherwise invalid."""
    wallet_requests = requests.filter("report = 'wallet_flows' AND address IS NOT NULL")
    return wallet_requests.selectExpr("lower(address) AS address", "network")


def trace_funds(flows: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every address reachable from ``sources`` along flows with strictly increasing timestamps.

    After iteration k, each address has its earliest arrival time over paths of at most k hops. Only addresses
    whose arrival time just improved are expanded, until none remain. ``min_hops`` is the iteration that first
    reached an address; its earliest arrival may come from a longer path.
    """
    scratch = ScratchSpace(flows.sparkSession, "fund-tracing")
    edges = scratch.save(
        flows.selectExpr(
            "from_address AS address",
            "network",
            "to_address",
            "unix_micros(block_timestamp) AS sent_at",
        ).distinct()
    )

    def find_earlier_arrivals(
        frontier: DataFrame, arrivals: DataFrame, hops: int
    ) -> DataFrame:
        candidates = (
            lookup(edges, frontier, NODE_KEY)
            .filter("sent_at > arrival")
            .selectExpr("to_address AS address", "network", "sent_at")
            .groupBy(*NODE_KEY)
            .agg(*exprs("min(sent_at) AS offered"))
        )
        return (
            candidates.join(arrivals, list(NODE_KEY), "left")
            .groupBy(*NODE_KEY, "offered")
            .agg(*exprs("min(arrival) AS known"))
            .filter("known IS NULL OR offered < known")
            .selectExpr(*NODE_KEY, "offered AS arrival", f"{hops} AS hops")
        )

    initial_frontier = sources.selectExpr(
        *NODE_KEY, f"{_MIN_TIMESTAMP}L AS arrival", "0 AS hops"
    ).distinct()
    arrivals = breadth_first_search(
        scratch.save(initial_frontier), find_earlier_arrivals, scratch
    )
    scratch.discard(edges)
    return (
        arrivals.groupBy("network", "address")
        .agg(
            *exprs(
                "timestamp_micros(min(arrival)) AS first_reached_at",
                "min(hops) AS min_hops",
            )
        )
        .filter("min_hops > 0")
    )
