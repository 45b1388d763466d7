"""Breadth-first search with no depth limit."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from ledgerloom.plans.scratch import ScratchSpace

FRONTIERS_PER_TABLE = 8

StepFunction = Callable[[DataFrame, DataFrame, int], DataFrame]


def breadth_first_search(
    start: DataFrame, step: StepFunction, scratch: ScratchSpace
) -> DataFrame:
    """Call ``step(frontier, visited, hops)`` until it returns no rows, and union all its results with ``start``.

    ``start`` must already be saved to ``scratch``. Each iteration materializes only its own frontier. This gives
    Spark the frontier's size, so once it is small enough it can be broadcast and the edges are not shuffled.
    """
    visited = frontier = start
    checkpoints = [visited]
    for hops in count(1):
        frontier = scratch.save(step(frontier, visited, hops))
        if frontier.isEmpty():
            scratch.discard(frontier)
            return visited
        if len(checkpoints) == FRONTIERS_PER_TABLE:
            visited = scratch.save(visited)
            scratch.discard(*checkpoints)
            checkpoints = [visited]
        visited = visited.unionByName(frontier)
        checkpoints.append(frontier)
