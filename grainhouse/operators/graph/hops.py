"""Shortest path lengths by breadth-first search (BFS) over shared groups."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from grainhouse.operators.merge import union_all
from grainhouse.operators.skew import skew_safe_semi_join
from grainhouse.sources.scratch import materialize, materialize_measured

_LEVELS_PER_UNION = 64


def shortest_path_lengths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any ``member`` of ``sources`` to each reachable member, with no depth limit.

    Neighbours are at most one BFS level apart, so only the last two levels need to be tracked as visited.
    """
    frontier = materialize(sources.select("member").distinct())
    recently_visited, levels = frontier, []
    for hops in count():
        levels.append(frontier.withColumn("hops", lit(hops)))
        if len(levels) == _LEVELS_PER_UNION:
            levels = [materialize(union_all(levels))]

        frontier_memberships = memberships.join(frontier, "member", "left_semi")
        neighbours = (
            skew_safe_semi_join(memberships, frontier_memberships, ["group"])
            .select("member")
            .distinct()
        )
        next_frontier, metrics = materialize_measured(
            neighbours.join(recently_visited, "member", "left_anti"),
            members=F.count("*"),
        )
        if not metrics["members"]:
            return union_all(levels)
        frontier, recently_visited = next_frontier, frontier.union(next_frontier)
