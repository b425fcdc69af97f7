"""Exact friend-of-a-friend link prediction that avoids enumerating paths through hubs (high-degree vertices)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
)

from grainhouse.operators.dedupe import top_per_group
from grainhouse.operators.graph.links import (
    join_endpoint_values,
    symmetrize_links,
    degrees,
)
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.skew import join_summary, repartition_for_fanout
from grainhouse.sources.scratch import materialize, materialize_measured

HUB_DEGREE = 256


def suggest_links(links: DataFrame, k: int, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """For each member ``a``, return the top ``k`` non-adjacent members ``b`` by ``common`` neighbour count.

    ``place`` holds the rank, with ties broken by ascending ``b``. Two-hop paths are enumerated only through
    members with at most ``hub_degree`` neighbours. The number of paths through hubs can be quadratic, so these
    are instead counted between hub groups (``circle``): sets of members adjacent to exactly the same hubs.
    The result does not depend on ``hub_degree``.
    """
    links = materialize(links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b"))
    member_degrees, metrics = materialize_measured(
        degrees(links), hubs=count_if(col("degree") > hub_degree)
    )
    neighbours = symmetrize_links(links).toDF("middle", "member")
    hubs = member_degrees.filter(col("degree") > hub_degree).select(
        col("member").alias("middle")
    )

    if not metrics["hubs"]:
        candidates = symmetrize_links(_count_open_wedges(neighbours, links))
    else:
        non_hub_counts = _count_open_wedges(
            neighbours.join(hubs, "middle", "left_anti"), links
        )
        hub_groups = _group_by_hub_set(neighbours.join(hubs, "middle", "left_semi"))
        total_counts = join_endpoint_values(
            non_hub_counts, hub_groups, "hubs", "left"
        ).selectExpr(
            "a",
            "b",
            "common + coalesce(array_size(array_intersect(a_hubs, b_hubs)), 0) AS common",
        )
        hub_candidates = _select_hub_candidates(
            hub_groups, member_degrees, k, hub_degree
        ).join(symmetrize_links(links), ["a", "b"], "left_anti")
        combined = symmetrize_links(total_counts).unionByName(hub_candidates)
        candidates = combined.groupBy("a", "b").agg(F.max("common").alias("common"))
    return top_per_group(candidates, ["a"], [desc("common"), asc("b")], k)


def _count_open_wedges(neighbours: DataFrame, links: DataFrame) -> DataFrame:
    """Return non-adjacent pairs ``a > b`` with their number of ``common`` non-hub neighbours."""
    adjacency_lists = (
        repartition_for_fanout(neighbours, "middle")
        .groupBy("middle")
        .agg(sort_array(collect_list("member")).alias("ends"))
    )
    wedges = adjacency_lists.selectExpr(
        "ends", "posexplode(ends) AS (smaller, a)"
    ).selectExpr("a", "explode(slice(ends, 1, smaller)) AS b", "false AS linked")
    flagged_pairs = wedges.unionByName(links.withColumn("linked", lit(True)))
    pair_counts = flagged_pairs.groupBy("a", "b").agg(
        count("*").alias("common"), bool_or("linked").alias("linked")
    )
    return pair_counts.filter("NOT linked").drop("linked")


def _group_by_hub_set(hub_neighbours: DataFrame) -> DataFrame:
    """Return each hub neighbour with its sorted ``hubs`` and the smallest member of its hub group (``circle``)."""
    hub_sets = materialize(
        hub_neighbours.groupBy("member").agg(
            sort_array(collect_list("middle")).alias("hubs")
        )
    )
    return materialize(
        join_summary(
            hub_sets,
            hub_sets.groupBy("hubs").agg(F.min("member").alias("circle")),
            ["hubs"],
        )
    )


def _find_nearest_hub_groups(hub_groups: DataFrame, limit: int) -> DataFrame:
    """For each hub group ``a``, return the top ``limit`` groups ``b`` by ``common`` hub count, including self-pairs.

    A pair of groups is generated once per shared hub but kept only for the smallest, so deduplication needs
    no shuffle. Each task prunes its pairs locally, and only the top-ranked ones are shuffled.
    """
    representatives = hub_groups.filter("member = circle").select("circle", "hubs")
    pairs = (
        generate_group_pairs(
            representatives.withColumn("middle", explode("hubs")), "middle", "circle"
        )
        .withColumn("shared", array_intersect("a_hubs", "b_hubs"))
        .filter("array_min(shared) = middle")
        .selectExpr("a_circle AS a", "b_circle AS b", "bigint(size(shared)) AS common")
    )
    with_self_pairs = symmetrize_links(pairs).union(
        representatives.selectExpr("circle", "circle", "size(hubs)")
    )
    return top_per_group(
        with_self_pairs, ["a"], [desc("common"), asc("b")], limit
    ).drop("place")


def _select_hub_candidates(
    hub_groups: DataFrame, member_degrees: DataFrame, k: int, hub_degree: int
) -> DataFrame:
    """Return a superset of each member's top ``k`` non-adjacent candidates, ranked by common hubs only.

    Members of a hub group share one ranking, from which each excludes only itself and its neighbours.
    The top ``k + degree + 1`` entries are therefore sufficient, and they come from at most that many of the
    nearest groups. A hub may exclude more entries than the shared ranking holds, so its candidates are not pruned.
    """
    limit = k + hub_degree + 1
    top_members = top_per_group(
        hub_groups.selectExpr("member AS b", "circle AS near"),
        ["near"],
        [asc("b")],
        limit,
    )
    nearest_groups = _find_nearest_hub_groups(hub_groups, limit).toDF(
        "circle", "near", "common"
    )
    group_candidates = join_summary(nearest_groups, top_members.drop("place"), ["near"])
    rankings = top_per_group(
        group_candidates, ["circle"], [desc("common"), asc("b")], limit
    )

    members = hub_groups.join(member_degrees, "member").withColumnRenamed("member", "a")
    is_hub = col("degree") > hub_degree
    candidates_for_non_hubs = join_summary(
        members.filter(~is_hub), rankings, ["circle"]
    ).filter(f"place <= degree + {k + 1}")
    hub_neighbours = hub_groups.selectExpr("explode(hubs) AS middle", "member AS b")
    paths_from_hubs = (
        members.filter(is_hub)
        .selectExpr("a", "explode(hubs) AS middle")
        .join(hub_neighbours, "middle")
    )
    return (
        candidates_for_non_hubs.select("a", "b", "common")
        .union(paths_from_hubs.groupBy("a", "b").count())
        .filter("a <> b")
    )
