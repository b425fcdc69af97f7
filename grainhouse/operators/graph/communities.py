"""Modularity-based community detection, with edges weighted by the number of shared groups.

Runs the two phases of the Louvain method (Blondel et al., 2008) synchronously: individual members
are reassigned, then whole communities are merged. Weights are aggregated from member counts per
community and group, so the member-level edge list is never built.

A community's ``volume`` is the sum of its members' strengths; ``total_strength`` is the sum over all members.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from grainhouse.operators.graph.links import (
    join_endpoint_values,
    symmetrize_links,
    canonicalize_labels,
    strengths,
)
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)


def detect_communities(memberships: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each ``member`` with its community's smallest member (``part``) and ``size``.

    Labels propagate only through shared groups, so no community spans two connected components. Merging
    continues while each iteration improves modularity by at least ``min_gain``.
    """
    members, metrics = materialize_measured(
        strengths(memberships), total=F.sum("strength")
    )
    if not metrics["total"]:
        return canonicalize_labels(members.withColumn("label", col("member")))
    total_strength = float(metrics["total"])

    initial_labels = materialize(
        _init_labels_from_leaders(memberships, members, total_strength)
    )
    labels = materialize(_reassign_members(memberships, initial_labels, total_strength))
    label_mapping = _merge_communities(memberships, labels, total_strength, min_gain)
    return canonicalize_labels(
        labels.join(label_mapping, "label").select(
            "member", col("merged").alias("label")
        )
    )


def _init_labels_from_leaders(
    memberships: DataFrame, members: DataFrame, total_strength: float
) -> DataFrame:
    """Label each member with the group leader that maximizes its estimated modularity gain.

    A group's leader is its member with the highest strength.
    """
    leaders = (
        memberships.join(members, "member")
        .groupBy("group")
        .agg(
            expr("max(struct(strength, member)).member AS label"),
            expr("count(*) - 1 AS fellows"),
        )
    )
    volumes = leaders.groupBy("label").agg(
        expr("sum(fellows * (fellows + 1D)) AS volume")
    )
    with_leaders = join_summary(memberships, leaders, ["group"])
    weights = with_leaders.groupBy("member", "label").agg(
        F.sum("fellows").alias("weight")
    )
    return _select_best_labels(
        join_summary(weights, volumes, ["label"]).join(members, "member"),
        total_strength,
    )


def _reassign_members(
    memberships: DataFrame, labels: DataFrame, total_strength: float
) -> DataFrame:
    """Assign each member to the adjacent community with the highest modularity gain, holding other labels fixed."""
    weights = (
        memberships.join(_count_group_labels(memberships, labels), "group")
        .groupBy("member", "label")
        .agg(F.sum("members").alias("weight"), count("*").alias("groups"))
    )
    current_labels = labels.withColumnRenamed("label", "own")
    candidates = join_summary(weights, _community_volumes(labels), ["label"]).join(
        current_labels, "member"
    )
    excluding_self = {
        "weight": expr("weight - IF(label = own, groups, 0)"),
        "volume": expr("volume - IF(label = own, strength, 0)"),
    }
    return _select_best_labels(candidates.withColumns(excluding_self), total_strength)


def _merge_communities(
    memberships: DataFrame, labels: DataFrame, total_strength: float, min_gain: float
) -> DataFrame:
    """Map each ``label`` to its ``merged`` community, iterating only over the community-level graph."""
    links = materialize(
        generate_group_pairs(_count_group_labels(memberships, labels), "group", "label")
        .groupBy(col("a_label").alias("a"), col("b_label").alias("b"))
        .agg(expr("sum(double(a_members) * b_members) AS weight"))
    )
    nodes = _community_volumes(labels).selectExpr(
        "label AS member", "volume AS strength", "label"
    )
    gain = min_gain
    while gain >= min_gain:
        proposals = materialize(_propose_merges(links, nodes, total_strength))
        # Skip merges whose target also proposes a merge, since the target must keep its label this iteration.
        merges = proposals.join(
            proposals.selectExpr("label AS target"), "target", "left_anti"
        )
        nodes, metrics = materialize_measured(
            nodes.join(merges, "label", "left"),
            excess=expr("sum(IF(member = label, excess, 0))"),
        )
        nodes = nodes.selectExpr(
            "member", "strength", "coalesce(target, label) AS label"
        )
        gain = 2 * (metrics["excess"] or 0) / total_strength
        log.debug("Merging raised modularity by about %.4f", gain)
    return nodes.selectExpr("member AS label", "label AS merged")


def _propose_merges(
    links: DataFrame, nodes: DataFrame, total_strength: float
) -> DataFrame:
    """Return each ``label`` whose best merge ``target`` is larger and would improve modularity.

    ``excess`` is the edge weight between the two communities minus its expected value under the null model.
    """
    inter_community_links = (
        join_endpoint_values(links, nodes, "label")
        .selectExpr("a_label AS a", "b_label AS b", "weight")
        .filter("a <> b")
    )
    weights = (
        symmetrize_links(inter_community_links)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    excess_weight = col("weight") - col("a_volume") * col("b_volume") / total_strength
    candidate = struct(
        excess_weight.alias("excess"),
        "b",
        expr("(a_volume, a) < (b_volume, b) AS is_larger"),
    )
    return (
        join_endpoint_values(
            weights,
            _community_volumes(nodes).withColumnRenamed("label", "member"),
            "volume",
        )
        .groupBy(col("a").alias("label"))
        .agg(F.max(candidate).alias("best"))
        .filter("best.excess > 0 AND best.is_larger")
        .selectExpr("label", "best.b AS target", "best.excess")
    )


def _count_group_labels(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        memberships.join(labels, "member")
        .groupBy("group", "label")
        .agg(count("*").alias("members"))
    )


def _community_volumes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.sum("strength").cast("double").alias("volume"))


def _select_best_labels(candidates: DataFrame, total_strength: float) -> DataFrame:
    excess_weight = col("weight") - col("strength") * col("volume") / total_strength
    return candidates.groupBy("member", "strength").agg(
        F.max(struct(excess_weight, "label"))["label"].alias("label")
    )
