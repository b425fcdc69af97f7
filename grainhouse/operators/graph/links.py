"""Shared helpers for the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.skew import join_summary


def build_links(memberships: DataFrame) -> DataFrame:
    """Return the distinct edges between members that share a group."""
    return (
        generate_group_pairs(memberships, "group", "member")
        .selectExpr("a_member AS a", "b_member AS b")
        .distinct()
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan, preserving its other columns."""
    other_cols = [name for name in links.columns if name not in ("a", "b")]
    return links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )


def degrees(links: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``member`` with at least one edge."""
    return (
        symmetrize_links(links)
        .groupBy(col("a").alias("member"))
        .agg(count("*").alias("degree"))
    )


def strengths(memberships: DataFrame) -> DataFrame:
    """Return each member's number of ``groups`` and its ``strength`` (weighted degree).

    Strength is the number of other members in each of its groups, summed over those groups.
    """
    with_group_sizes = join_summary(
        memberships, memberships.groupBy("group").count(), ["group"]
    )
    return with_group_sizes.groupBy("member").agg(
        count("*").alias("groups"), F.sum(col("count") - 1).alias("strength")
    )


def join_endpoint_values(
    links: DataFrame, values: DataFrame, value_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``value_col`` to both endpoints of each edge as ``a_<value_col>`` and ``b_<value_col>``.

    ``values`` must have one row per ``member``.
    """
    for endpoint in ("a", "b"):
        endpoint_values = values.select(
            col("member").alias(endpoint),
            col(value_col).alias(f"{endpoint}_{value_col}"),
        )
        links = join_summary(links, endpoint_values, [endpoint], how)
    return links


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace each ``label`` with its smallest member (``part``) and add its member count (``size``)."""
    label_stats = labels.groupBy("label").agg(
        F.min("member").alias("part"), count("*").alias("size")
    )
    return join_summary(labels, label_stats, ["label"]).select("member", "part", "size")
