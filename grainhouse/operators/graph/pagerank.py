"""Weighted PageRank of members, with edges weighted by the number of shared groups."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nullif

from grainhouse.operators.graph.cells import (
    partition_into_cells,
    copartitioned_joins,
    build_routing_table,
    join_vertex_values,
)
from grainhouse.operators.graph.links import strengths
from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)


def pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``member`` with its ``strength`` and PageRank ``score``, accurate to a relative ``tolerance``.

    The scores solve ``(I - damping * P) score = 1 - damping``, where the transition matrix ``P`` distributes
    a member's score to its neighbours in proportion to edge weight. The system matrix is symmetric positive
    definite under the inner product weighted by ``1 / strength``, so the conjugate gradient method applies
    and converges in far fewer iterations than power iteration. The Chronopoulos and Gear (1989) variant
    computes both of an iteration's dot products in the job that materializes it.

    Iteration stops once no absolute residual exceeds ``tolerance * (1 - damping)``. The inverse of the
    system matrix is non-negative, so this guarantees the stated accuracy for every member.

    An optional ``cluster`` column identifies memberships that share many members and groups. It reduces
    shuffle volume without affecting the result.
    """
    with copartitioned_joins(memberships.sparkSession):
        return _solve_scores(memberships, damping, tolerance)


def _solve_scores(
    memberships: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    reset_prob = 1 - damping
    members, metrics = materialize_measured(
        strengths(memberships), mean=avg(nullif("strength", lit(0)))
    )
    isolated = members.filter("strength = 0").select(
        "member", "strength", lit(reset_prob).alias("score")
    )
    if metrics["mean"] is None:
        return isolated

    # Every iteration shuffles the memberships, so sort them to improve compression.
    endpoint_cols = ["group", "member"]
    partitioned = materialize(
        repartition_for_fanout(
            partition_into_cells(memberships, endpoint_cols), "cell"
        ).sortWithinPartitions("cell", *endpoint_cols)
    ).dropna()
    routing_tables = {
        endpoint: materialize(build_routing_table(partitioned, endpoint))
        for endpoint in endpoint_cols
    }

    score, residual, image, strength = (
        col(name) for name in ("score", "residual", "image", "strength")
    )
    initial_scores = members.filter("strength > 0").withColumn(
        "score", reset_prob + damping * strength / metrics["mean"]
    )
    init_exprs = {
        "residual": reset_prob - image,
        "direction": lit(0.0),
        "direction_image": lit(0.0),
    }
    state = materialize(
        _apply_system_matrix(
            initial_scores, "score", partitioned, routing_tables, damping
        ).withColumns(init_exprs)
    )

    prev_squared_norm, step_size = float("inf"), 1.0
    while not state.filter(F.abs(residual) > tolerance * reset_prob).isEmpty():
        state, dot_products = materialize_measured(
            _apply_system_matrix(
                state, "residual", partitioned, routing_tables, damping
            ),
            norm=F.sum(residual * residual / strength),
            curvature=F.sum(residual * image / strength),
        )
        beta = dot_products["norm"] / prev_squared_norm
        step_size = dot_products["norm"] / (
            dot_products["curvature"] - beta * dot_products["norm"] / step_size
        )
        prev_squared_norm = dot_products["norm"]
        log.debug("Squared residual: %g", prev_squared_norm)

        direction = residual + beta * col("direction")
        direction_image = image + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "score": score + step_size * direction,
                "residual": residual - step_size * direction_image,
            }
        )
    return state.select("member", "strength", "score").unionByName(isolated)


def _apply_system_matrix(
    state: DataFrame,
    vector_col: str,
    memberships: DataFrame,
    routing_tables: Mapping[str, DataFrame],
    damping: float,
) -> DataFrame:
    """Set ``image`` to the matrix-vector product of ``I - damping * P`` and ``vector_col``.

    Contributions are summed per group, then each member sums its group totals and subtracts its own
    contributions. This is linear in the number of memberships, whereas summing over edges would be
    quadratic in group size.
    """
    contribution = col(vector_col) / col("strength")
    member_contributions = join_vertex_values(
        state.select("member", contribution.alias("share")),
        memberships,
        "member",
        routing_tables["member"],
    )
    group_totals = member_contributions.groupBy("group").agg(
        F.sum("share").alias("pool")
    )
    member_totals = (
        join_vertex_values(group_totals, memberships, "group", routing_tables["group"])
        .groupBy("member")
        .agg(F.sum("pool").alias("drawn"))
    )
    neighbour_sum = col("drawn") - col("groups") * contribution
    return (
        state.join(member_totals, "member")
        .withColumn("image", col(vector_col) - damping * neighbour_sum)
        .drop("drawn")
    )
