"""Vertex embeddings by iterated random projection.

See Chen et al., "Fast and accurate network embeddings via very sparse random projection", CIKM 2019.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from grainhouse.functions.digests import digest
from grainhouse.operators.dedupe import top_k
from grainhouse.operators.graph.cells import (
    partition_into_cells,
    copartitioned_joins,
    build_routing_table,
    join_vertex_values,
)
from grainhouse.operators.graph.links import symmetrize_links
from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.sources.scratch import materialize


def embed_members(
    members: DataFrame, links: DataFrame, dimensions: int = 32, num_iterations: int = 3
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``member``, so dot products give cosine similarity.

    Each vector is initialized from hashes of the member ID, then replaced by the normalized mean of its
    neighbourhood in each iteration. The last two iterations are summed to capture proximity at both odd
    and even hop counts. Only joins and sums are used, so high-degree vertices do not cause skew.

    An optional ``cluster`` column groups edges that share many endpoints. It reduces shuffle volume
    without affecting the result.
    """
    vector_cols = [f"x{dim}" for dim in range(dimensions)]
    directed_links = symmetrize_links(
        materialize(partition_into_cells(links, ["a", "b"]))
    ).toDF("target", "member", "cell")
    # Add a self-loop for each member, in a cell that already receives its vector.
    self_loop_cells = members.select("member").join(
        directed_links.groupBy("member").agg(F.min("cell").alias("cell")),
        "member",
        "left",
    )
    self_loop_cells = materialize(
        self_loop_cells.selectExpr("member", "coalesce(cell, hash(member)) AS cell")
    )
    neighbourhoods = directed_links.union(
        self_loop_cells.select("member", "member", "cell")
    )
    neighbourhoods = neighbourhoods.filter(
        "target IS NOT NULL AND member IS NOT NULL AND cell IS NOT NULL"
    )
    routing_table = build_routing_table(neighbourhoods, "member")

    # Initial vectors depend only on the member ID, so the first iteration needs no join.
    init_exprs = (
        f"xxhash64({seed}, member) / {2.0**63}D AS {name}"
        for seed, name in enumerate(vector_cols)
    )
    results = [
        _normalized_mean(
            repartition_for_fanout(neighbourhoods, "cell").selectExpr(
                "target", *init_exprs
            ),
            "target",
            vector_cols,
        )
    ]
    while len(results) < num_iterations:
        results.append(
            _normalized_mean(
                join_vertex_values(
                    results[-1], neighbourhoods, "member", routing_table
                ),
                "target",
                vector_cols,
            )
        )
    # The last two results are both partitioned by member, so joining them needs no shuffle.
    previous = results[-2:][0].selectExpr(
        "member", f"struct({', '.join(vector_cols)}) AS earlier"
    )
    sum_exprs = (f"{name} + earlier.{name} AS {name}" for name in vector_cols)
    combined = _l2_normalize(
        results[-1].join(previous, "member").selectExpr("member", *sum_exprs),
        vector_cols,
    )
    embedding_expr = (
        f"CAST(array({', '.join(vector_cols)}) AS array<float>) AS embedding"
    )
    # Run all iterations as one job so they reuse the edge shuffle.
    with copartitioned_joins(members.sparkSession):
        return materialize(combined.selectExpr("member", embedding_expr))


def embed_vertices(
    vertices: DataFrame, edges: DataFrame, cluster: Column | None = None
) -> DataFrame:
    """Return the ``identifier``, ``type`` and ``embedding`` of each vertex in a property graph.

    ``cluster`` is the expression that assigns each edge to a cluster for :func:`embed_members`.
    """
    members = vertices.select(
        struct(*digest(["type", "identifier"])).alias("member"), "identifier", "type"
    )
    subject_key, object_key = (
        struct(*digest([f"{endpoint}_type", f"{endpoint}_identifier"]))
        for endpoint in ("subject", "object")
    )
    links = edges.select(
        subject_key, object_key, subject_key if cluster is None else cluster
    ).toDF("a", "b", "cluster")
    return members.join(embed_members(members, links), "member").drop("member")


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int
) -> DataFrame:
    """Return the top ``k`` other rows by dot-product ``similarity`` to the single row matching ``is_query``."""
    candidates = embeddings.filter(~is_query).withColumn(
        "_probe", embeddings.filter(is_query).select("embedding").scalar()
    )
    similarity = expr(
        "aggregate(zip_with(embedding, _probe, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )
    return top_k(
        candidates.withColumn("similarity", similarity).drop("_probe"),
        [desc("similarity")],
        k,
    )


def _normalized_mean(
    vectors: DataFrame, key: str, vector_cols: Sequence[str]
) -> DataFrame:
    return _l2_normalize(
        vectors.groupBy(key).sum(*vector_cols).toDF("member", *vector_cols), vector_cols
    )


def _l2_normalize(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    norm_expr = (
        f"sqrt({' + '.join(f'{name} * {name}' for name in vector_cols)}) AS length"
    )
    return vectors.selectExpr("*", norm_expr).selectExpr(
        "member", *(f"{name} / length AS {name}" for name in vector_cols)
    )
