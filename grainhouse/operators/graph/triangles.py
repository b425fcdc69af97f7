"""Triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, count, explode, expr

from grainhouse.operators.graph.links import join_endpoint_values, degrees
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize


def triangle_counts(links: DataFrame) -> DataFrame:
    """Return the ``degree``, number of ``triangles`` and ``clustering`` coefficient of each ``member`` with an edge.

    Edges are oriented from the lower-degree to the higher-degree endpoint. Each triangle is therefore
    found exactly once, and outgoing adjacency lists are bounded by ``sqrt(2 * m)`` for ``m`` edges,
    regardless of the maximum degree.
    """
    links = materialize(links)
    member_degrees = degrees(links)
    oriented = join_endpoint_values(links, member_degrees, "degree").withColumn(
        "rises", expr("(a_degree, a) < (b_degree, b)")
    )
    adjacency_lists = oriented.groupBy(expr("IF(rises, a, b) AS low")).agg(
        expr("collect_list(IF(rises, b, a)) AS onward")
    )

    directed_links = adjacency_lists.select(
        "low", "onward", explode("onward").alias("middle")
    )
    triangles = join_summary(
        directed_links, adjacency_lists.toDF("middle", "beyond"), ["middle"]
    ).select(
        "low", "middle", explode(array_intersect("onward", "beyond")).alias("high")
    )
    triangle_vertices = triangles.select(
        explode(array("low", "middle", "high")).alias("member")
    )
    counts = triangle_vertices.groupBy("member").agg(count("*").alias("triangles"))
    return member_degrees.join(counts, "member", "left").selectExpr(
        "member",
        "degree",
        "coalesce(triangles, 0) AS triangles",
        "coalesce(try_divide(2 * triangles, degree * (degree - 1D)), 0) AS clustering",
    )
