import numpy as np
from pyspark.sql.functions import lit

from grainhouse.operators.graph.cells import partition_into_cells
from grainhouse.operators.graph.embeddings import embed_members
from tests.volume import shuffled


def test_vectors_are_shuffled_once_per_cluster_without_changing_embeddings(spark):
    members = spark.range(2000).toDF("member")
    edges = spark.range(10_000).selectExpr(
        "id div 100 * 20 + id % 10 AS a",
        "id div 100 * 20 + 10 + id div 10 % 10 AS b",
        "id div 100 AS cluster",
    )
    with shuffled(spark) as shuffle_metrics:
        clustered = dict(embed_members(members, edges).collect())
    unclustered = dict(embed_members(members, edges.drop("cluster")).collect())
    assert np.allclose(
        [clustered[n] for n in range(2000)],
        [unclustered[n] for n in range(2000)],
        atol=1e-6,
    )
    assert shuffle_metrics.bytes < 8 * 2000 * 32 * 8


def test_large_cluster_is_partitioned_into_multiple_cells(spark):
    edges = (
        spark.range(5000)
        .selectExpr("0 AS a", "id AS b")
        .withColumn("cluster", lit(None).cast("string"))
    )
    cell_sizes = [
        row["count"]
        for row in partition_into_cells(edges, ["a", "b"], cell_size=500)
        .groupBy("cell")
        .count()
        .collect()
    ]
    assert sum(cell_sizes) == 5000
    assert max(cell_sizes) < 600
