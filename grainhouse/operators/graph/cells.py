"""Edge partitioning for message passing without shuffling one value per edge.

Edges are partitioned into cells, each processed by a single task. A vertex value is shuffled once to each cell
containing that vertex's edges and joined to them locally. Sums are likewise pre-aggregated per destination vertex.
The cell assignment does not affect the result, but the fewer cells a vertex spans, the less data is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, count, lit, pmod, xxhash64

from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.session import configured

CELL_SIZE = 100_000


def partition_into_cells(
    links: DataFrame, endpoint_cols: Sequence[str], cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``endpoint_cols`` of each edge with its assigned ``cell``.

    Edges are grouped by the ``cluster`` column if present, otherwise by their first endpoint.
    Clusters with more than ``cell_size`` edges are salted across several cells to avoid task skew.
    """
    keyed = links.select(
        *endpoint_cols,
        xxhash64("cluster" if "cluster" in links.columns else endpoint_cols[0]).alias(
            "cluster"
        ),
    )
    cell_counts = keyed.groupBy("cluster").agg(
        ceil(count("*") / cell_size).alias("cells")
    )
    salt = pmod(xxhash64(*endpoint_cols), coalesce("cells", lit(1)))
    with_cell_counts = keyed.join(
        broadcast(cell_counts.filter("cells > 1")), "cluster", "left"
    )
    return with_cell_counts.select(
        *endpoint_cols, F.hash("cluster", salt).alias("cell")
    )


def build_routing_table(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Map each vertex in ``endpoint_col`` to every ``cell`` that contains one of its edges."""
    return links.select(endpoint_col, "cell").distinct()


def join_vertex_values(
    values: DataFrame, links: DataFrame, endpoint_col: str, routing_table: DataFrame
) -> DataFrame:
    """Join vertex ``values`` to edges on ``endpoint_col``, using a table from :func:`build_routing_table`.

    The result should be evaluated inside :func:`copartitioned_joins` to avoid an extra shuffle.
    """
    return repartition_for_fanout(links, "cell").join(
        repartition_for_fanout(values.join(routing_table, endpoint_col), "cell"),
        ["cell", endpoint_col],
    )


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets joins on cell and vertex reuse partitioning by cell without a shuffle."""
    return configured(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})
