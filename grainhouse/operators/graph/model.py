"""Property graph model with typed vertices and edges that store their properties in one JSON column.

Identifiers are strings, and vertices use the composite key (``identifier``, ``type``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    from_json,
    lit,
)

from grainhouse.functions.properties import build_json_object
from grainhouse.operators.dedupe import top_k


@dataclass(frozen=True)
class VertexKind:
    """A vertex type and the Spark SQL type of each of its properties."""

    type: str
    properties: Mapping[str, str]


@dataclass(frozen=True)
class EdgeKind:
    """One or more edge types that share the same endpoint kinds and property schema."""

    types: Sequence[str]
    subject: VertexKind
    object: VertexKind
    properties: Mapping[str, str]


def to_vertices(df: DataFrame, kind: VertexKind, id_col: str) -> DataFrame:
    """Convert each row to a vertex, reading each property from the column of the same name."""
    return df.select(
        col(id_col).cast("string").alias("identifier"),
        lit(kind.type).alias("type"),
        build_json_object(*kind.properties).alias("properties"),
    )


def to_edges(
    df: DataFrame,
    kind: EdgeKind,
    subject_id_col: str,
    object_id_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each row to an edge, passing through the columns in ``keep``.

    If ``kind`` has multiple types, each edge's type is read from the ``edge_type`` column.
    """
    edge_type = lit(kind.types[0]) if len(kind.types) == 1 else col("edge_type")
    return df.select(
        col(subject_id_col).cast("string").alias("subject_identifier"),
        lit(kind.subject.type).alias("subject_type"),
        col(object_id_col).cast("string").alias("object_identifier"),
        lit(kind.object.type).alias("object_type"),
        edge_type.alias("edge_type"),
        build_json_object(*kind.properties).alias("properties"),
        *keep,
    )


def typed_vertices(vertices: DataFrame, kind: VertexKind) -> DataFrame:
    """Filter vertices by ``kind`` and parse their properties into typed columns."""
    return with_properties(vertices.filter(col("type") == kind.type), kind.properties)


def typed_edges(edges: DataFrame, kind: EdgeKind) -> DataFrame:
    """Filter edges by ``kind`` and parse their properties into typed columns."""
    return with_properties(
        edges.filter(col("edge_type").isin(*kind.types)), kind.properties
    )


def join_end(
    edges: DataFrame, vertices: DataFrame, endpoint: str, how: str = "inner"
) -> DataFrame:
    """Join edges to vertices on their ``subject`` or ``object`` endpoint."""
    key_mapping = {"identifier": f"{endpoint}_identifier", "type": f"{endpoint}_type"}
    return edges.join(
        vertices.withColumnsRenamed(key_mapping), list(key_mapping.values()), how
    )


def dangling_edges(
    edges: DataFrame, vertices: DataFrame, endpoint: str = "object"
) -> DataFrame:
    """Return the edges whose ``endpoint`` has no matching vertex."""
    return join_end(edges, vertices, endpoint, "left_anti")


def vertex_counts(vertices: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each vertex ``type``."""
    return vertices.groupBy("type").agg(count("*").alias("row_count"))


def edge_counts(edges: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each edge ``type``."""
    return edges.groupBy(col("edge_type").alias("type")).agg(
        count("*").alias("row_count")
    )


def top_by_edge_property(
    vertices: DataFrame,
    edges: DataFrame,
    kind: EdgeKind,
    label_col: str,
    measure_col: str,
    k: int,
    nulls_first: bool = False,
) -> DataFrame:
    """Return the top ``k`` values of vertex property ``label_col`` by maximum ``measure_col`` on outgoing edges.

    Vertices with the same label are aggregated together, and ties are broken by ascending label.
    Labels whose measures are all null rank last unless ``nulls_first`` is set.
    """
    max_by_vertex = (
        typed_edges(edges, kind)
        .groupBy("subject_identifier", "subject_type")
        .agg(F.max(measure_col).alias(measure_col))
    )
    labelled = join_end(
        max_by_vertex, typed_vertices(vertices, kind.subject), "subject"
    )
    max_by_label = labelled.groupBy(label_col).agg(
        F.max(measure_col).alias(measure_col)
    )
    measure_desc = (
        desc_nulls_first(measure_col) if nulls_first else desc_nulls_last(measure_col)
    )
    return top_k(max_by_label, [measure_desc, asc_nulls_last(label_col)], k)


def with_properties(df: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    """Parse the given JSON properties of vertices or edges into typed columns. Missing properties are null."""
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in properties.items()
    )
    other_cols = [name for name in df.columns if name != "properties"]
    return df.withColumn("properties", from_json("properties", schema)).select(
        *other_cols, "properties.*"
    )
