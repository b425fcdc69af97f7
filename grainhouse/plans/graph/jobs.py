"""Full loads of the ``vertices`` and ``edges`` tables, or of a single vertex or edge kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from grainhouse.operators.graph.model import (
    EdgeKind,
    VertexKind,
    edge_counts,
    vertex_counts,
)
from grainhouse.operators.merge import union_with_source
from grainhouse.plans.graph import model
from grainhouse.plans.graph.model import EDGES, GRAPH_REJECTS, LINEUPS, VERTICES
from grainhouse.plans.reporting import log_preview
from grainhouse.sources.raw import GAME_DETAILS, GAMES, TEAMS, read_table
from grainhouse.sources.scratch import materialize
from grainhouse.sources.warehouse import Warehouse


def load_vertices(warehouse: Warehouse, vertices: DataFrame, kind: VertexKind) -> None:
    """Overwrite the partition for one vertex kind, leaving other partitions unchanged."""
    warehouse.overwrite_partitions(
        VERTICES, vertices, [kind.type], step=f"load {kind.type}"
    )


def load_edges(warehouse: Warehouse, edges: DataFrame, kind: EdgeKind) -> None:
    """Overwrite the partitions for one edge kind, leaving other partitions unchanged."""
    _require_no_increments(warehouse)
    warehouse.overwrite_partitions(
        EDGES, edges, kind.types, step=f"load {', '.join(kind.types)}"
    )


def load_graph(
    warehouse: Warehouse, details: DataFrame, games: DataFrame, teams: DataFrame
) -> None:
    """Overwrite all vertices and the player-to-game and player-to-player edges."""
    _require_no_increments(warehouse)
    warehouse.overwrite(
        GRAPH_REJECTS, details.filter(isnull("player_id")), step="set aside"
    )
    lines = materialize(model.appearances(details))
    warehouse.overwrite(
        VERTICES, model.all_vertices(lines, games, teams), step="load all"
    )
    edges = model.player_pair_edges(lines).unionByName(model.plays_in_edges(lines))
    warehouse.overwrite_partitions(
        EDGES, edges, [*model.PLAYER_PAIR.types, *model.PLAYS_IN.types], step="load all"
    )


def run_game_graph(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Load the graph from the raw inputs, log its top scorers and return the stored row counts by type."""
    load_graph(
        warehouse,
        *(
            read_table(warehouse.spark, source_dir, table)
            for table in (GAME_DETAILS, GAMES, TEAMS)
        ),
    )
    vertices = warehouse.read(VERTICES)
    edges = warehouse.read(EDGES)
    log_preview("Most points in one game", model.top_scorers(vertices, edges))
    counts = {VERTICES.name: vertex_counts(vertices), EDGES.name: edge_counts(edges)}
    return union_with_source(counts, "table_name")


def _require_no_increments(warehouse: Warehouse) -> None:
    if warehouse.is_loaded(LINEUPS):
        raise ValueError(
            f"{EDGES.name} is loaded by increments here, and cannot be replaced whole"
        )
