"""Predefined load and traversal queries for the game graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from grainhouse.functions.dates import ONE_DAY
from grainhouse.operators.graph.model import (
    EdgeKind,
    VertexKind,
    dangling_edges,
    typed_edges,
    typed_vertices,
    vertex_counts,
    with_properties,
)
from grainhouse.operators.merge import get_unchanged_rows
from grainhouse.operators.sieve import prefiltered_anti_join, prefiltered_semi_join
from grainhouse.plans.games.queries import STORED_THROUGH
from grainhouse.plans.graph import increments, jobs, model
from grainhouse.plans.graph.lineups import append_revision
from grainhouse.plans.graph.model import EDGES, PLAYER_PAIR, VERTICES
from grainhouse.sources.raw import GAME_DETAILS, GAMES, TEAMS, read_table
from grainhouse.sources.scratch import materialize
from grainhouse.sources.warehouse import Warehouse

_EDGE_ID_COLUMNS = ["subject_identifier", "object_identifier", "edge_type"]


def game_graph_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full graph job and count the stored vertices and edges by type."""
    return jobs.run_game_graph(Warehouse.scratch(spark), source_dir)


def graph_game_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return one vertex per game, with its scores and winning team."""
    return _round_trip_vertices(
        model.game_vertices(read_table(spark, source_dir, GAMES)), model.GAME
    )


def graph_team_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return one vertex per team."""
    return _round_trip_vertices(
        model.team_vertices(read_table(spark, source_dir, TEAMS)), model.TEAM
    )


def graph_player_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return one vertex per player, with name, game count, total points and teams."""
    return _round_trip_vertices(
        model.player_vertices(_read_appearances(spark, source_dir)), model.PLAYER
    )


def graph_plays_in_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return an edge from each player to each of their games."""
    return _round_trip_edges(
        model.plays_in_edges(_read_appearances(spark, source_dir)), model.PLAYS_IN
    )


def graph_plays_on_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return an edge from each player to each of their teams."""
    appearances_df = model.appearances(
        read_table(spark, source_dir, GAME_DETAILS), ["team_id"]
    )
    return _round_trip_edges(model.plays_on_edges(appearances_df), model.PLAYS_ON)


def graph_player_pair_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the teammate and opponent edges between all players who appeared in the same game."""
    appearances_df = model.appearances(
        read_table(spark, source_dir, GAME_DETAILS), ["team_abbreviation", "pts"]
    )
    return _round_trip_edges(model.player_pair_edges(appearances_df), PLAYER_PAIR)


def graph_edges_season_merge(
    spark: SparkSession, source_dir: str, season: int = 2022
) -> DataFrame:
    """Load edges for games outside ``season``, merge that season, and return pair edges with their ``change`` type."""
    warehouse = Warehouse.scratch(spark)
    details = read_table(spark, source_dir, GAME_DETAILS)
    new_games = read_table(spark, source_dir, GAMES).filter(col("season") == season)
    append_revision(
        warehouse,
        materialize(prefiltered_anti_join(details, new_games, ["game_id"])),
        step="earlier games",
    )
    increments.apply_pending_revisions(warehouse, PLAYER_PAIR.types)
    columns = [*_EDGE_ID_COLUMNS, "properties"]
    existing_edges = warehouse.read(EDGES).select(*columns)

    append_revision(
        warehouse,
        materialize(prefiltered_semi_join(details, new_games, ["game_id"])),
        step=f"season {season}",
    )
    # Changes are read from the published files. New games produce no retractions, so no edges are deleted.
    changes = increments.apply_pending_revisions(warehouse, PLAYER_PAIR.types).select(
        *columns, "change"
    )
    unchanged_edges = get_unchanged_rows(
        existing_edges, changes.filter("change <> 'inserted'"), _EDGE_ID_COLUMNS
    ).withColumn("change", lit("kept"))
    # Finding unchanged edges scans the existing edges twice, so parse the properties afterwards.
    return typed_edges(unchanged_edges.unionByName(changes), PLAYER_PAIR).select(
        *_EDGE_ID_COLUMNS, *PLAYER_PAIR.properties, "change"
    )


def game_graph_increment(
    spark: SparkSession, source_dir: str, stored_through: date = STORED_THROUGH
) -> DataFrame:
    """Build the graph from rows landed through ``stored_through``, merge later rows, and return the changed edges."""
    warehouse = Warehouse.scratch(spark)
    increments.run_graph_increment(warehouse, source_dir, date.min, stored_through)
    changes = increments.run_graph_increment(
        warehouse, source_dir, stored_through + ONE_DAY, date.max
    )
    properties = {**model.PLAYS_IN.properties, **PLAYER_PAIR.properties}
    return with_properties(changes, properties).select(
        *_EDGE_ID_COLUMNS, *properties, "change"
    )


def graph_inferred_vertices(
    spark: SparkSession, source_dir: str, stored_through: date = STORED_THROUGH
) -> DataFrame:
    """Load two batches, inferring missing vertices, and return each game and team with its state after each batch."""
    warehouse = Warehouse.scratch(spark)
    join_keys = list(VERTICES.key)
    membership_edge_types = (*model.PLAYS_IN.types, *model.PLAYS_ON.types)

    def load_batch(start_date: date, end_date: date) -> DataFrame:
        increments.run_graph_increment(
            warehouse,
            source_dir,
            start_date,
            end_date,
            model.VERTEX_TYPES + membership_edge_types,
            infer=True,
        )
        state = when(
            col("properties") == model.INFERRED_PROPERTIES, "inferred"
        ).otherwise("real")
        return warehouse.read(VERTICES, [model.GAME.type, model.TEAM.type]).withColumn(
            "state", state
        )

    before_df = load_batch(date.min, stored_through).select(
        *join_keys, col("state").alias("state_before")
    )
    properties = {**model.GAME.properties, "abbreviation": "string"}
    after_df = with_properties(
        load_batch(stored_through + ONE_DAY, date.max), properties
    )
    in_degrees = (
        warehouse.read(EDGES)
        .groupBy("object_identifier", "object_type")
        .count()
        .toDF(*join_keys, "players")
    )
    joined_df = after_df.join(before_df, join_keys, "left").join(
        in_degrees, join_keys, "left"
    )
    joined_df = joined_df.fillna({"state_before": "absent", "players": 0})
    return joined_df.select(*join_keys, "state", "state_before", *properties, "players")


def graph_vertex_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the vertices built from the raw inputs by type, without writing them."""
    games = read_table(spark, source_dir, GAMES)
    teams = read_table(spark, source_dir, TEAMS)
    return vertex_counts(
        model.all_vertices(_read_appearances(spark, source_dir), games, teams)
    )


def graph_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten player names by points in a single game."""
    appearances_df = _read_appearances(spark, source_dir)
    return model.top_scorers(
        model.player_vertices(appearances_df), model.plays_in_edges(appearances_df)
    )


def graph_player_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's win record from game vertices and their incoming edges."""
    games = model.game_vertices(read_table(spark, source_dir, GAMES))
    return model.win_records(
        games, model.plays_in_edges(_read_appearances(spark, source_dir))
    )


def graph_dangling_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the edges that reference a missing game or team vertex."""
    appearances_df = _read_appearances(spark, source_dir)
    edges = model.plays_in_edges(appearances_df).unionByName(
        model.plays_on_edges(appearances_df)
    )
    games = read_table(spark, source_dir, GAMES)
    teams = read_table(spark, source_dir, TEAMS)
    vertices = model.game_vertices(games).unionByName(model.team_vertices(teams))
    return dangling_edges(edges, vertices).select(
        "subject_identifier", "object_identifier", "object_type", "edge_type"
    )


def _read_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.appearances(read_table(spark, source_dir, GAME_DETAILS))


def _round_trip_vertices(vertices: DataFrame, kind: VertexKind) -> DataFrame:
    warehouse = Warehouse.scratch(vertices.sparkSession)
    jobs.load_vertices(warehouse, vertices, kind)
    return typed_vertices(warehouse.read(VERTICES), kind)


def _round_trip_edges(edges: DataFrame, kind: EdgeKind) -> DataFrame:
    warehouse = Warehouse.scratch(edges.sparkSession)
    jobs.load_edges(warehouse, edges, kind)
    return typed_edges(warehouse.read(EDGES), kind)
