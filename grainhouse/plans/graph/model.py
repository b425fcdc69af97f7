"""Vertex and edge definitions and traversals for the game graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from grainhouse.functions.arrays import collect_distinct
from grainhouse.operators.dedupe import dedupe, dedupe_wide
from grainhouse.operators.graph import model as graph
from grainhouse.operators.graph.model import EdgeKind, VertexKind
from grainhouse.operators.merge import union_all
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.sieve import mark_candidates
from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.plans.games.model import DEDUP_ORDER
from grainhouse.sources.raw import GAME_DETAILS
from grainhouse.sources.table import Table

PLAYER = VertexKind(
    "player",
    {
        "player_name": "string",
        "number_of_games": "bigint",
        "total_points": "bigint",
        "teams": "array<bigint>",
    },
)
TEAM = VertexKind(
    "team",
    {
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "year_founded": "int",
    },
)
GAME = VertexKind(
    "game", {"pts_home": "int", "pts_away": "int", "winning_team": "bigint"}
)

PLAYER_PAIR = EdgeKind(
    ("plays_against", "shares_team"),
    PLAYER,
    PLAYER,
    {"num_games": "bigint", "subject_points": "bigint", "object_points": "bigint"},
)
PLAYS_IN = EdgeKind(
    ("plays_in",),
    PLAYER,
    GAME,
    {
        "start_position": "string",
        "pts": "int",
        "team_id": "bigint",
        "team_abbreviation": "string",
    },
)
PLAYS_ON = EdgeKind(("plays_on",), PLAYER, TEAM, {"num_games": "bigint"})

VERTEX_TYPES = (PLAYER.type, TEAM.type, GAME.type)
EDGE_TYPES = (*PLAYER_PAIR.types, *PLAYS_IN.types, *PLAYS_ON.types)

VERTICES = Table(
    "vertices",
    {"identifier": "string", "type": "string", "properties": "string"},
    key=("identifier", "type"),
    enums={"type": VERTEX_TYPES},
    partition_by="type",
)

_EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)
EDGES = Table(
    "edges",
    dict.fromkeys([*_EDGE_KEY, "properties"], "string"),
    key=_EDGE_KEY,
    enums={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
    partition_by="edge_type",
)

GRAPH_REJECTS = Table("graph_rejects", GAME_DETAILS.columns)

# Every revision of each game's lineup. A game with all appearances deleted has one tombstone row with a null player.
LINEUPS = Table(
    "lineups",
    {**GAME_DETAILS.columns, "revision": "int"},
    partition_by="revision",
    sort_by=("game_id",),
)

# Properties of the placeholder vertex for a game or team that has not arrived yet.
INFERRED_PROPERTIES = '{"inferred":true}'

APPEARANCE_KEY = ("game_id", "player_id")
PAIR_KEY = ("subject_id", "object_id", "edge_type")
APPEARANCE_COLUMNS = (
    "pts",
    "team_id",
    "team_abbreviation",
    "player_name",
    "start_position",
)
_PAIRED_COLUMNS = (*APPEARANCE_KEY, "team_abbreviation", "pts")

# Players with more games than this are hot keys, and their pairs are aggregated across multiple tasks.
_BUSY_GAMES = 5_000


def appearances(
    details: DataFrame, columns: Sequence[str] | None = APPEARANCE_COLUMNS
) -> DataFrame:
    """Deduplicate to one box-score line per game and player, even if the player is listed under both teams.

    Vertices and edges are all built from these lines, so their totals are consistent.
    """
    lines = details.filter(isnotnull("player_id"))
    if columns is None:
        return dedupe_wide(lines, APPEARANCE_KEY, DEDUP_ORDER)
    return dedupe(lines, APPEARANCE_KEY, DEDUP_ORDER, columns)


def game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game. The winner defaults to the visitor unless ``home_team_wins`` is 1."""
    winner = when(col("home_team_wins") == 1, col("home_team_id")).otherwise(
        col("visitor_team_id")
    )
    return graph.to_vertices(games.withColumn("winning_team", winner), GAME, "game_id")


def team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team, deduplicating so that all its properties come from a single source row."""
    unique_teams = dedupe(teams, ["team_id"]).withColumnRenamed(
        "yearfounded", "year_founded"
    )
    return graph.to_vertices(unique_teams, TEAM, "team_id")


def player_vertices(lines: DataFrame) -> DataFrame:
    """Build one vertex per player, with career totals over their appearances."""
    career_totals = lines.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        count("*").alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        collect_distinct("team_id").alias("teams"),
    )
    return graph.to_vertices(career_totals, PLAYER, "player_id")


def all_vertices(lines: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the union of the player, team and game vertices."""
    return union_all(
        [player_vertices(lines), team_vertices(teams), game_vertices(games)]
    )


def plays_in_edges(lines: DataFrame) -> DataFrame:
    """Build one player-to-game edge per appearance."""
    return graph.to_edges(lines, PLAYS_IN, "player_id", "game_id")


def plays_on_edges(lines: DataFrame) -> DataFrame:
    """Build an edge from each player to each team they have appeared for."""
    game_counts = (
        lines.filter(isnotnull("team_id"))
        .groupBy("player_id", "team_id")
        .agg(count("*").alias("num_games"))
    )
    return graph.to_edges(game_counts, PLAYS_ON, "player_id", "team_id")


def player_pairs(lines: DataFrame) -> DataFrame:
    """Aggregate games and points per player pair and ``edge_type``, with the larger ID in ``subject_id``."""
    return _aggregate_pairs(
        _pair_players_by_game(lines.select(*_PAIRED_COLUMNS)),
        count("*").alias("num_games"),
        F.sum("a_pts").alias("subject_points"),
        F.sum("b_pts").alias("object_points"),
    )


def pair_gains(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the deltas to :func:`player_pairs` for changed games, with the retracted game count in ``withdrawn``.

    Pairs of unchanged lines produce no delta, so a correction only aggregates the pairs involving the corrected line.
    """
    combined = union_all(
        lines.select(*_PAIRED_COLUMNS, lit(is_new).alias("now"))
        for lines, is_new in ((before, False), (after, True))
    )
    versions = combined.groupBy(*_PAIRED_COLUMNS).agg(
        expr("bool_or(NOT now) AS was"), expr("bool_or(now) AS now")
    )
    sign = expr("int(a_now AND b_now) - int(a_was AND b_was) AS sign")
    return _aggregate_pairs(
        _pair_players_by_game(versions, sign).filter("sign <> 0"),
        expr("sum(sign) AS num_games"),
        expr("sum(sign * bigint(a_pts)) AS subject_points"),
        expr("sum(sign * bigint(b_pts)) AS object_points"),
        expr("count_if(sign < 0) AS withdrawn"),
    )


def player_pair_edges(lines: DataFrame) -> DataFrame:
    """Build one edge per pair of teammates and one per pair of opponents."""
    return graph.to_edges(player_pairs(lines), PLAYER_PAIR, "subject_id", "object_id")


def top_scorers(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` player names by points in a single game, with null points sorted last."""
    ranked = graph.top_by_edge_property(
        vertices, edges, PLAYS_IN, "player_name", "pts", k
    )
    return ranked.withColumnRenamed("pts", "max_points_in_game")


def win_records(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each player's win record by comparing the team on each ``plays_in`` edge with the game's winner."""
    player_games = graph.join_end(
        graph.typed_edges(edges, PLAYS_IN),
        graph.typed_vertices(vertices, GAME),
        "object",
    )
    is_win = col("team_id") == col("winning_team")
    return player_games.groupBy(
        col("subject_identifier").cast("bigint").alias("player_id")
    ).agg(
        count("*").alias("games"),
        count_if(is_win).alias("wins"),
        (count_if(is_win) / count("*")).alias("win_share"),
        F.sum(when(is_win, col("pts"))).alias("pts_in_wins"),
    )


def _pair_players_by_game(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per game and player pair. ``lane`` is a salt that spreads a hot key's pairs across partitions."""
    hot_keys = lines.groupBy("player_id").count().filter(col("count") > _BUSY_GAMES)
    return generate_group_pairs(
        mark_candidates(lines, hot_keys, ["player_id"], "is_busy"),
        "game_id",
        "player_id",
    ).select(
        col("a_player_id").alias("subject_id"),
        # Both sides of the self-join need the same columns, so they share one scan and one shuffle.
        expr("IF(a_is_busy OR b_is_busy, b_player_id, 0) AS lane"),
        "a_pts",
        *extra_columns,
        expr("(a_team_abbreviation = b_team_abbreviation) IS TRUE AS same_side"),
        "b_pts",
        col("b_player_id").alias("object_id"),
    )


def _aggregate_pairs(pairs: DataFrame, *aggregations: Column) -> DataFrame:
    # A task rarely sees a pair twice, so partial aggregation saves little. Rows with the same subject compress well.
    grouped = repartition_for_fanout(pairs, "subject_id", "lane").groupBy(
        "subject_id", "lane", "object_id", "same_side"
    )
    edge_type = expr("IF(same_side, 'shares_team', 'plays_against')")
    return (
        grouped.agg(*aggregations)
        .withColumn("edge_type", edge_type)
        .drop("lane", "same_side")
    )
