"""Transformations that model the player and actor networks as inputs to the graph operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
)

from grainhouse.operators.dedupe import top_per_group
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.skew import join_summary
from grainhouse.plans.graph.model import (
    PLAYER_PAIR,
    PLAYS_IN,
    appearances,
    player_pairs,
)


def game_rosters(game_details: DataFrame) -> DataFrame:
    """Return the distinct (game, player) memberships, covering both teams."""
    return (
        game_details.filter(isnotnull("player_id"))
        .selectExpr("game_id AS `group`", "player_id AS member")
        .distinct()
    )


def rosters_by_team(game_details: DataFrame) -> DataFrame:
    """Return the :func:`game_rosters` memberships with ``cluster`` set to the team ID, falling back to the game ID."""
    memberships = game_details.filter(isnotnull("player_id")).selectExpr(
        "game_id AS `group`", "player_id AS member", "team_id"
    )
    return memberships.groupBy("group", "member").agg(
        coalesce(F.min("team_id"), "group").alias("cluster")
    )


def lineups(game_details: DataFrame) -> DataFrame:
    """Return player memberships grouped by game and team. A player with a null team forms a singleton group."""
    lineup_key_expr = "coalesce(concat(game_id, ' team ', team_abbreviation), concat(game_id, ' player ', player_id))"
    return appearances(game_details, ["team_abbreviation"]).selectExpr(
        f"{lineup_key_expr} AS `group`", "player_id AS member"
    )


def casts(actor_films: DataFrame) -> DataFrame:
    """Return the distinct (film, actor) memberships."""
    return (
        actor_films.filter(isnotnull("filmid"))
        .selectExpr("filmid AS `group`", "actorid AS member")
        .distinct()
    )


def costar_pairs(actor_films: DataFrame) -> DataFrame:
    """Return each pair of co-stars with the count, first year and last year of their shared films."""
    film_years = actor_films.groupBy(col("filmid").alias("group")).agg(
        F.min("year").alias("year")
    )
    return (
        generate_group_pairs(
            join_summary(casts(actor_films), film_years, ["group"]), "group", "member"
        )
        .groupBy(
            col("a_member").alias("subject_identifier"),
            col("b_member").alias("object_identifier"),
        )
        .agg(
            count("*").alias("num_films"),
            F.min("a_year").alias("first_year"),
            F.max("a_year").alias("last_year"),
        )
    )


def bidirectional_pairs(player_games: DataFrame) -> DataFrame:
    """Expand each player pair into two rows, one per direction."""
    return player_pairs(player_games).selectExpr(
        "stack(2, subject_id, object_id, subject_points, object_id, subject_id, object_points)"
        " AS (player_id, partner_id, points)",
        "edge_type",
        "num_games",
    )


def top_partners(player_games: DataFrame, k: int) -> DataFrame:
    """Return each player's ``k`` most frequent teammates and opponents."""
    ranked = top_per_group(
        bidirectional_pairs(player_games),
        ["player_id", "edge_type"],
        [desc("num_games"), asc("partner_id")],
        k,
    )
    return ranked.select(
        "player_id", "edge_type", "place", "partner_id", "num_games", "points"
    )


def degree_distribution(player_games: DataFrame) -> DataFrame:
    """Count players by edge type and degree, including degree 0."""
    edge_types = [*PLAYER_PAIR.types, *PLAYS_IN.types]
    endpoints = (
        bidirectional_pairs(player_games)
        .select("player_id", "edge_type")
        .union(player_games.select("player_id", lit(PLAYS_IN.types[0])))
    )
    degrees = endpoints.groupBy("player_id").agg(
        *(
            count_if(col("edge_type") == edge_type).alias(edge_type)
            for edge_type in edge_types
        )
    )
    degrees_by_type = degrees.unpivot("player_id", edge_types, "edge_type", "degree")
    return degrees_by_type.groupBy("edge_type", "degree").agg(
        count("*").alias("players")
    )
