"""Predefined network analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc_nulls_last, get_json_object

from grainhouse.operators.graph.communities import detect_communities
from grainhouse.operators.graph.components import connected_components
from grainhouse.operators.graph.embeddings import embed_vertices
from grainhouse.operators.graph.hops import shortest_path_lengths
from grainhouse.operators.graph.links import build_links
from grainhouse.operators.graph.pagerank import pagerank
from grainhouse.operators.graph.similarity import find_similar_members
from grainhouse.operators.graph.suggestions import suggest_links
from grainhouse.operators.graph.triangles import triangle_counts
from grainhouse.plans.graph import model as game_graph
from grainhouse.plans.networks import model
from grainhouse.sources.raw import ACTOR_FILMS, GAME_DETAILS, GAMES, TEAMS, read_table
from grainhouse.sources.scratch import materialize


def graph_top_partners(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Return each player's ``k`` most frequent teammates and ``k`` most frequent opponents."""
    player_games = game_graph.appearances(
        read_table(spark, source_dir, GAME_DETAILS), ["team_abbreviation", "pts"]
    )
    return model.top_partners(player_games, k)


def graph_degree_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count players by edge type and degree to reveal hubs and isolated players."""
    player_games = game_graph.appearances(
        read_table(spark, source_dir, GAME_DETAILS), ["team_abbreviation", "pts"]
    )
    return model.degree_distribution(player_games)


def teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return connected_components(_read_lineups(spark, source_dir)).toDF(
        "player_id", "component_id", "component_size"
    )


def player_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect communities of players who were frequently teammates."""
    return detect_communities(_read_lineups(spark, source_dir)).toDF(
        "player_id", "community_id", "community_size"
    )


def teammate_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's degree, triangle count and local clustering coefficient in the teammate graph."""
    lineups = _read_lineups(spark, source_dir)
    triangle_stats = (
        lineups.select("member")
        .distinct()
        .join(triangle_counts(build_links(lineups)), "member", "left")
    )
    return triangle_stats.fillna(0).toDF(
        "player_id", "teammates", "triangles", "clustering"
    )


def teammate_suggestions(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return each player's top ``k`` non-teammates, ranked by number of common teammates."""
    suggestions = suggest_links(build_links(_read_lineups(spark, source_dir)), k)
    return suggestions.selectExpr(
        "a AS player_id", "place", "b AS candidate_id", "common AS common_teammates"
    )


def player_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's weighted PageRank in the graph of teammates and opponents."""
    rosters = materialize(
        model.rosters_by_team(read_table(spark, source_dir, GAME_DETAILS))
    )
    return pagerank(rosters).withColumnRenamed("member", "player_id")


def approx_similar_players(
    spark: SparkSession, source_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Find player pairs with similar sets of games using an approximate similarity search."""
    pairs = find_similar_members(_read_rosters(spark, source_dir), threshold)
    return pairs.toDF("subject_id", "object_id", "common_games", "similarity")


def graph_vertex_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embed each player, team and game vertex as a unit vector, so that related vertices have similar embeddings.

    Use ``grainhouse.operators.graph.embeddings.find_nearest_neighbours`` to search the result.
    """
    player_games = materialize(
        game_graph.appearances(read_table(spark, source_dir, GAME_DETAILS))
    )
    games = read_table(spark, source_dir, GAMES)
    teams = read_table(spark, source_dir, TEAMS)
    vertices = game_graph.all_vertices(player_games, games, teams)
    edges = game_graph.plays_in_edges(player_games).unionByName(
        game_graph.plays_on_edges(player_games)
    )
    # Cluster by team: a game has two teams and a player has few, so a team's edges share most of their endpoints.
    cluster_key = coalesce(
        get_json_object("properties", "$.team_id"), "object_identifier"
    )
    return embed_vertices(vertices, edges, cluster=cluster_key)


def costar_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The co-occurrence graph of actors who share films."""
    return model.costar_pairs(read_table(spark, source_dir, ACTOR_FILMS))


def costar_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each actor's shortest path length from the actor with the most films, or null if unreachable."""
    actor_films = read_table(spark, source_dir, ACTOR_FILMS)
    casts = materialize(model.casts(actor_films))
    actors = actor_films.selectExpr("actorid AS member").distinct()
    film_counts = actors.join(casts.groupBy("member").count(), "member", "left")
    source_actor = materialize(
        film_counts.orderBy(desc_nulls_last("count"), "member")
        .limit(1)
        .select("member")
    )
    hops = actors.withColumn("source", source_actor.scalar()).join(
        shortest_path_lengths(casts, source_actor), "member", "left"
    )
    return hops.toDF("actorid", "source_actorid", "hops")


def _read_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize(model.lineups(read_table(spark, source_dir, GAME_DETAILS)))


def _read_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize(model.game_rosters(read_table(spark, source_dir, GAME_DETAILS)))
