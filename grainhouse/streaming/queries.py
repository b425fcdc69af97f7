"""Predefined streaming queries. Each replays a raw table in micro-batches and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainhouse.streaming.jobs import replay_stream


def stream_users_cumulated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally build each user's list of active dates from web events."""
    return replay_stream(spark, source_dir, "date_lists")


def stream_array_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally build each user's monthly hit arrays, counting every row exactly once."""
    return replay_stream(spark, source_dir, "hit_arrays")


def stream_host_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally count deduplicated hits and distinct users per host and day."""
    return replay_stream(spark, source_dir, "host_days")


def stream_game_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build game facts from box-score rows that may have conflicting duplicates, and return the main columns."""
    dimensions = (
        "game_id",
        "game_date",
        "season",
        "team_id",
        "player_id",
        "is_playing_at_home",
    )
    facts = replay_stream(spark, source_dir, "game_facts")
    return facts.select(
        *(f"dim_{name}" for name in dimensions), "m_pts", "m_reb", "m_ast"
    )


def stream_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally build SCD Type 2 profile history from out-of-order records."""
    return replay_stream(spark, source_dir, "profile_history")


def stream_costar_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally build edges between actors who share films. A film's credits may span micro-batches."""
    return replay_stream(spark, source_dir, "costar_edges")
