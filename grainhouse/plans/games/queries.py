"""Predefined load jobs and analytical queries for the box-score facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.functions.dates import ONE_DAY
from grainhouse.plans.games import jobs, reports
from grainhouse.plans.games.model import ABSENCE_CODES
from grainhouse.plans.marts import analyses
from grainhouse.sources.raw import GAME_DETAILS, GAMES, read_table
from grainhouse.sources.warehouse import Warehouse

# Landing date cutoff that splits the feeds into an initial load and an incremental load.
STORED_THROUGH = date(2023, 1, 31)


def game_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and return the deduplicated box-score fact table."""
    return jobs.run_game_facts(Warehouse.scratch(spark), source_dir)


def game_fact_increment(
    spark: SparkSession, source_dir: str, stored_through: date = STORED_THROUGH
) -> DataFrame:
    """Load rows landed through ``stored_through``, merge later rows, and return each line with its change type."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_fact_increment(warehouse, source_dir, date.min, stored_through)
    lines = jobs.run_fact_increment(
        warehouse, source_dir, stored_through + ONE_DAY, date.max
    )
    return lines.drop(*(f"dim_{absence}" for absence in ABSENCE_CODES), "m_minutes")


def player_seasons_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect each player's seasons into a chronologically sorted array."""
    return reports.nested_seasons(*_read_box_scores(spark, source_dir))


def player_team_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's continuous stints with a single team."""
    return reports.team_stints(*_read_box_scores(spark, source_dir))


def player_season_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ranges of consecutive seasons in which a player had the same primary team and starter status."""
    return reports.season_history(*_read_box_scores(spark, source_dir))


def player_history_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the season history and audit it for inverted ranges, overlaps, redundant versions and gaps."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_season_history(warehouse, source_dir)
    return analyses.player_history_breaks(warehouse)


def player_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each player's absences by season and reason."""
    return reports.availability(*_read_box_scores(spark, source_dir))


def fact_metric_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate metrics by player and season, player and team, team and season, and season."""
    return reports.metric_rollups(*_read_box_scores(spark, source_dir))


def box_score_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each game's reported score against its players' points."""
    return reports.score_reconciliation(*_read_box_scores(spark, source_dir))


def approx_stat_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of points, rebounds and assists per season."""
    return reports.stat_percentiles(*_read_box_scores(spark, source_dir))


def _read_box_scores(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, GAME_DETAILS), read_table(
        spark, source_dir, GAMES
    )
