"""Predefined data quality reports for the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grainhouse.functions.text import format_composite_key
from grainhouse.operators import quality
from grainhouse.operators.merge import union_with_source
from grainhouse.plans.games.model import FCT_GAME_DETAILS, build_fact_lines
from grainhouse.plans.quality import jobs
from grainhouse.plans.quality.model import FEEDS, TABLES_WITH_ENUMS
from grainhouse.sources.raw import (
    ACTOR_FILMS,
    GAME_DETAILS,
    GAMES,
    TEAMS,
    USER_PROFILES,
    WEB_EVENTS,
    read_table,
)
from grainhouse.sources.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeated or null keys of the raw tables, and those that the fact table would have if keyed by date."""
    violations_by_table = {
        table.name: _find_key_violations(
            read_table(spark, source_dir, table), table.key
        )
        for table in (ACTOR_FILMS, TEAMS, GAMES, GAME_DETAILS)
    }
    facts = build_fact_lines(
        read_table(spark, source_dir, GAME_DETAILS),
        read_table(spark, source_dir, GAMES),
        columns=[],
    )
    violations_by_table[FCT_GAME_DETAILS.name] = _find_key_violations(
        facts, ["game_date_est", "team_id", "player_id"]
    )
    return union_with_source(violations_by_table, "table_name")


def check_enum_values(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Report values outside each enum column's allowed set.

    With ``strict``, any violation raises ``DataQualityError``, so this can serve as a quality gate before a load.
    """
    violations_by_table = {
        table.name: quality.check_enums(
            read_table(spark, source_dir, table), table.enums
        )
        for table in TABLES_WITH_ENUMS
    }
    violations = union_with_source(violations_by_table, "table_name")
    if strict:
        quality.require_no_violations(
            violations, "the raw inputs have values outside their enums"
        )
    return violations


def game_details_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate box score keys and their conflicting columns to show what deduplication discards."""
    return quality.summarize_duplicates(
        read_table(spark, source_dir, GAME_DETAILS), GAME_DETAILS.key
    )


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that fail each warning check, per source."""
    failures_by_source = {
        feed.source.name: quality.count_failures(
            read_table(spark, source_dir, feed.table), feed.warnings
        )
        for feed in FEEDS
    }
    return union_with_source(failures_by_source, "source")


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each feed's arrival delays in days, which determine the lookback window that repair jobs need."""
    arrivals_by_table = {
        table.name: read_table(spark, source_dir, table).selectExpr(
            f"{event_time_col} AS happened", "loaded_on"
        )
        for table, event_time_col in [
            (WEB_EVENTS, "event_time"),
            (USER_PROFILES, "changed_at"),
        ]
    }
    return quality.summarize_arrival_delays(
        union_with_source(arrivals_by_table, "table_name"),
        "table_name",
        "happened",
        "loaded_on",
    )


def conform_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the film, game and web sources into a shared schema and return both valid and rejected rows."""
    return jobs.load_feeds(Warehouse.scratch(spark), source_dir)


def _find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return quality.check_primary_key(rows, key).select(
        format_composite_key(*key).alias("key_text"), "row_count", "has_null"
    )
