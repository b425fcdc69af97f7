"""Source feed definitions and their data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grainhouse.operators.conform import SourceSpec
from grainhouse.plans.web import IS_LATE
from grainhouse.sources.raw import (
    ACTOR_FILMS,
    GAME_DETAILS,
    GAMES,
    USER_PROFILES,
    WEB_EVENTS,
    read_table,
)
from grainhouse.sources.table import Table


@dataclass(frozen=True)
class Feed:
    """A raw table, its mapping to the shared schema, and its row-level warning conditions.

    ``lookups`` are tables that supply additional columns for the mapping. Each must be unique on its key.
    """

    table: Table
    source: SourceSpec
    warnings: Mapping[str, str]
    lookups: tuple[Table, ...] = ()

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the raw table and left join its lookup tables, preserving the row count."""
        df = read_table(spark, source_dir, self.table)
        for lookup in self.lookups:
            df = df.join(
                read_table(spark, source_dir, lookup), list(lookup.key), "left"
            )
        return df


FEEDS = (
    Feed(
        ACTOR_FILMS,
        SourceSpec(
            "film",
            static={"entity_type": "actor", "metric_name": "votes"},
            fields={"entity_id": "actorid", "year": "year", "value": "votes"},
            checks={
                "no_year": "year IS NULL",
                "bad_value": "value IS NULL OR value < 0",
            },
        ),
        warnings={
            "year_missing": "year IS NULL",
            "rating_range": "rating < 1 OR rating > 10",
            "votes_negative": "votes < 0",
        },
    ),
    Feed(
        GAME_DETAILS,
        SourceSpec(
            "game",
            static={"entity_type": "player", "metric_name": "pts"},
            fields={
                "entity_id": "player_id",
                "year": "year(game_date_est)",
                "value": "pts",
            },
            checks={"no_entity": "entity_id IS NULL", "no_year": "year IS NULL"},
        ),
        # Cast to bigint before summing so that extreme values fail the check instead of overflowing.
        warnings={
            "points_sum": "pts <> 2 * bigint(fgm) + fg3m + ftm",
            "rebounds_sum": "reb <> bigint(oreb) + dreb",
            "shots_made": "fgm > fga",
        },
        lookups=(GAMES,),
    ),
    Feed(
        WEB_EVENTS,
        SourceSpec(
            "web",
            static={"entity_type": "user", "metric_name": "site_hits", "value": 1},
            fields={"entity_id": "user_id", "year": "year(event_time)"},
            checks={"no_year": "year IS NULL"},
        ),
        warnings={
            "user_missing": "user_id IS NULL",
            "time_missing": "event_time IS NULL",
            "late": IS_LATE,
        },
    ),
)

TABLES_WITH_ENUMS = (GAME_DETAILS, USER_PROFILES, WEB_EVENTS)

SHARED_COLUMNS = {
    "entity_type": "string",
    "entity_id": "string",
    "year": "int",
    "metric_name": "string",
    "value": "bigint",
}
_SOURCE_ENUM = {"source": tuple(feed.source.name for feed in FEEDS)}

ENTITY_METRICS = Table(
    "entity_metrics",
    {"source": "string", **SHARED_COLUMNS},
    enums=_SOURCE_ENUM,
    partition_by="source",
)

ENTITY_METRIC_REJECTS = Table(
    "entity_metrics_rejects",
    {**ENTITY_METRICS.columns, "problem": "string"},
    enums=_SOURCE_ENUM,
    partition_by="source",
)
