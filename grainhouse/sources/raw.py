"""Raw table definitions and readers.

Keys and enums declare each feed's expected constraints. The feeds violate them, so they are not
enforced on read: the quality reports measure the violations and the models clean them up.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.sources.table import Table

# Box score counting statistics, in column order.
BOX_SCORE_STATS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)

ACTOR_FILMS = Table(
    "actor_films",
    {
        "actorid": "string",
        "actor": "string",
        "film": "string",
        "year": "int",
        "votes": "int",
        "rating": "decimal(3,1)",
        "filmid": "bigint",
    },
    key=("actorid", "filmid"),
)

TEAMS = Table(
    "teams",
    {
        "team_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "yearfounded": "int",
    },
    key=("team_id",),
)

GAMES = Table(
    "games",
    {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "pts_home": "int",
        "pts_away": "int",
        "home_team_wins": "int",
    },
    key=("game_id",),
)

GAME_DETAILS = Table(
    "game_details",
    {
        "game_id": "bigint",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "comment": "string",
        "min": "string",
        **dict.fromkeys(BOX_SCORE_STATS, "int"),
    },
    key=("game_id", "team_id", "player_id"),
    enums={"start_position": ("F", "C", "G")},
)

WEB_EVENTS = Table(
    "web_events",
    {
        "user_id": "bigint",
        "event_time": "timestamp_ntz",
        "host": "string",
        "url": "string",
        "referrer": "string",
        "device_type": "string",
        "loaded_on": "date",
    },
    enums={"device_type": ("phone", "desktop", "tablet", "bot")},
)

USER_PROFILES = Table(
    "user_profiles",
    {
        "record_id": "bigint",
        "user_id": "bigint",
        "changed_at": "timestamp_ntz",
        "birth_date": "date",
        "weight_kg": "decimal(4,1)",
        "notification_channel": "string",
        "loaded_on": "date",
    },
    key=("record_id",),
    enums={"notification_channel": ("SMS", "Email", "Push")},
)

RAW_TABLES = (ACTOR_FILMS, TEAMS, GAMES, GAME_DETAILS, WEB_EVENTS, USER_PROFILES)

# Variants of the raw tables with an ingestion date column, for incremental loads.
FEED_TABLES = tuple(
    Table(
        f"{table.name}_feed",
        {**table.columns, "loaded_on": "date"},
        table.key,
        table.enums,
    )
    for table in (ACTOR_FILMS, TEAMS, GAMES, GAME_DETAILS)
)
ACTOR_FILMS_FEED, TEAMS_FEED, GAMES_FEED, GAME_DETAILS_FEED = FEED_TABLES


def get_table_path(source_dir: str, table: Table) -> str:
    """Return the path of a raw table's Parquet file or folder."""
    return f"{source_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(table.schema).parquet(get_table_path(source_dir, table))


def read_feed_between(
    spark: SparkSession, source_dir: str, feed: Table, start_date: date, end_date: date
) -> DataFrame:
    """Read the feed rows ingested from ``start_date`` through ``end_date``, dropping ``loaded_on``."""
    date_filter = f"loaded_on BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
    return read_table(spark, source_dir, feed).filter(date_filter).drop("loaded_on")
