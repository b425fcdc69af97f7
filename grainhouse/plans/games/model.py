"""The box-score fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grainhouse.functions.text import parse_clock_minutes, contains_token
from grainhouse.operators.dedupe import dedupe, dedupe_wide
from grainhouse.operators.facts import build_fact
from grainhouse.sources.raw import BOX_SCORE_STATS, GAME_DETAILS, GAMES
from grainhouse.sources.table import Table

# Maps each absence type to its code in a box-score line's comment column.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

# Deduplication keeps the line with the most points; the remaining columns break ties, in schema order.
DEDUP_ORDER = ("pts",)

HAS_REQUIRED_IDS = "team_id IS NOT NULL AND player_id IS NOT NULL"

FCT_GAME_DETAILS = Table(
    "fct_game_details",
    {
        "dim_game_id": "bigint",
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        **{f"dim_{absence}": "boolean" for absence in ABSENCE_CODES},
        "m_minutes": "double",
        **{f"m_{stat}": "int" for stat in BOX_SCORE_STATS},
    },
    # Keyed by game rather than by date, because a team can play twice in a day.
    key=("dim_game_id", "dim_team_id", "dim_player_id"),
    partition_by="dim_season",
)

GAME_DETAILS_REJECTS = Table("fct_game_details_rejects", GAME_DETAILS.columns)

# Incremental load state: all games seen so far and the top-ranked line per key, even if not yet in the fact table.
KNOWN_GAMES = Table("known_games", GAMES.columns, key=GAMES.key, sort_by=GAMES.key)
DEDUPLICATED_LINES = Table(
    "kept_lines", GAME_DETAILS.columns, key=GAME_DETAILS.key, sort_by=("game_id",)
)

SEASON_HISTORY = Table(
    "player_season_history",
    {
        "player_id": "bigint",
        "team_id": "bigint",
        "is_starter": "boolean",
        "start_season": "int",
        "end_season": "int",
    },
    key=("player_id", "start_season"),
)


def deduplicate_lines(
    details: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate lines by game, team and player. Pass the required ``columns`` to let the scan prune later ones."""
    if columns is None:
        return dedupe_wide(
            details.filter(HAS_REQUIRED_IDS), GAME_DETAILS.key, DEDUP_ORDER
        )
    return dedupe(
        details.filter(HAS_REQUIRED_IDS), GAME_DETAILS.key, DEDUP_ORDER, columns
    )


def build_fact_lines(
    details: DataFrame, games: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Inner-join box-score lines to their games, deduplicating first to keep duplicates out of the join."""
    return deduplicate_lines(details, columns).join(games, "game_id")


def game_facts(lines: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Build fact table rows from joined box-score lines, retaining any raw columns in ``passthrough_cols``."""
    dimension_cols = (
        "game_id",
        "season",
        "team_id",
        "player_id",
        "player_name",
        "start_position",
    )
    dimensions = {
        **{name: col(name) for name in dimension_cols},
        "game_date": col("game_date_est"),
        "is_playing_at_home": col("team_id") == col("home_team_id"),
        **{
            absence: contains_token(col("comment"), code)
            for absence, code in ABSENCE_CODES.items()
        },
    }
    measures = {
        "minutes": parse_clock_minutes(col("min")),
        **{stat: col(stat) for stat in BOX_SCORE_STATS},
    }
    return build_fact(lines, dimensions, measures, passthrough_cols)
