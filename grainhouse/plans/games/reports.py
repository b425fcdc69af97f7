"""Player histories and metrics over the box-score facts.

Each report deduplicates only the columns it needs, which yields the same rows as the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    struct,
    trunc,
    try_divide,
    when,
)

from grainhouse.functions.text import contains_token
from grainhouse.operators.cumulative import nest_history
from grainhouse.operators.facts import aggregate_levels
from grainhouse.operators.runs import collapse_runs
from grainhouse.operators.scd import SCD2Spec, scd2_backfill
from grainhouse.operators.sketches import estimate_percentiles
from grainhouse.plans.games.model import (
    ABSENCE_CODES,
    deduplicate_lines,
    build_fact_lines,
)
from grainhouse.sources.scratch import materialize

HEADLINE_STATS = ("pts", "reb", "ast")
PERCENTS = (25, 50, 75, 90, 99)

TEAM_STINT_SPEC = SCD2Spec(
    keys=("player_id",), tracked=("team_id",), start="start_date", end="end_date"
)
SEASON_HISTORY_SPEC = SCD2Spec(
    keys=("player_id",),
    tracked=("team_id", "is_starter"),
    start="start_season",
    end="end_season",
)

ROLLUP_LEVELS = {
    "player_season": ("player_id", "season"),
    "player_team": ("player_id", "team_id"),
    "team_season": ("team_id", "season"),
    "season": ("season",),
}


def nested_seasons(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per player with a chronological array of season totals."""
    game_totals = (
        deduplicate_lines(details, HEADLINE_STATS)
        .groupBy("game_id", "player_id")
        .agg(*_sum_columns(HEADLINE_STATS))
    )
    with_season = game_totals.join(games.filter(isnotnull("season")), "game_id")
    season_totals = with_season.groupBy("player_id", "season").agg(
        count("*").alias("games"), *_sum_columns(HEADLINE_STATS)
    )
    return nest_history(
        season_totals,
        ["player_id"],
        "season",
        ["games", *HEADLINE_STATS],
        into="seasons",
    ).selectExpr(
        "player_id",
        "seasons[0].season AS first_season",
        "element_at(seasons, -1).season AS last_season",
        "seasons",
    )


def team_stints(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per player and stint (consecutive games with the same team)."""
    lines = build_fact_lines(
        details, games.filter(isnotnull("game_date_est")), columns=[]
    )
    stints = collapse_runs(
        lines,
        TEAM_STINT_SPEC,
        ["game_date_est", "game_id", "team_id"],
        block=trunc("game_date_est", "week"),
    )
    return stints.selectExpr(
        "player_id",
        "int(run) AS stint",
        "team_id",
        "start_date",
        "end_date",
        "facts AS games",
    )


def season_history(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each player's primary team and starter status. A missed season ends a version."""
    per_team = (
        _season_lines(details, games, ["start_position"])
        .groupBy("player_id", "season", "team_id")
        .agg(
            count("*").alias("lines"),
            bool_or(isnotnull("start_position")).alias("is_starter"),
        )
    )
    season_snapshots = per_team.groupBy("player_id", "season").agg(
        F.min(struct(-col("lines"), "team_id"))["team_id"].alias("team_id"),
        bool_or("is_starter").alias("is_starter"),
    )
    return scd2_backfill(season_snapshots, SEASON_HISTORY_SPEC, "season")


def availability(details: DataFrame, games: DataFrame) -> DataFrame:
    """Compute games listed, absence counts by type and the overall absence rate per player and season."""
    absence_flags = {
        absence: contains_token(col("comment"), code)
        for absence, code in ABSENCE_CODES.items()
    }
    return (
        _season_lines(details, games, ["comment"])
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("listed"),
            *(
                count_if(is_absent).alias(absence)
                for absence, is_absent in absence_flags.items()
            ),
            (count_if(greatest(*absence_flags.values())) / count("*")).alias(
                "missed_share"
            ),
        )
    )


def metric_rollups(details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate metrics at several grains, computing the non-additive distinct counts and field-goal ratio per grain.

    Only the game count needs row-level facts. Everything else rolls up from one row per player, team and
    season, which avoids the 12x expansion of the facts that two distinct counts at four grains would cause.
    """
    lines = materialize(
        _season_lines(
            details, games.select("game_id", "season"), [*HEADLINE_STATS, "fgm", "fga"]
        )
    )
    dimensions = ["player_id", "team_id", "season"]
    preaggregated = lines.groupBy(*dimensions).agg(
        *_sum_columns(HEADLINE_STATS),
        expr("sum(fgm) FILTER (WHERE fga IS NOT NULL) AS made"),
        expr("sum(fga) FILTER (WHERE fgm IS NOT NULL) AS attempted"),
    )
    totals = aggregate_levels(
        preaggregated,
        ROLLUP_LEVELS,
        count_distinct("player_id").alias("players"),
        *_sum_columns(HEADLINE_STATS),
        try_divide(F.sum("made"), F.sum("attempted")).alias("fg_share"),
    )
    game_counts = aggregate_levels(
        lines, ROLLUP_LEVELS, count_distinct("game_id").alias("games")
    )
    combined = totals.unionByName(game_counts, allowMissingColumns=True)
    return combined.groupBy("level", *dimensions).agg(
        *_sum_columns(["games", "players", *HEADLINE_STATS, "fg_share"])
    )


def score_reconciliation(details: DataFrame, games: DataFrame) -> DataFrame:
    """Reconcile each team's reported score in every game against the sum of its players' points."""
    reported_scores = games.selectExpr(
        "game_id",
        "stack(2, 'home', home_team_id, pts_home, 'visitor', visitor_team_id, pts_away)"
        " AS (side, team_id, reported_pts)",
    )
    fact_scores = (
        deduplicate_lines(details, ["pts"])
        .groupBy("game_id", "team_id")
        .agg(F.sum("pts").alias("fact_pts"))
    )
    difference = col("reported_pts") - col("fact_pts")
    status = (
        when(difference == 0, "match")
        .when(difference != 0, "mismatch")
        .otherwise("unknown")
    )
    return reported_scores.join(fact_scores, ["game_id", "team_id"], "left").select(
        *reported_scores.columns,
        "fact_pts",
        difference.alias("difference"),
        status.alias("status"),
    )


def stat_percentiles(details: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate each season's percentiles of points, rebounds and assists per player and game."""
    return estimate_percentiles(
        _season_lines(details, games, HEADLINE_STATS),
        ["season"],
        HEADLINE_STATS,
        PERCENTS,
    )


def _season_lines(
    details: DataFrame, games: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return build_fact_lines(details, games.filter(isnotnull("season")), columns)


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
