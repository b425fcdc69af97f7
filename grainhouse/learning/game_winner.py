"""Predict the home team's win probability from both teams' form in prior seasons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from grainhouse.learning.fitting import fit_probability, mean_squared_errors
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Smooth each team's record with this many tied pseudo-games to shrink small samples towards the mean.
_PRIOR_GAMES = 10
# Clip point margins to this value; larger ones add no signal and may be data entry errors.
_MAX_MARGIN = 40
_FORM_FEATURES = ("wins_form", "margin_form")


def predict_winners(games: DataFrame, season: int) -> DataFrame:
    """Return the ``home_won`` label and predicted home win ``probability`` for each decided game in ``season``.

    Team strength is stored in a table rather than a coefficient vector, so it scales to any number of teams.
    For both training and scoring, a game's features come only from prior seasons.
    """
    is_decided = "home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL AND home_team_wins IN (0, 1)"
    examples = materialize(
        _build_examples(games.filter(is_decided).filter(col("season") <= season))
    )
    probability, home_win_rate = fit_probability(
        examples.filter(col("season") < season), _FORM_FEATURES, "home_won"
    )
    scored_df = examples.filter(col("season") == season).select(
        "game_id", "home_won", probability.alias("probability")
    )
    predictions = {"model": col("probability"), "home_share": lit(home_win_rate)}
    log.info(
        "Game winner: squared errors %s",
        mean_squared_errors(scored_df, "home_won", predictions),
    )
    return scored_df


def _build_examples(games: DataFrame) -> DataFrame:
    """Build one example per game, with its outcome and home-minus-visitor form features."""
    team_form = _compute_preseason_form(games)
    for side in ("home", "visitor"):
        join_keys = [f"{side}_team_id", "season"]
        games = join_summary(
            games,
            team_form.toDF(*join_keys, *(f"{side}_{name}" for name in _FORM_FEATURES)),
            join_keys,
        )
    diff_exprs = (f"home_{name} - visitor_{name} AS {name}" for name in _FORM_FEATURES)
    return games.selectExpr(
        "game_id", "season", "home_team_wins = 1 AS home_won", *diff_exprs
    )


def _compute_preseason_form(games: DataFrame) -> DataFrame:
    """For each team and season played, compute smoothed net wins and point margin per game over prior seasons."""
    margin_sql = f"greatest(-{_MAX_MARGIN}, least({_MAX_MARGIN}, coalesce(bigint(pts_home) - pts_away, 0)))"
    team_games = games.selectExpr(
        "*", "2 * home_team_wins - 1 AS won", f"{margin_sql} AS lead"
    ).selectExpr(
        "season",
        "stack(2, home_team_id, won, lead, visitor_team_id, -won, -lead) AS (team_id, wins, margin)",
    )
    season_totals = team_games.groupBy("team_id", "season").agg(
        count("*").alias("games"),
        F.sum("wins").alias("wins"),
        F.sum("margin").alias("margin"),
    )
    history_window = (
        Window.partitionBy("team_id")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_means = (
        F.sum(name).over(history_window)
        / (F.sum("games").over(history_window) + _PRIOR_GAMES)
        for name in ("wins", "margin")
    )
    form_exprs = (
        coalesce(mean, lit(0.0)).alias(name)
        for name, mean in zip(_FORM_FEATURES, smoothed_means)
    )
    return season_totals.select("team_id", "season", *form_exprs)
