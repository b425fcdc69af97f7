"""Test that models beat their baselines on holdout data without target leakage."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from grainhouse.learning import fitting, queries
from grainhouse.learning.actor_rating import predict_ratings
from grainhouse.learning.game_winner import predict_winners
from grainhouse.learning.user_return import predict_returns
from grainhouse.operators.datelist import date_lists
from grainhouse.plans.activity.model import user_activity
from grainhouse.sources.raw import ACTOR_FILMS, GAMES, WEB_EVENTS, read_table
from tests.support import fetch_sql_rows

MODELS = [
    queries.user_return_model,
    queries.actor_rating_model,
    queries.game_winner_model,
    queries.user_activity_segments,
]


def mean_squared_error(predicted, actual):
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def roc_auc(scores, labels):
    score_diffs = np.subtract.outer(
        np.asarray(scores[labels], float), np.asarray(scores[~labels], float)
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def assert_same_predictions(expected_df, actual_df, key_col, prediction_col):
    expected = dict(expected_df.select(key_col, prediction_col).collect())
    assert expected and dict(
        actual_df.select(key_col, prediction_col).collect()
    ) == pytest.approx(expected, abs=1e-9)


def test_user_return_model_beats_baselines(spark, medium_dir):
    users = queries.user_return_model(spark, medium_dir).toPandas()
    expected_sql = """SELECT user_id::VARCHAR, bool_or(event_time::DATE BETWEEN '2023-01-25' AND '2023-01-31') AS weekly,
                      bool_or(event_time::DATE BETWEEN '2023-02-01' AND '2023-02-07') AS returned
               FROM web_events WHERE user_id NOT NULL
               GROUP BY user_id HAVING min(event_time) < '2023-02-01' ORDER BY 1"""
    assert sorted(
        zip(users.user_id, users.weekly_active, users.returned)
    ) == fetch_sql_rows(medium_dir, expected_sql)
    assert users.probability.between(0, 1).all()
    assert mean_squared_error(users.probability, users.returned) < mean_squared_error(
        users.returned.mean(), users.returned
    )
    assert roc_auc(users.probability, users.returned) >= roc_auc(
        users.weekly_active, users.returned
    )


def test_roc_auc_is_exact_with_many_distinct_scores(spark):
    scores_df = spark.range(4000).selectExpr(
        "double(id) AS score", "pmod(xxhash64(id), 4000) < id AS outcome"
    )
    scores_pdf = scores_df.toPandas()
    expected = roc_auc(scores_pdf.score, scores_pdf.outcome)
    assert fitting.area_under_roc(scores_df, "outcome", "score") == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize("model", MODELS[:3])
def test_model_logs_evaluation_metrics(spark, small_dir, caplog, model):
    with caplog.at_level("INFO", "grainhouse.learning"):
        model(spark, small_dir)
    assert re.search(r"error.*\d\.\d", caplog.text)


def test_future_events_do_not_leak_into_return_predictions(spark, small_dir):
    activity_df = user_activity(read_table(spark, small_dir, WEB_EVENTS))
    as_of = date(2023, 1, 31)
    full_df = predict_returns(date_lists(activity_df, "user_id"), as_of)
    truncated_df = predict_returns(
        date_lists(activity_df.where(col("date") <= as_of), "user_id"), as_of
    )
    assert_same_predictions(full_df, truncated_df, "user_id", "probability")


def test_actor_rating_model_beats_previous_rating_baseline(spark, medium_dir):
    actors = (
        queries.actor_rating_model(spark, medium_dir).toPandas().sort_values("actorid")
    )
    mean_ratings_sql = """WITH means AS (
                   SELECT actorid, year, avg(rating) AS mean FROM actor_films WHERE rating NOT NULL GROUP BY ALL)
               SELECT a.actorid, b.mean AS previous, a.mean AS actual
               FROM means a ASOF JOIN means b ON a.actorid = b.actorid AND a.year > b.year
               WHERE a.year = 2022 ORDER BY 1"""
    expected = [
        pytest.approx(row) for row in fetch_sql_rows(medium_dir, mean_ratings_sql)
    ]
    assert (
        list(zip(actors.actorid, actors.previous_rating, actors.actual_rating))
        == expected
    )
    errors = [
        mean_squared_error(actors[column], actors.actual_rating)
        for column in ("predicted_rating", "previous_rating")
    ]
    assert errors[0] < errors[1]
    expected_classes = np.select(
        [actors.predicted_rating > threshold for threshold in (8, 7, 6)],
        ["star", "good", "average"],
        "bad",
    )
    assert list(actors.predicted_class) == list(expected_classes)


def test_target_year_ratings_do_not_leak_into_predictions(spark, small_dir):
    credits_df = read_table(spark, small_dir, ACTOR_FILMS)
    perturbed_df = credits_df.withColumn(
        "rating", expr("IF(year >= 2022, 10 - rating, rating)")
    )
    predictions = predict_ratings(credits_df, 2022), predict_ratings(perturbed_df, 2022)
    assert_same_predictions(*predictions, "actorid", "predicted_rating")


def test_game_winner_model_beats_home_win_rate_baseline(spark, large_dir):
    games = queries.game_winner_model(spark, large_dir).toPandas()
    labeled_games_sql = "FROM games WHERE home_team_id NOT NULL AND visitor_team_id NOT NULL AND home_team_wins IN (0, 1)"
    outcomes = fetch_sql_rows(
        large_dir,
        f"SELECT game_id, home_team_wins = 1 {labeled_games_sql} AND season = 2022 ORDER BY 1",
    )
    ((home_win_rate,),) = fetch_sql_rows(
        large_dir, f"SELECT avg(home_team_wins) {labeled_games_sql} AND season < 2022"
    )
    assert sorted(zip(games.game_id, games.home_won)) == outcomes
    assert mean_squared_error(games.probability, games.home_won) < mean_squared_error(
        home_win_rate, games.home_won
    )


def test_target_season_results_do_not_leak_into_predictions(spark, small_dir):
    games_df = read_table(spark, small_dir, GAMES)
    perturbed_df = games_df.withColumns(
        {
            name: expr(f"IF(season >= 2022, 1 - {name}, {name})")
            for name in ("home_team_wins", "pts_home")
        }
    )
    assert_same_predictions(
        predict_winners(games_df, 2022),
        predict_winners(perturbed_df, 2022),
        "game_id",
        "probability",
    )


def test_users_are_assigned_to_nearest_segment_centroid(spark, medium_dir):
    active_days_sql = """SELECT user_id::VARCHAR, list(day(event_time)) FROM web_events
                     WHERE user_id NOT NULL AND date_trunc('month', event_time) = '2023-01-01' GROUP BY user_id"""
    days_by_user = dict(fetch_sql_rows(medium_dir, active_days_sql))
    users = queries.user_activity_segments(spark, medium_dir).toPandas()
    assert sorted(users.user_id) == sorted(days_by_user)
    assert set(users.segment) == set(range(5))

    features = np.array(
        [[day in days_by_user[user] for day in range(1, 32)] for user in users.user_id],
        float,
    )
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert list(users.days_active) == list(features.sum(axis=1))
    assert list(users.distance) == pytest.approx(list(assigned_distances))
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_sparse_and_empty_input(spark, awkward_dir, empty_dir, model):
    rows = model(spark, awkward_dir).collect()
    assert rows and all(
        value is not None and value == value for row in rows for value in row
    )
    assert model(spark, empty_dir).isEmpty()
