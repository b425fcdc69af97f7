"""Predefined model queries that train on the raw inputs, log evaluation metrics and return predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from grainhouse.learning.actor_rating import predict_ratings
from grainhouse.learning.game_winner import predict_winners
from grainhouse.learning.segments import segment_users
from grainhouse.learning.user_return import predict_returns
from grainhouse.plans.activity.model import MONTH, activity_bits, build_user_snapshot
from grainhouse.plans.activity.queries import MONTH_END
from grainhouse.sources.raw import ACTOR_FILMS, GAMES, WEB_EVENTS, read_table


def user_return_model(
    spark: SparkSession, source_dir: str, as_of: date = MONTH_END
) -> DataFrame:
    """Predict each user's probability of being active in the week after ``as_of``."""
    return predict_returns(
        build_user_snapshot(
            read_table(spark, source_dir, WEB_EVENTS), as_of + timedelta(weeks=1)
        ),
        as_of,
    )


def actor_rating_model(
    spark: SparkSession, source_dir: str, year: int = 2022
) -> DataFrame:
    """Predict each actor's mean rating and quality class for ``year``."""
    return predict_ratings(read_table(spark, source_dir, ACTOR_FILMS), year)


def game_winner_model(
    spark: SparkSession, source_dir: str, season: int = 2022
) -> DataFrame:
    """Predict the home team's win probability for each game in ``season``."""
    return predict_winners(read_table(spark, source_dir, GAMES), season)


def user_activity_segments(
    spark: SparkSession, source_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Cluster users active in the 31 days ending on ``day`` into five segments."""
    return segment_users(
        activity_bits(
            build_user_snapshot(read_table(spark, source_dir, WEB_EVENTS), day)
        ),
        MONTH,
    )
