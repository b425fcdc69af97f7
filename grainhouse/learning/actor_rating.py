"""Predict an actor's mean rating for the coming year."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag

from grainhouse.learning.fitting import fit_value, mean_squared_errors
from grainhouse.plans.actors.model import QUALITY_CLASSES
from grainhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Shrinkage pseudo-count: a career mean based on this many ratings gets half the weight of a very long career's.
_SHRINKAGE_PRIOR_COUNT = 3
_FEATURES = ("previous_rating", "recent_mean", "trust", "trusted_mean")


def predict_ratings(credits: DataFrame, year: int) -> DataFrame:
    """Predict the mean rating of each actor rated in both ``year`` and an earlier year.

    Returns the previous, actual and predicted mean ratings and the predicted class. The model is trained
    on earlier years to learn how much to shrink an actor's historical ratings towards the global mean.
    """
    examples = materialize(_build_examples(credits.filter(col("year") <= year)))
    model_expr = fit_value(
        examples.filter(col("year") < year), _FEATURES, "actual_rating"
    )
    predicted_rating = col("previous_rating") if model_expr is None else model_expr
    scored_df = examples.filter(col("year") == year).select(
        "actorid",
        "previous_rating",
        "actual_rating",
        predicted_rating.alias("predicted_rating"),
        QUALITY_CLASSES.classify(predicted_rating).alias("predicted_class"),
    )
    predictions = {
        "model": col("predicted_rating"),
        "previous_rating": col("previous_rating"),
    }
    log.info(
        "Actor rating: squared errors %s",
        mean_squared_errors(scored_df, "actual_rating", predictions),
    )
    return scored_df


def _build_examples(credits: DataFrame) -> DataFrame:
    """Build one example per actor and rated year after their first, with features from prior years."""
    yearly_ratings = (
        credits.filter(isnotnull("rating"))
        .groupBy("actorid", "year")
        .agg(F.sum("rating").cast("double").alias("total"), count("*").alias("ratings"))
    )
    window = Window.partitionBy("actorid").orderBy("year")
    career_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(-3, -1)
    mean_rating = col("total") / col("ratings")
    smoothed_count = F.sum("ratings").over(career_window) + _SHRINKAGE_PRIOR_COUNT
    return yearly_ratings.select(
        "actorid",
        "year",
        mean_rating.alias("actual_rating"),
        lag(mean_rating).over(window).alias("previous_rating"),
        (
            F.sum("total").over(recent_window) / F.sum("ratings").over(recent_window)
        ).alias("recent_mean"),
        (F.sum("ratings").over(career_window) / smoothed_count).alias("trust"),
        (F.sum("total").over(career_window) / smoothed_count).alias("trusted_mean"),
    ).filter(isnotnull("previous_rating"))
