"""Predict the probability that a user is active in the coming week."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    transform,
)

from grainhouse.functions.arrays import inclusive_range
from grainhouse.learning.fitting import (
    area_under_roc,
    fit_probability,
    mean_squared_errors,
)
from grainhouse.plans.activity.model import WEEK
from grainhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def _decayed_log_rate_sql(half_life: int) -> str:
    """Build the SQL expression for the log of a user's exponentially decayed daily activity rate."""
    decay = 0.5 ** (1 / half_life)
    active_days_sql = f"aggregate(ages, 0D, (total, age) -> total + pow({decay}D, age))"
    elapsed_days_sql = f"(1 - pow({decay}D, array_max(ages) + 1)) / {1 - decay}D"
    return f"ln(({active_days_sql} + 0.1) / ({elapsed_days_sql} + 2))"


# SQL feature expressions over ``ages``, the number of days from each active date to the prediction date.
_FEATURES = {
    "recency": "ln(array_min(ages) + 1)",
    "tenure": "ln(array_max(ages) + 1)",
    "visits": "ln(size(ages))",
    "visits_missed": "ln(1 + array_min(ages) * size(ages) / (array_max(ages) - array_min(ages) + 7))",
    **{f"rate_{half_life}": _decayed_log_rate_sql(half_life) for half_life in (4, 16)},
}


def predict_returns(user_activity: DataFrame, as_of: date) -> DataFrame:
    """Predict the ``probability`` that each user seen on or before ``as_of`` is active in the next seven days.

    The model is trained on every user-week up to ``as_of``. Later activity is used only to populate
    the ``returned`` label and to log evaluation metrics against the baselines.
    """
    user_activity = materialize(user_activity.select("user_id", "dates_active"))
    tenure_weeks = floor(datediff(lit(as_of), array_min("dates_active")) / WEEK).cast(
        "int"
    )
    cutoff_dates = transform(
        inclusive_range(lit(1), tenure_weeks),
        lambda weeks: date_sub(lit(as_of), weeks * WEEK),
    )
    probability, base_rate = fit_probability(
        _build_examples(user_activity, cutoff_dates), list(_FEATURES), "returned"
    )
    predictions_df = _build_examples(user_activity, lit([as_of])).withColumn(
        "probability", probability
    )
    scored_df = materialize(
        predictions_df.select("user_id", "weekly_active", "returned", "probability")
    )

    score_cols = ("probability", "weekly_active")
    predictions = {name: col(name) for name in score_cols} | {
        "constant": lit(base_rate)
    }
    mse_scores = mean_squared_errors(scored_df, "returned", predictions)
    auc_scores = {
        name: area_under_roc(scored_df, "returned", name) for name in score_cols
    }
    log.info(
        "User return: squared errors %s, areas under the ROC curve %s",
        mse_scores,
        auc_scores,
    )
    return scored_df


def _build_examples(user_activity: DataFrame, cutoff_dates: Column) -> DataFrame:
    """Build point-in-time features and labels for each user and cutoff date on or after their first activity."""
    return (
        user_activity.withColumn("day", explode(cutoff_dates))
        .withColumn(
            "offsets",
            F.expr("transform(dates_active, active -> datediff(day, active))"),
        )
        .withColumn("ages", F.expr("filter(offsets, age -> age >= 0)"))
        .filter("array_min(dates_active) <= day")
        .selectExpr(
            "user_id",
            f"array_min(ages) < {WEEK} AS weekly_active",
            f"exists(offsets, age -> age BETWEEN -{WEEK} AND -1) AS returned",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
