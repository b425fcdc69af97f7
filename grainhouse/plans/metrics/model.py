"""Table definitions and transformations for the site metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    element_at,
    expr,
    isnotnull,
    row_number,
    when,
)

from grainhouse.functions.arrays import array_sum, running_totals
from grainhouse.functions.dates import month_start
from grainhouse.operators.metric_arrays import (
    explode_array_to_daily,
    build_monthly_arrays,
    sum_arrays,
)
from grainhouse.plans.web import with_event_date, user_hits
from grainhouse.sources.table import Table

# Maps each metric to the SQL predicate that selects the hits it counts.
METRICS = {"site_hits": "true", "referred_hits": "referrer IS NOT NULL"}
SITE_HITS = ("site_hits",)

# Sparse event columns that are stored in a single map column.
EVENT_PROPERTIES = ("device_type", "host", "referrer", "url")

ARRAY_METRICS = Table(
    "array_metrics",
    {
        "user_id": "bigint",
        "month_start": "date",
        "metric_name": "string",
        "metric_array": "array<bigint>",
    },
    key=("user_id", "month_start", "metric_name"),
    partition_by="month_start",
)

DAILY_HITS = Table(
    "daily_hits",
    {"date": "date", "user_id": "bigint", "hits": "bigint"},
    key=("date", "user_id"),
    partition_by="date",
)

HOST_DAY_SKETCHES = Table(
    "host_day_sketches",
    {"host": "string", "date": "date", "sketch": "binary"},
    key=("host", "date"),
)

FLEXIBLE_EVENTS = Table(
    "flexible_events",
    {
        "user_id": "bigint",
        "event_time": "timestamp_ntz",
        "properties": "map<string,string>",
    },
)


def daily_counts(events: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Aggregate hits by user and date, with one count column per metric."""
    count_exprs = (expr(f"count_if({METRICS[name]}) AS {name}") for name in metrics)
    return user_hits(events).groupBy("user_id", "date").agg(*count_exprs)


def daily_hits(events: DataFrame) -> DataFrame:
    """Count ``hits`` per date and user."""
    return daily_counts(events, SITE_HITS).withColumnRenamed("site_hits", "hits")


def sum_monthly_arrays(arrays: DataFrame) -> DataFrame:
    """Sum all users' arrays element-wise, per metric and month."""
    return sum_arrays(
        arrays, ["metric_name", "month_start"], "metric_array"
    ).withColumnRenamed("arrays", "users")


def daily_totals(arrays: DataFrame) -> DataFrame:
    """Sum each metric across all users for each day that the arrays cover."""
    return explode_array_to_daily(sum_monthly_arrays(arrays), "summed_array").select(
        "metric_name", "adjusted_date", "value"
    )


def explode_user_days(arrays: DataFrame) -> DataFrame:
    """Explode arrays into a dense daily series per user and metric with month-to-date totals, without a shuffle."""
    daily_df = explode_array_to_daily(
        arrays.withColumn("totals", running_totals("metric_array")), "metric_array"
    )
    month_to_date = element_at("totals", dayofmonth("adjusted_date"))
    return daily_df.select(
        "user_id",
        "metric_name",
        "adjusted_date",
        "value",
        month_to_date.alias("month_to_date"),
    )


def build_host_arrays(events: DataFrame) -> DataFrame:
    """Build arrays of daily hits and distinct users per host and month, plus the monthly distinct user count.

    Distinct counts are non-additive across days, so the monthly count includes each user only on their first visit day.
    """
    visits = (
        with_event_date(events)
        .filter(isnotnull("host"))
        .groupBy("host", "user_id", "date")
        .count()
    )
    user_month_window = Window.partitionBy(
        "host", "user_id", month_start("date")
    ).orderBy("date")
    daily_df = (
        visits.withColumn("is_first", row_number().over(user_month_window) == 1)
        .groupBy("host", "date")
        .agg(
            F.sum("count").alias("hit_array"),
            count("user_id").alias("user_array"),
            count(when(col("is_first"), col("user_id"))).alias("first_visits"),
        )
    )
    arrays = build_monthly_arrays(
        daily_df, ["host"], ["hit_array", "user_array", "first_visits"]
    )
    return arrays.withColumn("month_users", array_sum("first_visits")).drop(
        "first_visits"
    )
