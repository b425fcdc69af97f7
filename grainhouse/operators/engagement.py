"""User engagement, growth and retention metrics, computed from date lists.

Users are first counted by the pair of dates each report needs. Only those counts, whose cardinality is
bounded by the calendar, are then exploded over the report dates, which avoids a cross join of users and days.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from grainhouse.functions.arrays import inclusive_range
from grainhouse.functions.dates import date_series


def active_users(
    datelist_df: DataFrame, windows: Mapping[str, int], start_date: date, end_date: date
) -> DataFrame:
    """Compute exact daily counts of active users in each named trailing window, plus cumulative ``known_users``."""
    age, gap = col("age"), col("gap")
    # Count each user once, using their earliest visit inside the window.
    conditions = {
        name: (age < days) & (gap.isNull() | (age + gap >= days))
        for name, days in windows.items()
    }
    return _count_visits(
        datelist_df,
        {**conditions, "known_users": gap.isNull()},
        max(windows.values()),
        start_date,
        end_date,
    )


def growth_accounting(
    datelist_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Break down each day's known users into new, retained, resurrected, churned and stale counts."""
    age, gap = col("age"), col("gap")
    conditions = {
        "new_users": (age == 0) & gap.isNull(),
        "retained": (age == 0) & (gap == 1),
        "resurrected": (age == 0) & (gap > 1),
        "active_before": age == 1,
        "known_before": (age > 0) & gap.isNull(),
    }
    return _count_visits(datelist_df, conditions, 2, start_date, end_date).selectExpr(
        "date",
        "new_users",
        "retained",
        "resurrected",
        "active_before - retained AS churned",
        "known_before - active_before - resurrected AS stale",
    )


def retention(datelist_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users, from day 0 through ``end_date``."""
    visits = (
        datelist_df.withColumn("cohort_date", array_min("dates_active"))
        .filter(col("cohort_date").between(start_date, end_date))
        .select("cohort_date", explode("dates_active").alias("date"))
    )
    counts = visits.groupBy(
        "cohort_date", datediff("date", "cohort_date").alias("days_since")
    ).count()
    cohorts = counts.groupBy("cohort_date").agg(
        map_from_entries(collect_list(struct("days_since", "count"))).alias("_active")
    )
    cohort_days = cohorts.withColumn(
        "days_since",
        explode(inclusive_range(lit(0), datediff(lit(end_date), "cohort_date"))),
    )
    return cohort_days.select(
        "cohort_date",
        "days_since",
        try_element_at("_active", lit(0)).alias("cohort_size"),
        coalesce(try_element_at("_active", "days_since"), lit(0)).alias("active_users"),
    ).withColumn("retention", col("active_users") / col("cohort_size"))


def streaks(datelist_df: DataFrame, key: str, as_of: date) -> DataFrame:
    """Summarize each user's streaks of active days: the count, the longest, and the one ending on ``as_of``."""
    active_days = datelist_df.select(
        key, posexplode("dates_active").alias("_place", "_day")
    )
    # Gaps and islands: in a descending list, date plus position is constant across consecutive days.
    streaks_df = active_days.groupBy(key, date_add("_day", col("_place"))).agg(
        F.min("_day").alias("start"),
        F.max("_day").alias("end"),
        count("*").cast("int").alias("days"),
    )
    return streaks_df.groupBy(key).agg(
        F.sum("days").cast("int").alias("days_active"),
        count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.min(struct(-col("days"), "start"))["start"].alias("longest_start"),
        F.max(when(col("end") == as_of, col("days")).otherwise(0)).alias(
            "current_streak"
        ),
    )


def _count_visits(
    datelist_df: DataFrame,
    conditions: Mapping[str, Column],
    lookback_days: int,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """For each day, count the visits that meet each condition on ``age`` and ``gap``.

    ``age`` is the number of days from the visit to the report date. ``gap`` is the number of days since
    the user's previous visit, capped at ``lookback_days``, and null for a first visit. First visits are included
    on all later dates, and other visits only while ``age`` is less than ``lookback_days``.
    """
    visits = datelist_df.select(
        "dates_active", posexplode("dates_active").alias("_place", "_visit")
    )
    gap = datediff("_visit", get("dates_active", col("_place") + 1))
    counts = visits.groupBy(
        "_visit", when(gap > lookback_days, lookback_days).otherwise(gap).alias("gap")
    ).count()

    last_report_date = least(
        when(isnotnull("gap"), date_add("_visit", lookback_days - 1)), lit(end_date)
    )
    daily_counts = (
        counts.withColumn(
            "date",
            explode(
                inclusive_range(greatest("_visit", lit(start_date)), last_report_date)
            ),
        )
        .withColumn("age", datediff("date", "_visit"))
        .unionByName(
            date_series(datelist_df.sparkSession, start_date, end_date),
            allowMissingColumns=True,
        )
    )
    sums = (
        F.sum(when(condition, col("count"))).alias(name)
        for name, condition in conditions.items()
    )
    return daily_counts.groupBy("date").agg(*sums).fillna(0)
