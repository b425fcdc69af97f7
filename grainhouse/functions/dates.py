"""Calendar helpers."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, trunc

ONE_DAY = timedelta(days=1)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def days_between(start_date: date, end_date: date) -> list[date]:
    """List the dates from ``start_date`` to ``end_date`` inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def date_series(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine with one row per ``date`` from ``start_date`` to ``end_date`` inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )
