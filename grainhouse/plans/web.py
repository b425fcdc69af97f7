"""Web event preprocessing shared by the activity, metrics and profile models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

# Date range of the built-in daily reports.
FIRST_DAY = date(2022, 12, 1)
LAST_DAY = date(2023, 2, 28)

# Matches late-arriving rows, which were ingested after their event date.
IS_LATE = "loaded_on > CAST(event_time AS date)"


def with_event_date(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time`` and add a ``date`` column derived from it."""
    return events.filter(isnotnull("event_time")).withColumn(
        "date", col("event_time").cast("date")
    )


def user_hits(events: DataFrame) -> DataFrame:
    """Return dated events with a non-null ``user_id``. Duplicates are kept because the feed has no hit ID."""
    return with_event_date(events).filter(isnotnull("user_id"))
