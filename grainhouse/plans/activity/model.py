"""Tables and transformations of the activity model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_sub, lit, struct

from grainhouse.functions import bits
from grainhouse.operators.datelist import datelist_snapshot
from grainhouse.plans.web import user_hits
from grainhouse.sources.table import Table

# The length in days of each activity window.
DAY, WEEK, MONTH = 1, 7, 31
ACTIVE_WINDOWS = {"daily_active": DAY, "weekly_active": WEEK, "monthly_active": MONTH}

USERS_CUMULATED = Table(
    "users_cumulated",
    {"user_id": "string", "dates_active": "array<date>", "date": "date"},
    key=("user_id", "date"),
    partition_by="date",
)


def user_activity(events_df: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``date`` of each hit."""
    return user_hits(events_df).select("user_id", "date")


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast ``user_id`` to string to match the date list schema. Apply as late as possible: numbers group faster."""
    return df.withColumn("user_id", col("user_id").cast("string"))


def build_user_snapshot(events_df: DataFrame, day: date) -> DataFrame:
    """Build each user's date list as of ``day`` directly from the events."""
    return cast_ids_to_string(
        datelist_snapshot(user_activity(events_df), "user_id", day)
    )


def activity_bits(
    snapshot_df: DataFrame, since: date | None = None, completed_days_only: bool = False
) -> DataFrame:
    """Encode a snapshot's date lists as 32-bit bitmaps and flag monthly, weekly and daily activity.

    Args:
        since: The earliest date to include. By default, the 31 days ending on the snapshot date are included.
        completed_days_only: Exclude the snapshot date, so that the leftmost bit is the previous day.
    """
    end_date = date_sub("date", 1) if completed_days_only else col("date")
    start_date = lit(since) if since else date_sub("date", MONTH - 1)
    bitmaps_df = snapshot_df.select(
        "user_id",
        "date",
        bits.activity_bitmap("dates_active", end_date, start_date).alias(
            "activity_bits"
        ),
    )
    bitmap = col("activity_bits")
    windows = {
        "dim_is_monthly_active": bits.BITMAP_WIDTH,
        "dim_is_weekly_active": WEEK,
        "dim_is_daily_active": DAY,
    }
    return bitmaps_df.select(
        "*",
        bits.bit_string(bitmap).alias("bit_string"),
        *bits.activity_flags(bitmap, windows),
    )


def build_device_snapshot(events_df: DataFrame, day: date) -> DataFrame:
    """Build date lists and 31-day bitmaps per user and device type as of ``day``. Null types form their own group."""
    activity_df = user_hits(events_df).select(
        struct("user_id", "device_type").alias("device"), "date"
    )
    bitmap = bits.activity_bitmap(
        "dates_active", col("date"), date_sub("date", MONTH - 1)
    )
    snapshot_df = datelist_snapshot(activity_df, "device", day)
    return cast_ids_to_string(
        snapshot_df.select(
            "device.*", "dates_active", "date", bitmap.alias("activity_bits")
        )
    )


def active_days_histogram(snapshot_df: DataFrame) -> DataFrame:
    """Count a snapshot's users by number of active days in the last month and in the last week."""
    bitmap = col("activity_bits")
    active_day_counts = bits.days_active(bitmap, MONTH).alias(
        "month_days"
    ), bits.days_active(bitmap, WEEK).alias("week_days")
    return (
        activity_bits(snapshot_df)
        .groupBy(*active_day_counts)
        .agg(count("*").alias("users"))
    )
