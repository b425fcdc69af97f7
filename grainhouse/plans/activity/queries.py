"""Predefined loads and analyses for the activity model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.functions.dates import ONE_DAY
from grainhouse.operators import engagement
from grainhouse.plans.activity import jobs, model
from grainhouse.plans.activity.model import ACTIVE_WINDOWS, USERS_CUMULATED
from grainhouse.plans.web import FIRST_DAY, IS_LATE, LAST_DAY
from grainhouse.sources.raw import WEB_EVENTS, read_table
from grainhouse.sources.warehouse import Warehouse

MONTH_END = date(2023, 1, 31)


def user_activity_job(
    spark: SparkSession, source_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Run the activity model end to end and return each user's daily, weekly and monthly activity for ``day``."""
    return jobs.run_user_activity(Warehouse.scratch(spark), source_dir, day)


def users_cumulated_day_load(
    spark: SparkSession, source_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Bootstrap the previous day's snapshot, load ``day`` incrementally and return the new snapshot."""
    warehouse = Warehouse.scratch(spark)
    events_df = read_table(spark, source_dir, WEB_EVENTS)
    jobs.bootstrap_table(warehouse, events_df, day - ONE_DAY)
    jobs.load_day(warehouse, events_df, day)
    return warehouse.read(USERS_CUMULATED, [day])


def users_cumulated_backfill(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill and return all daily snapshots in a date range."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill_days(
        warehouse, read_table(spark, source_dir, WEB_EVENTS), first, last
    )
    return warehouse.read(USERS_CUMULATED)


def users_cumulated_late_repair(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill snapshots from on-time events, merge in late-arriving events and return the changed rows."""
    warehouse = Warehouse.scratch(spark)
    events_df = read_table(spark, source_dir, WEB_EVENTS)
    jobs.backfill_days(warehouse, events_df.filter(f"NOT ({IS_LATE})"), first, last)
    return jobs.repair_days(warehouse, events_df.filter(IS_LATE), first, last)


def activity_bitmap_completed_days(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 30)
) -> DataFrame:
    """Return activity bitmaps and flags for the completed days of the month, excluding ``day`` itself."""
    return model.activity_bits(
        _build_snapshot(spark, source_dir, day),
        since=day.replace(day=1),
        completed_days_only=True,
    )


def user_devices_cumulated(
    spark: SparkSession, source_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Return active dates and bitmaps per user and device type. Their bitwise OR gives the user-level bitmap."""
    return model.build_device_snapshot(read_table(spark, source_dir, WEB_EVENTS), day)


def activity_days_histogram(
    spark: SparkSession, source_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Count users by number of active days in the last month and in the last week."""
    return model.active_days_histogram(_build_snapshot(spark, source_dir, day))


def activity_streaks(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Return each user's streaks of consecutive active days as of ``day``."""
    return engagement.streaks(_build_snapshot(spark, source_dir, day), "user_id", day)


def active_users_daily(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for each day."""
    return engagement.active_users(
        _build_snapshot(spark, source_dir, last), ACTIVE_WINDOWS, first, last
    )


def user_growth_accounting(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    return engagement.growth_accounting(
        _build_snapshot(spark, source_dir, last), first, last
    )


def retention_cohorts(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the share of each daily cohort of new users that is active on each subsequent day."""
    return engagement.retention(_build_snapshot(spark, source_dir, last), first, last)


def _build_snapshot(spark: SparkSession, source_dir: str, day: date) -> DataFrame:
    return model.build_user_snapshot(read_table(spark, source_dir, WEB_EVENTS), day)
