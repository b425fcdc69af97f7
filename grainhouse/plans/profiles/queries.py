"""Predefined loads and queries for the profile dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from grainhouse.operators.merge import label_changes
from grainhouse.operators.scd import scd0, scd2_lookup, scd2_population, scd3
from grainhouse.plans.profiles import jobs, model
from grainhouse.plans.profiles.model import (
    CURRENT_PROFILES,
    PROFILE_HISTORY,
    RECORD_ORDER,
    PROFILE_HISTORY_SPEC,
)
from grainhouse.plans.web import FIRST_DAY, LAST_DAY
from grainhouse.sources.raw import USER_PROFILES, WEB_EVENTS, read_table
from grainhouse.sources.warehouse import Warehouse

PREVIOUS_LOAD = date(2023, 1, 31)


def profile_scd0_birth_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """SCD Type 0: return each user's first non-null birth date and flag any unexpected change."""
    records = model.filter_valid_records(read_table(spark, source_dir, USER_PROFILES))
    return scd0(records, ["user_id"], "birth_date", RECORD_ORDER)


def profile_scd1_merge(
    spark: SparkSession, source_dir: str, previous_load: date = PREVIOUS_LOAD
) -> DataFrame:
    """SCD Type 1: upsert records loaded after ``previous_load`` and return the table with a ``change`` column."""
    warehouse = Warehouse.scratch(spark)
    profiles = read_table(spark, source_dir, USER_PROFILES)
    jobs.merge_current(
        warehouse,
        profiles.filter(col("loaded_on") <= previous_load),
        step="previous load",
    )
    previous_snapshot = warehouse.read(CURRENT_PROFILES)
    jobs.merge_current(
        warehouse, profiles.filter(col("loaded_on") > previous_load), step="new records"
    )
    return label_changes(
        previous_snapshot, warehouse.read(CURRENT_PROFILES), CURRENT_PROFILES.key
    )


def profile_scd2_history(
    spark: SparkSession, source_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """SCD Type 2: load and return every profile version with its start and end dates."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_history(warehouse, read_table(spark, source_dir, USER_PROFILES), through)
    return warehouse.read(PROFILE_HISTORY)


def profile_history_late_merge(
    spark: SparkSession,
    source_dir: str,
    previous_load: date = PREVIOUS_LOAD,
    through: date = LAST_DAY,
) -> DataFrame:
    """Merge new records, including back-dated ones, into the history and return it with a ``change`` column."""
    warehouse = Warehouse.scratch(spark)
    profiles = read_table(spark, source_dir, USER_PROFILES)
    jobs.load_history(
        warehouse, profiles.filter(col("loaded_on") <= previous_load), previous_load
    )
    previous_snapshot = warehouse.read(PROFILE_HISTORY)
    new_records = profiles.filter(col("loaded_on") > previous_load)
    jobs.merge_history(
        warehouse,
        new_records,
        step="new records",
        covered=previous_load,
        through=through,
    )
    return label_changes(
        previous_snapshot, warehouse.read(PROFILE_HISTORY), PROFILE_HISTORY.key
    )


def profile_scd3_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """SCD Type 3: return each user's original and current channel and weight as separate columns."""
    records = model.filter_valid_records(read_table(spark, source_dir, USER_PROFILES))
    records = records.withColumnRenamed("notification_channel", "channel")
    return scd3(records, ["user_id"], ["channel", "weight_kg"], RECORD_ORDER)


def channel_users_daily(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count users per notification channel and day. These point-in-time counts require SCD Type 2 history."""
    history = model.build_profile_history(
        model.get_latest_daily_records(read_table(spark, source_dir, USER_PROFILES))
    )
    daily_counts = scd2_population(
        history, PROFILE_HISTORY_SPEC, ["notification_channel"], lit(first), lit(last)
    )
    return daily_counts.toDF("date", "notification_channel", "users")


def hits_with_profile_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each web hit to the user's profile version in effect on the hit date (a point-in-time join)."""
    hits = read_table(spark, source_dir, WEB_EVENTS).select(
        "user_id", "event_time", "host"
    )
    history = model.build_profile_history(
        model.get_latest_daily_records(read_table(spark, source_dir, USER_PROFILES))
    )
    return scd2_lookup(
        hits, history, PROFILE_HISTORY_SPEC, col("event_time").cast("date")
    ).drop("end_date")
