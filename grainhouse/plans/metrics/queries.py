"""Predefined load and analysis queries for the site metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, map_entries, sort_array

from grainhouse.functions.arrays import array_sum
from grainhouse.functions.dates import ONE_DAY, month_start
from grainhouse.operators import facts, metric_arrays, sketches
from grainhouse.plans.activity.model import DAY, MONTH, WEEK
from grainhouse.plans.metrics import jobs, model
from grainhouse.plans.metrics.model import ARRAY_METRICS, METRICS, SITE_HITS
from grainhouse.plans.web import FIRST_DAY, IS_LATE, LAST_DAY, user_hits
from grainhouse.sources.raw import WEB_EVENTS, read_table
from grainhouse.sources.warehouse import Warehouse

NEW_YEAR = date(2023, 1, 1)
LOADED_THROUGH = date(2023, 1, 3)


def site_metrics_job(
    spark: SparkSession,
    source_dir: str,
    first: date = NEW_YEAR,
    last: date = LOADED_THROUGH,
) -> DataFrame:
    """Run the full reduced-fact job and return the total site hits for each loaded day."""
    return jobs.run_site_metrics(Warehouse.scratch(spark), source_dir, first, last)


def array_metrics_day_upsert(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 2)
) -> DataFrame:
    """Backfill the arrays through the previous day, upsert ``day`` and return the full table."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, source_dir, WEB_EVENTS)
    jobs.backfill_arrays(warehouse, events, through=day - ONE_DAY)
    jobs.upsert_day(warehouse, events, day)
    return warehouse.read(ARRAY_METRICS)


def array_metrics_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and return complete monthly arrays for every metric and month."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill_arrays(
        warehouse, read_table(spark, source_dir, WEB_EVENTS), list(METRICS)
    )
    return warehouse.read(ARRAY_METRICS)


def array_metrics_late_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill arrays from on-time events, apply late-arriving events, and return each row with its late hit count."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, source_dir, WEB_EVENTS)
    jobs.backfill_arrays(warehouse, events.filter(f"NOT ({IS_LATE})"))
    before_df = warehouse.read(ARRAY_METRICS).select(
        *ARRAY_METRICS.key, array_sum("metric_array").alias("hits_before")
    )
    jobs.repair_arrays(warehouse, events, events.filter(IS_LATE))
    return (
        warehouse.read(ARRAY_METRICS)
        .join(before_df, list(ARRAY_METRICS.key), "left")
        .select(
            *ARRAY_METRICS.columns,
            (array_sum("metric_array") - coalesce("hits_before", lit(0))).alias(
                "late_hits"
            ),
            isnull("hits_before").alias("is_new"),
        )
    )


def array_length_histogram(
    spark: SparkSession, source_dir: str, through: date = LOADED_THROUGH
) -> DataFrame:
    """Count the monthly arrays by length."""
    return metric_arrays.array_length_histogram(
        _arrays(spark, source_dir, SITE_HITS, through), "metric_array"
    )


def array_metrics_month_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum all users' arrays element-wise into one array per metric and month."""
    return model.sum_monthly_arrays(_arrays(spark, source_dir, list(METRICS)))


def array_metrics_user_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each user's monthly array into daily rows with month-to-date totals."""
    return model.explode_user_days(_arrays(spark, source_dir, SITE_HITS))


def host_month_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per host and month, with arrays of daily hits and distinct users."""
    return model.build_host_arrays(read_table(spark, source_dir, WEB_EVENTS))


def daily_hits_period_overwrite(
    spark: SparkSession,
    source_dir: str,
    first: date = NEW_YEAR,
    last: date = date(2023, 1, 31),
) -> DataFrame:
    """Load daily hits, reload a date range excluding bots and null device types, and return the full table."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, source_dir, WEB_EVENTS)
    jobs.load_daily_hits(warehouse, events)
    jobs.reload_daily_hits(
        warehouse, events.filter(col("device_type") != "bot"), first, last
    )
    return warehouse.read(model.DAILY_HITS)


def event_properties_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write events with a properties map and return each stored map as an array of entries, ascending by key."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_flexible_events(warehouse, read_table(spark, source_dir, WEB_EVENTS))
    return warehouse.read(model.FLEXIBLE_EVENTS).withColumn(
        "properties", sort_array(map_entries("properties"))
    )


def additivity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether subtotals of hits and distinct users sum to the total for each month and dimension."""
    hits = user_hits(read_table(spark, source_dir, WEB_EVENTS)).select(
        "*", month_start("date")
    )
    additivity_df = facts.check_additivity(
        hits, "month_start", ["host", "device_type", "date"], "user_id"
    )
    return additivity_df.replace(
        {"rows": "hits", "entities": "users"}, subset=["measure"]
    )


def approx_active_users(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Estimate each host's daily, weekly and monthly active users from stored daily HLL sketches."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_host_sketches(warehouse, read_table(spark, source_dir, WEB_EVENTS))
    windows = {"daily_users": DAY, "weekly_users": WEEK, "monthly_users": MONTH}
    return sketches.estimate_trailing_distinct(
        warehouse.read(model.HOST_DAY_SKETCHES), "host", windows, first, last
    )


def approx_host_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of hosts, using one theta sketch per host."""
    visits = read_table(spark, source_dir, WEB_EVENTS).filter(
        "user_id IS NOT NULL AND host IS NOT NULL"
    )
    overlaps = sketches.estimate_overlaps(
        sketches.build_theta_sketches(visits, "host", "user_id"), "host"
    )
    return overlaps.toDF("host_a", "host_b", "either_users", "shared_users")


def _arrays(
    spark: SparkSession,
    source_dir: str,
    metrics: Sequence[str],
    through: date | None = None,
) -> DataFrame:
    daily_df = model.daily_counts(read_table(spark, source_dir, WEB_EVENTS), metrics)
    return metric_arrays.backfill_metric_arrays(daily_df, ["user_id"], metrics, through)
