"""Load jobs for the ``users_cumulated`` table. Each overwrites only the requested date partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit

from grainhouse.functions.dates import ONE_DAY, days_between
from grainhouse.operators import datelist
from grainhouse.plans.activity.model import (
    USERS_CUMULATED,
    activity_bits,
    build_user_snapshot,
    user_activity,
    cast_ids_to_string,
)
from grainhouse.sources.raw import WEB_EVENTS, read_table
from grainhouse.sources.scratch import materialize_measured
from grainhouse.sources.warehouse import Warehouse


def backfill_days(
    warehouse: Warehouse, events_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Write the snapshots from ``start_date`` through ``end_date`` in one job, using all events up to each date."""
    snapshots_df = datelist.datelist_backfill(
        user_activity(events_df), "user_id", start_date, end_date
    )
    _overwrite_daily_partitions(
        warehouse,
        snapshots_df,
        start_date,
        end_date,
        step=f"backfill {start_date} to {end_date}",
    )


def bootstrap_table(warehouse: Warehouse, events_df: DataFrame, day: date) -> None:
    """Write the initial snapshot from all events through ``day`` if the table has never been loaded."""
    if not warehouse.is_loaded(USERS_CUMULATED):
        warehouse.overwrite_partitions(
            USERS_CUMULATED,
            build_user_snapshot(events_df, day),
            [day],
            step=f"start on {day}",
        )


def load_day(warehouse: Warehouse, events_df: DataFrame, day: date) -> None:
    """Write the snapshot for ``day`` incrementally from the latest prior snapshot and the events since.

    Missed runs therefore lose no history, even if the older events have expired.
    """
    prior_dates = [
        partition_date
        for partition_date in map(
            date.fromisoformat, warehouse.partitions(USERS_CUMULATED)
        )
        if partition_date < day
    ]
    if not prior_dates:
        raise ValueError(
            f"{USERS_CUMULATED.name} has no day before {day} to carry on from; backfill one first"
        )
    previous_df = warehouse.read(USERS_CUMULATED, [max(prior_dates)])
    activity_df = cast_ids_to_string(user_activity(events_df))
    snapshot_df = datelist.datelist_step(
        previous_df, activity_df, "user_id", day, max(prior_dates)
    )
    warehouse.overwrite_partitions(
        USERS_CUMULATED, snapshot_df, [day], step=f"load {day}"
    )


def repair_days(
    warehouse: Warehouse, late_events_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge late events into the snapshots from ``start_date`` through ``end_date`` and return new or updated rows.

    Only the ``end_date`` snapshot is read, since it is cumulative. Snapshots before the earliest new
    activity date are not rewritten. Events whose activity date is already recorded have no effect.
    """
    latest_snapshot_df = warehouse.read_partition(USERS_CUMULATED, end_date)
    late_activity_df = cast_ids_to_string(user_activity(late_events_df)).filter(
        col("date") <= end_date
    )
    merged_df, metrics = materialize_measured(
        datelist.datelist_merge(latest_snapshot_df, late_activity_df, "user_id"),
        earliest=F.min(array_min("dates_gained")).cast("string"),
    )
    if metrics["earliest"]:
        rewrite_start = max(start_date, date.fromisoformat(metrics["earliest"]))
        snapshots_df = datelist.expand_snapshots(
            merged_df, lit(rewrite_start), end_date
        )
        _overwrite_daily_partitions(
            warehouse,
            snapshots_df,
            rewrite_start,
            end_date,
            step=f"repair {start_date} to {end_date}",
        )
    return datelist.changed_snapshots(merged_df, "user_id", start_date, end_date)


def run_user_activity(warehouse: Warehouse, source_dir: str, day: date) -> DataFrame:
    """Load the snapshot for ``day`` and return the activity bitmaps and flags derived from it."""
    events_df = read_table(warehouse.spark, source_dir, WEB_EVENTS)
    bootstrap_table(warehouse, events_df, day - ONE_DAY)
    load_day(warehouse, events_df, day)
    return activity_bits(warehouse.read(USERS_CUMULATED, [day]))


def _overwrite_daily_partitions(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    start_date: date,
    end_date: date,
    step: str,
) -> None:
    # Without the rebalance, every task would write a small file for every day.
    rebalanced_df = snapshots_df.hint("rebalance", "date")
    warehouse.overwrite_partitions(
        USERS_CUMULATED, rebalanced_df, days_between(start_date, end_date), step=step
    )
