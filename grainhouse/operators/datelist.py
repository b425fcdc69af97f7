"""Cumulative date lists: for each entity and day, all of its active dates so far, newest first.

``activity`` has non-null key and ``date`` columns and may contain duplicates. A snapshot has the
key, ``dates_active`` and ``date``. Dates are deduplicated by partial aggregation before the shuffle, so even
a hot key costs a task at most one value per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
)

from grainhouse.functions.arrays import array_concat, coalesce_to_empty, inclusive_range
from grainhouse.functions.dates import ONE_DAY


def date_lists(activity: DataFrame, key: str) -> DataFrame:
    """Aggregate activity into one row per entity with all its ``dates_active``."""
    return activity.groupBy(key).agg(
        _sort_dates_desc(collect_set("date")).alias("dates_active")
    )


def datelist_snapshot(activity: DataFrame, key: str, day: date) -> DataFrame:
    """Build the snapshot for ``day`` from all activity up to and including that day."""
    return date_lists(activity.filter(col("date") <= day), key).withColumn(
        "date", lit(day)
    )


def datelist_step(
    previous: DataFrame,
    activity: DataFrame,
    key: str,
    day: date,
    previous_day: date | None = None,
) -> DataFrame:
    """Build the snapshot for ``day`` incrementally from an earlier one (default: the day before) and new activity."""
    new_activity = activity.filter(
        (col("date") > (previous_day or day - ONE_DAY)) & (col("date") <= day)
    )
    return previous.join(
        date_lists(new_activity, key).withColumnRenamed("dates_active", "_new"),
        key,
        "full",
    ).select(
        key,
        array_concat("_new", "dates_active").alias("dates_active"),
        lit(day).alias("date"),
    )


def datelist_backfill(
    activity: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Backfill all snapshots from ``start_date`` through ``end_date``, shuffling only one row per entity."""
    return expand_snapshots(
        date_lists(activity.filter(col("date") <= end_date), key),
        lit(start_date),
        end_date,
    )


def datelist_merge(datelist_df: DataFrame, activity: DataFrame, key: str) -> DataFrame:
    """Merge activity from any date into the date lists. ``dates_gained`` holds the newly added dates."""
    incoming = date_lists(activity, key).withColumnRenamed("dates_active", "_arrived")
    existing_dates = coalesce_to_empty("dates_active")
    incoming_dates = coalesce_to_empty("_arrived")
    return datelist_df.join(incoming, key, "full").select(
        key,
        _sort_dates_desc(array_union(existing_dates, incoming_dates)).alias(
            "dates_active"
        ),
        array_except(incoming_dates, existing_dates).alias("dates_gained"),
    )


def expand_snapshots(
    datelist_df: DataFrame, start_date: Column, end_date: date
) -> DataFrame:
    """Reconstruct the snapshots from ``start_date`` through ``end_date`` from the date lists as of ``end_date``.

    An earlier list is a suffix of the current one. Each suffix is sliced once and is valid until the next active date.
    """
    suffixes = datelist_df.select(
        "*", posexplode("dates_active").alias("_place", "_since")
    ).withColumns(
        {
            "dates_active": expr("slice(dates_active, _place + 1, size(dates_active))"),
            "_until": coalesce(
                expr("get(dates_active, _place - 1) - 1"), lit(end_date)
            ),
        }
    )
    snapshot_dates = inclusive_range(greatest("_since", start_date), col("_until"))
    return suffixes.select(*datelist_df.columns, explode(snapshot_dates).alias("date"))


def changed_snapshots(
    merged: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the snapshot rows that a ``datelist_merge`` inserts or updates, with ``added_dates`` and ``is_new``."""
    changed = merged.filter(size("dates_gained") > 0)
    snapshots = expand_snapshots(
        changed, greatest(array_min("dates_gained"), lit(start_date)), end_date
    )
    added_dates = F.filter("dates_gained", lambda added_date: added_date <= col("date"))
    with_counts = snapshots.select(
        key, "dates_active", "date", size(added_dates).alias("added_dates")
    )
    return with_counts.withColumn("is_new", col("added_dates") == size("dates_active"))


def _sort_dates_desc(dates: Column) -> Column:
    return sort_array(dates, asc=False)
