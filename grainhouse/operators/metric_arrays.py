"""Reduced facts: one row per entity, month and metric, with one array position per day, oldest first.

``daily_df`` has the keys, a ``date`` and one count column per metric, with one row per key and date.
Metric array tables have the keys, ``month_start``, ``metric_name`` and ``metric_array``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from grainhouse.functions.arrays import coalesce_to_empty
from grainhouse.functions.dates import month_start


def build_monthly_arrays(
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    end_date: date | None = None,
    idle: int | None = 0,
) -> DataFrame:
    """Aggregate each metric into one array per key and month, filling missing days with ``idle``.

    The arrays cover the whole month, or stop at ``end_date`` (inclusive) if that comes first.
    """
    if end_date is not None:
        daily_df = daily_df.filter(col("date") <= end_date)
    metrics_by_day = map_from_entries(
        collect_list(struct(dayofmonth("date"), struct(*metrics)))
    )
    monthly_df = daily_df.groupBy(*keys, month_start("date")).agg(
        metrics_by_day.alias("_by_day")
    )
    days = sequence(lit(1), dayofmonth(least(last_day("month_start"), lit(end_date))))

    def build_array(metric: str) -> Column:
        return transform(
            days,
            lambda day: coalesce(try_element_at("_by_day", day)[metric], lit(idle)),
        )

    return monthly_df.select(
        *keys, "month_start", *(build_array(metric).alias(metric) for metric in metrics)
    )


def backfill_metric_arrays(
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    end_date: date | None = None,
) -> DataFrame:
    """Build the arrays for all months in one job. Equivalent to loading each day incrementally."""
    return _unpivot_metrics(
        build_monthly_arrays(daily_df, keys, metrics, end_date), keys, metrics
    )


def update_metric_arrays(
    existing_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    day: date,
) -> DataFrame:
    """Load ``day`` into the existing arrays and return all rows for that month.

    The day's value is written by position rather than appended, so a reload preserves later days and skipped
    days are 0. New entities are padded to the month's current array length. Other metrics pass through.
    """
    first_day = day.replace(day=1)
    month_df = existing_df.filter(col("month_start") == first_day)
    is_target_metric = col("metric_name").isin(*metrics)
    arrays_df = month_df.filter(is_target_metric).select(
        *keys, "metric_name", "metric_array"
    )
    updates_df = daily_df.filter(col("date") == day).unpivot(
        list(keys), list(metrics), "metric_name", "_value"
    )
    array_length = greatest(
        arrays_df.agg(F.max(size("metric_array"))).scalar(), lit(day.day)
    )

    def get_value_at(position: Column) -> Column:
        value = when(position == day.day, col("_value")).otherwise(
            try_element_at("metric_array", position)
        )
        return coalesce(value, lit(0))

    joined_df = arrays_df.join(updates_df, [*keys, "metric_name"], "full").withColumn(
        "_length", array_length
    )
    return joined_df.select(
        *keys,
        lit(first_day).alias("month_start"),
        "metric_name",
        transform(sequence(lit(1), "_length"), get_value_at).alias("metric_array"),
    ).unionByName(month_df.filter(~is_target_metric))


def set_daily_values(
    existing_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    end_date: date | None = None,
) -> DataFrame:
    """Overwrite the array positions that have a value in ``daily_df``, through ``end_date``. Idempotent."""
    return _merge_daily_values(
        existing_df,
        daily_df,
        keys,
        metrics,
        lambda old, new: coalesce(new, old, lit(0)),
        end_date,
    )


def add_daily_values(
    existing_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Increment the matching array positions by the values in ``daily_df``, which may span multiple months."""
    return _merge_daily_values(
        existing_df,
        daily_df,
        keys,
        metrics,
        lambda old, new: coalesce(old + new, old, new, lit(0)),
    )


def array_length_histogram(df: DataFrame, array_col: str) -> DataFrame:
    """Count rows by ``array_length``. Multiple lengths within a month indicate misaligned arrays."""
    return df.groupBy(array_size(array_col).alias("array_length")).agg(
        count("*").alias("row_count")
    )


def sum_arrays(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Sum arrays element-wise per key into ``summed_array``, as long as the longest input; ``arrays`` counts inputs."""
    elements_df = df.select(
        *keys, posexplode_outer(array_col).alias("_place", "_value")
    )
    totals_df = elements_df.groupBy(*keys, "_place").agg(
        F.sum("_value").alias("_sum"), count("*").alias("_arrays")
    )
    sorted_sums = sort_array(
        collect_list(when(isnotnull("_place"), struct("_place", "_sum")))
    )
    # Each array yields exactly one row at position 0 or, if it is empty, one row with a null position.
    array_count = F.sum(when(coalesce("_place", lit(0)) == 0, col("_arrays")))
    return totals_df.groupBy(*keys).agg(
        sorted_sums["_sum"].alias("summed_array"), array_count.alias("arrays")
    )


def explode_array_to_daily(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array into one row per day with ``adjusted_date`` and ``value``, keeping the other columns."""
    other_cols = [name for name in df.columns if name != array_col]
    elements_df = df.select(*other_cols, posexplode(array_col).alias("_place", "value"))
    return elements_df.select(
        *other_cols,
        date_add("month_start", col("_place")).alias("adjusted_date"),
        "value",
    )


def _merge_daily_values(
    existing_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    merge_fn: Callable[[Column, Column], Column],
    end_date: date | None = None,
) -> DataFrame:
    join_keys = [*keys, "month_start", "metric_name"]
    updates_df = _unpivot_metrics(
        build_monthly_arrays(daily_df, keys, metrics, end_date, idle=None),
        keys,
        metrics,
    )
    joined_df = existing_df.join(
        updates_df.withColumnRenamed("metric_array", "_update"), join_keys, "full"
    )
    merged_array = coalesce(
        zip_with(coalesce_to_empty("metric_array"), "_update", merge_fn), "metric_array"
    )
    return joined_df.select(*join_keys, merged_array.alias("metric_array"))


def _unpivot_metrics(
    arrays_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return arrays_df.unpivot(
        [*keys, "month_start"], list(metrics), "metric_name", "metric_array"
    )
