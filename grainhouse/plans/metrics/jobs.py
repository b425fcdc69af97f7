"""Load jobs for the site metric tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, size

from grainhouse.functions.dates import ONE_DAY, days_between, month_start
from grainhouse.functions.properties import pack_properties, unpack_properties
from grainhouse.operators import metric_arrays
from grainhouse.operators.quality import require_same_rows
from grainhouse.operators.sketches import build_hll_sketches
from grainhouse.plans.metrics import model
from grainhouse.plans.metrics.model import (
    ARRAY_METRICS,
    DAILY_HITS,
    EVENT_PROPERTIES,
    FLEXIBLE_EVENTS,
    HOST_DAY_SKETCHES,
    SITE_HITS,
)
from grainhouse.plans.reporting import log_preview
from grainhouse.plans.web import user_hits
from grainhouse.sources.raw import WEB_EVENTS, read_table
from grainhouse.sources.scratch import materialize_partitions
from grainhouse.sources.warehouse import Warehouse


def backfill_arrays(
    warehouse: Warehouse,
    events: DataFrame,
    metrics: Sequence[str] = SITE_HITS,
    through: date | None = None,
) -> None:
    """Backfill the given metrics for all months, optionally up to ``through``, in one job, preserving other metrics."""
    arrays = metric_arrays.backfill_metric_arrays(
        model.daily_counts(events, metrics), ["user_id"], metrics, through
    )
    end_date = through or date.max
    preserved_df = warehouse.read(ARRAY_METRICS).filter(
        (col("month_start") <= end_date) & ~col("metric_name").isin(*metrics)
    )
    warehouse.overwrite_where(
        ARRAY_METRICS,
        arrays.unionByName(preserved_df),
        lambda month: month <= str(end_date),
        step=f"backfill {', '.join(metrics)} through {end_date}",
    )


def upsert_day(
    warehouse: Warehouse,
    events: DataFrame,
    day: date,
    metrics: Sequence[str] = SITE_HITS,
) -> None:
    """Upsert one day's event counts into the stored arrays for its month."""
    partitions = [day.replace(day=1)]
    existing_arrays = warehouse.read(ARRAY_METRICS, partitions)
    arrays = metric_arrays.update_metric_arrays(
        existing_arrays, model.daily_counts(events, metrics), ["user_id"], metrics, day
    )
    warehouse.overwrite_partitions(
        ARRAY_METRICS, arrays, partitions, step=f"upsert {', '.join(metrics)} for {day}"
    )


def start_table(warehouse: Warehouse, events: DataFrame, through: date) -> None:
    """Bootstrap the array table from all events up to and including ``through`` if it has never been loaded."""
    if not warehouse.is_loaded(ARRAY_METRICS):
        backfill_arrays(warehouse, events, through=through)


def get_last_loaded_date(warehouse: Warehouse) -> date | None:
    """Return the latest date covered by the stored hit arrays, or ``None`` if there are none."""
    for month in reversed(warehouse.partitions(ARRAY_METRICS)):
        arrays = warehouse.read(ARRAY_METRICS, [month]).filter(
            col("metric_name").isin(*SITE_HITS)
        )
        if max_length := arrays.agg(F.max(size("metric_array"))).first()[0]:
            return date.fromisoformat(month).replace(day=max_length)
    return None


def load_days(warehouse: Warehouse, events: DataFrame, first: date, last: date) -> None:
    """Upsert the site hits for each day from ``first`` through ``last``. Skipped days remain 0."""
    for day in days_between(first, last):
        upsert_day(warehouse, events, day)


def repair_arrays(
    warehouse: Warehouse,
    events: DataFrame,
    late_events: DataFrame,
    metrics: Sequence[str] = SITE_HITS,
    through: date | None = None,
) -> None:
    """Recompute counts from ``events`` for each user and date with late-arriving events.

    Unlike incrementing the counts, this is idempotent. Only months with late events are rewritten.
    If the latest month is partially loaded, set ``through`` to its last loaded date.
    """
    join_keys = ["user_id", "date"]
    affected_keys, affected_months = materialize_partitions(
        user_hits(late_events).select(*join_keys).distinct(), month_start("date")
    )
    if not affected_months:
        return
    in_repair_range = col("date") >= lit(min(affected_months)).cast("date")
    recomputed_counts = (
        model.daily_counts(events, metrics)
        .filter(in_repair_range)
        .join(affected_keys, join_keys, "left_semi")
    )
    arrays = metric_arrays.set_daily_values(
        warehouse.read(ARRAY_METRICS, affected_months),
        recomputed_counts,
        ["user_id"],
        metrics,
        through,
    )
    warehouse.overwrite_partitions(
        ARRAY_METRICS, arrays, affected_months, step=f"repair {', '.join(metrics)}"
    )


def run_site_metrics(
    warehouse: Warehouse, source_dir: str, first: date, last: date
) -> DataFrame:
    """Load a date range into the monthly arrays, log their lengths, and return the table's daily totals."""
    events = read_table(warehouse.spark, source_dir, WEB_EVENTS)
    start_table(warehouse, events, first - ONE_DAY)
    load_days(warehouse, events, first, last)
    arrays = warehouse.read(ARRAY_METRICS)
    log_preview(
        "Stored arrays by length",
        metric_arrays.array_length_histogram(arrays, "metric_array"),
    )
    return model.daily_totals(arrays)


def load_daily_hits(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the entire table of hits per date and user."""
    warehouse.overwrite(
        DAILY_HITS,
        model.daily_hits(events).hint("rebalance", "date"),
        step="load all dates",
    )


def reload_daily_hits(
    warehouse: Warehouse, events: DataFrame, first: date, last: date
) -> None:
    """Overwrite only the date partitions from ``first`` through ``last``, clearing any that no longer have hits."""
    hits = (
        model.daily_hits(events)
        .filter(col("date").between(first, last))
        .hint("rebalance", "date")
    )
    warehouse.overwrite_partitions(
        DAILY_HITS, hits, days_between(first, last), step=f"reload {first} to {last}"
    )


def load_host_sketches(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the sketch table with one HLL sketch of distinct users per host and day."""
    sketches = build_hll_sketches(
        user_hits(events).filter(isnotnull("host")), ["host", "date"], "user_id"
    )
    warehouse.overwrite(HOST_DAY_SKETCHES, sketches, step="load")


def load_flexible_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Write events with their sparse columns packed into a map, publishing only if the round trip is lossless."""
    fixed_columns = ["user_id", "event_time"]

    def require_lossless(written_df: DataFrame) -> None:
        unpacked_df = written_df.select(
            *fixed_columns, *unpack_properties("properties", EVENT_PROPERTIES)
        )
        require_same_rows(
            unpacked_df,
            events.select(*unpacked_df.columns),
            "the stored maps do not unfold to the events",
        )

    packed_df = events.select(
        *fixed_columns, pack_properties(EVENT_PROPERTIES).alias("properties")
    )
    warehouse.overwrite(FLEXIBLE_EVENTS, packed_df, step="load", audit=require_lossless)
