"""Warehouse summary metrics in long format, with ``report``, ``item`` and ``value`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, size

from grainhouse.functions.arrays import array_sum
from grainhouse.functions.dates import date_series
from grainhouse.operators.merge import union_with_source
from grainhouse.plans.activity.model import USERS_CUMULATED, activity_bits
from grainhouse.plans.graph.model import INFERRED_PROPERTIES, VERTEX_TYPES, VERTICES
from grainhouse.plans.marts import analyses
from grainhouse.plans.metrics.model import ARRAY_METRICS, SITE_HITS, daily_totals
from grainhouse.sources.warehouse import Warehouse


def _active_users(warehouse: Warehouse, day: date) -> DataFrame:
    activity_flags = activity_bits(warehouse.read_partition(USERS_CUMULATED, day))
    count_exprs = (
        count_if(f"dim_is_{window}_active").alias(window)
        for window in ("daily", "weekly", "monthly")
    )
    return activity_flags.agg(*count_exprs).unpivot([], None, "item", "value")


def _site_hits(warehouse: Warehouse, day: date) -> DataFrame:
    month_start = day.replace(day=1)
    totals = daily_totals(
        warehouse.read(ARRAY_METRICS, [month_start]).filter(
            col("metric_name").isin(*SITE_HITS)
        )
    )
    daily_df = date_series(warehouse.spark, month_start, day).join(
        totals, col("date") == col("adjusted_date"), "left"
    )
    return daily_df.select("date", coalesce("value", lit(0)))


def _array_lengths(warehouse: Warehouse, _: date) -> DataFrame:
    has_hits = col("metric_name").isin(*SITE_HITS) & (array_sum("metric_array") > 0)
    return (
        warehouse.read(ARRAY_METRICS)
        .filter(has_hits)
        .groupBy(size("metric_array"))
        .count()
    )


def _vertex_counts(warehouse: Warehouse, _: date) -> DataFrame:
    real_vertices = warehouse.read(VERTICES).filter(
        col("properties") != INFERRED_PROPERTIES
    )
    count_exprs = (
        count_if(col("type") == vertex_type).alias(vertex_type)
        for vertex_type in VERTEX_TYPES
    )
    return real_vertices.agg(*count_exprs).unpivot([], None, "item", "value")


def _top_scorers(warehouse: Warehouse, _: date) -> DataFrame:
    return analyses.graph_top_scorers(warehouse).drop("place")


REPORTS = {
    "active_users": _active_users,
    "site_hits": _site_hits,
    "array_lengths": _array_lengths,
    "vertices": _vertex_counts,
    "top_scorers": _top_scorers,
}


def run_reports(
    warehouse: Warehouse, day: date, reports: Sequence[str] = tuple(REPORTS)
) -> DataFrame:
    """Compute summary metrics from the warehouse tables without modifying them.

    ``active_users`` is as of ``day``, whose snapshot must exist, and ``site_hits`` lists daily hits for the month to
    date. ``array_lengths``, ``vertices`` (excluding inferred vertices) and ``top_scorers`` cover entire tables.
    """
    if not reports or set(reports) - REPORTS.keys():
        raise ValueError(f"choose reports from {list(REPORTS)}")
    report_dfs = {
        name: REPORTS[name](warehouse, day).toDF("item", "value") for name in reports
    }
    typed_dfs = {
        name: df.selectExpr("string(item) AS item", "bigint(value) AS value")
        for name, df in report_dfs.items()
    }
    return union_with_source(typed_dfs, "report")
