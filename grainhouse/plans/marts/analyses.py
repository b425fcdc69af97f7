"""Read-only versions of the predefined queries of the same names, computed from warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from grainhouse.operators import engagement, metric_arrays
from grainhouse.operators.graph.model import dangling_edges, vertex_counts
from grainhouse.operators.scd import check_scd2_history
from grainhouse.plans.activity import model as activity
from grainhouse.plans.games.model import SEASON_HISTORY
from grainhouse.plans.games.reports import SEASON_HISTORY_SPEC
from grainhouse.plans.graph import model as graph
from grainhouse.plans.graph.model import EDGES, VERTICES
from grainhouse.plans.metrics import model as metrics
from grainhouse.plans.metrics.model import ARRAY_METRICS
from grainhouse.sources.warehouse import Warehouse


def activity_bitmap_completed_days(warehouse: Warehouse, day: date) -> DataFrame:
    """Compute activity bitmaps and flags over the completed days of the month, excluding ``day`` itself."""
    return activity.activity_bits(
        _read_snapshot(warehouse, day),
        since=day.replace(day=1),
        completed_days_only=True,
    )


def activity_days_histogram(warehouse: Warehouse, day: date) -> DataFrame:
    """Count users by number of active days in the last month and the last week."""
    return activity.active_days_histogram(_read_snapshot(warehouse, day))


def activity_streaks(warehouse: Warehouse, day: date) -> DataFrame:
    """Return each user's streaks of consecutive active days as of ``day``."""
    return engagement.streaks(_read_snapshot(warehouse, day), "user_id", day)


def active_users_daily(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return engagement.active_users(
        _read_snapshot(warehouse, last), activity.ACTIVE_WINDOWS, first, last
    )


def user_growth_accounting(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    return engagement.growth_accounting(_read_snapshot(warehouse, last), first, last)


def retention_cohorts(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Compute the retention rate of each daily cohort of new users on each subsequent day."""
    return engagement.retention(_read_snapshot(warehouse, last), first, last)


def array_length_histogram(warehouse: Warehouse) -> DataFrame:
    """Count the monthly arrays by length."""
    return metric_arrays.array_length_histogram(
        warehouse.read(ARRAY_METRICS), "metric_array"
    )


def array_metrics_month_sums(warehouse: Warehouse) -> DataFrame:
    """Sum all users' arrays element-wise into one array per metric and month."""
    return metrics.sum_monthly_arrays(warehouse.read(ARRAY_METRICS))


def array_metrics_user_days(warehouse: Warehouse) -> DataFrame:
    """Explode each user's monthly array into daily rows with month-to-date totals."""
    return metrics.explode_user_days(warehouse.read(ARRAY_METRICS))


def graph_vertex_counts(warehouse: Warehouse) -> DataFrame:
    """Count vertices by type."""
    return vertex_counts(warehouse.read(VERTICES))


def graph_top_scorers(warehouse: Warehouse) -> DataFrame:
    """Return the top ten player names by points in a single game."""
    return graph.top_scorers(
        warehouse.read(VERTICES, [graph.PLAYER.type]),
        warehouse.read(EDGES, graph.PLAYS_IN.types),
    )


def graph_player_wins(warehouse: Warehouse) -> DataFrame:
    """Compute each player's win record from game vertices and their incoming edges."""
    return graph.win_records(
        warehouse.read(VERTICES, [graph.GAME.type]),
        warehouse.read(EDGES, graph.PLAYS_IN.types),
    )


def graph_dangling_edges(warehouse: Warehouse) -> DataFrame:
    """Return the edges that reference a missing vertex."""
    dangling_df = dangling_edges(warehouse.read(EDGES), warehouse.read(VERTICES))
    return dangling_df.select(
        "subject_identifier", "object_identifier", "object_type", "edge_type"
    )


def player_history_breaks(warehouse: Warehouse) -> DataFrame:
    """Return SCD2 season history intervals that are inverted, or overlap, repeat or leave a gap after the prior one."""
    return check_scd2_history(
        warehouse.read(SEASON_HISTORY), SEASON_HISTORY_SPEC
    ).filter("defect IS NOT NULL")


def _read_snapshot(warehouse: Warehouse, day: date) -> DataFrame:
    return warehouse.read_partition(activity.USERS_CUMULATED, day)
