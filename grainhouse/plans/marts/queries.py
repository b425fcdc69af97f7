"""Predefined mart queries. Each loads a scratch warehouse and then reads only from its tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.functions.dates import month_end
from grainhouse.plans.activity import jobs as activity
from grainhouse.plans.activity.queries import MONTH_END
from grainhouse.plans.graph import jobs as graph
from grainhouse.plans.graph.model import (
    PLAYS_IN,
    VERTICES,
    all_vertices,
    appearances,
    plays_in_edges,
)
from grainhouse.plans.marts.reports import run_reports
from grainhouse.plans.marts.user_months import load_user_months
from grainhouse.plans.metrics import jobs as metrics
from grainhouse.plans.profiles import jobs as profiles
from grainhouse.plans.web import LAST_DAY
from grainhouse.sources.raw import (
    GAME_DETAILS,
    GAMES,
    TEAMS,
    USER_PROFILES,
    WEB_EVENTS,
    read_table,
)
from grainhouse.sources.scratch import materialize
from grainhouse.sources.warehouse import Warehouse


def warehouse_reports(
    spark: SparkSession,
    source_dir: str,
    day: date = MONTH_END,
    loaded_through: date = LAST_DAY,
) -> DataFrame:
    """Load the activity, metric and graph tables, and report their summary metrics for an earlier day."""
    warehouse = Warehouse.scratch(spark)
    source_tables = (WEB_EVENTS, GAME_DETAILS, GAMES, TEAMS)
    events, details, games, teams = (
        read_table(spark, source_dir, table) for table in source_tables
    )
    activity.bootstrap_table(warehouse, events, day)
    if loaded_through > day:
        activity.load_day(warehouse, events, loaded_through)
    metrics.start_table(warehouse, events, max(day, loaded_through))
    appearances_df = materialize(appearances(details))
    warehouse.overwrite(
        VERTICES, all_vertices(appearances_df, games, teams), step="load all"
    )
    graph.load_edges(warehouse, plays_in_edges(appearances_df), PLAYS_IN)
    return run_reports(warehouse, day)


def user_month_mart(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Load the activity, metric and profile tables, and join them into one row per user and month."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, source_dir, WEB_EVENTS)
    end_date = month_end(last)
    activity.bootstrap_table(warehouse, events, end_date)
    metrics.start_table(warehouse, events, end_date)
    profiles.load_history(
        warehouse, read_table(spark, source_dir, USER_PROFILES), end_date
    )
    return load_user_months(warehouse, date.min, last)
