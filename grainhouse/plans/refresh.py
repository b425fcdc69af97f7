"""Scheduled jobs that refresh all five models as of a given date and reprocess late-arriving events."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from grainhouse.functions.dates import ONE_DAY
from grainhouse.functions.digests import digest
from grainhouse.operators.merge import compute_row_changes, union_all
from grainhouse.operators.sieve import prefiltered_anti_join, prefiltered_semi_join
from grainhouse.plans.activity import jobs as activity
from grainhouse.plans.activity.model import USERS_CUMULATED
from grainhouse.plans.actors import jobs as actors
from grainhouse.plans.actors.model import ACTORS, ACTORS_HISTORY
from grainhouse.plans.games import jobs as facts
from grainhouse.plans.games.model import FCT_GAME_DETAILS
from grainhouse.plans.graph import increments as graph
from grainhouse.plans.graph.lineups import append_revision
from grainhouse.plans.graph.model import EDGES, TEAM, VERTICES, team_vertices
from grainhouse.plans.metrics import jobs as metrics
from grainhouse.plans.metrics.model import ARRAY_METRICS
from grainhouse.plans.web import IS_LATE
from grainhouse.sources.raw import (
    ACTOR_FILMS,
    GAME_DETAILS,
    GAMES,
    TEAMS,
    WEB_EVENTS,
    read_table,
)
from grainhouse.sources.scratch import materialize, materialize_measured
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse

# Table row counts for each completed refresh.
REFRESHES = Table(
    "refreshes",
    {
        "refresh_date": "date",
        "model": "string",
        "table_name": "string",
        "row_count": "bigint",
    },
    partition_by="refresh_date",
)

# Checksum of each loaded game's raw rows, used for change detection in the next refresh.
GAME_CHECKSUMS = Table(
    "game_checksums",
    {"game_id": "bigint", "checksum": "decimal(38,0)"},
    key=("game_id",),
)


def refresh(warehouse: Warehouse, source_dir: str, day: date) -> DataFrame:
    """Refresh every model as of ``day`` and return each table's ``row_count`` for that date.

    Each model loads the periods completed by then: days for web events and games, and years for films.
    Games with a null date are always included. Loads are incremental and catch up on missed days, and only
    new or changed games are deduplicated and paired. Rerunning the same date is allowed, but an earlier date
    is rejected because it would leave the tables with inconsistent as-of dates.

    The models share no tables, so they load concurrently. Every table is audited before it is published.
    Call this again to resume an interrupted run; reusing the ``run_id`` also skips days already published.
    """
    refresh_dates = [
        date.fromisoformat(name) for name in warehouse.partitions(REFRESHES)
    ]
    if refresh_dates and day < max(refresh_dates):
        raise ValueError(
            f"cannot go back to {day}: the warehouse has been refreshed through {max(refresh_dates)}"
        )
    last_full_year = (day + ONE_DAY).year - 1

    source_tables = (ACTOR_FILMS, GAMES, GAME_DETAILS, TEAMS, WEB_EVENTS)
    credits, games, details, teams, events = (
        read_table(warehouse.spark, source_dir, table) for table in source_tables
    )
    _run_concurrently(
        warehouse.spark,
        partial(_refresh_films, warehouse, credits, last_full_year),
        partial(_refresh_games, warehouse, details, games, teams, day),
        partial(_refresh_metrics, warehouse, events, day),
        partial(activity.run_user_activity, warehouse, source_dir, day),
    )

    tables_to_count = [
        ("films", ACTORS, [last_full_year]),
        ("films", ACTORS_HISTORY, [last_full_year]),
        ("game_facts", FCT_GAME_DETAILS, None),
        ("graph", VERTICES, None),
        ("graph", EDGES, None),
        ("site_metrics", ARRAY_METRICS, None),
        ("activity", USERS_CUMULATED, [day]),
    ]
    row_counts = union_all(
        warehouse.read(table, partitions)
        .select(lit(day), lit(model), lit(table.name), count("*"))
        .toDF(*REFRESHES.columns)
        for model, table, partitions in tables_to_count
    )
    warehouse.overwrite_partitions(REFRESHES, row_counts, [day], step=f"refresh {day}")
    return warehouse.read(REFRESHES, [day])


def backfill_web(
    warehouse: Warehouse, source_dir: str, first: date, last: date
) -> DataFrame:
    """Backfill the date lists from ``first`` through ``last``, and all hit arrays up to then, from raw events.

    This overwrites stored history, so the events must cover the full history. Returns the date lists for ``last``.
    """
    events = read_table(warehouse.spark, source_dir, WEB_EVENTS)
    activity.backfill_days(warehouse, events, first, last)
    metrics.backfill_arrays(
        warehouse,
        events,
        through=max(last, metrics.get_last_loaded_date(warehouse) or last),
    )
    return warehouse.read(USERS_CUMULATED, [last])


def repair_late_events(
    warehouse: Warehouse, source_dir: str, landed_since: date, first: date, last: date
) -> DataFrame:
    """Merge late-arriving web events into the date lists and metric arrays, and return the changed date lists.

    Args:
        landed_since: Rows ingested before this date are assumed to have been reprocessed already.
        first: The earliest date list snapshot to repair.
        last: The latest loaded date.
    """
    events = read_table(warehouse.spark, source_dir, WEB_EVENTS)
    late_events = events.filter(IS_LATE).filter(col("loaded_on") >= landed_since)
    changed_date_lists = activity.repair_days(warehouse, late_events, first, last)
    metrics.repair_arrays(warehouse, events, late_events, through=last)
    return changed_date_lists


def warehouse_refresh(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 31)
) -> DataFrame:
    """Build all five models in a new warehouse and return the row count of each table."""
    return refresh(Warehouse.scratch(spark).for_run(f"refresh {day}"), source_dir, day)


def _refresh_films(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    if not warehouse.is_loaded(ACTORS):
        actors.backfill_actors(warehouse, credits, year)
    if not warehouse.is_loaded(ACTORS_HISTORY):
        last_loaded_year = max(map(int, warehouse.partitions(ACTORS)))
        actors.backfill_history(
            warehouse, warehouse.read(ACTORS), min(last_loaded_year, year)
        )
    if not warehouse.has_partition(ACTORS_HISTORY, year):
        actors.advance_model(warehouse, credits, year)


def _refresh_metrics(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    metrics.start_table(warehouse, events, day - ONE_DAY)
    last_loaded = metrics.get_last_loaded_date(warehouse)
    metrics.load_days(
        warehouse,
        events,
        last_loaded + ONE_DAY if last_loaded and last_loaded < day else day,
        day,
    )


def _refresh_games(
    warehouse: Warehouse,
    details: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    day: date,
) -> None:
    # These merges are idempotent, so always rerun them. Skipping one on resume is unsafe if the raw tables changed.
    warehouse, step = warehouse.for_run(None), f"refresh {day}"
    is_future = coalesce(col("game_date_est") > day, lit(False))
    details, games = prefiltered_anti_join(
        details, games.filter(is_future), ["game_id"]
    ), games.filter(~is_future)

    hashes = union_all(
        df.select("game_id", digest(df.columns)[0]) for df in (details, games)
    )
    checksums = materialize(
        hashes.groupBy("game_id").agg(
            expr("sum(CAST(digest_0 AS decimal(28,0))) AS checksum")
        )
    )
    stored_checksums = warehouse.read(GAME_CHECKSUMS)
    ids, change_stats = materialize_measured(
        compute_row_changes(stored_checksums, checksums, ["game_id"]).select("game_id"),
        n=count("*"),
    )
    if change_stats["n"]:
        details, games = (
            materialize(_filter_changed_games(warehouse, df, ids))
            for df in (details, games)
        )
        _run_concurrently(
            warehouse.spark,
            partial(facts.replace_games, warehouse, ids, details, games, step=step),
            partial(_replace_in_graph, warehouse, ids, details, games, step),
        )
        warehouse.merge(GAME_CHECKSUMS, stored_checksums, checksums, step=step)
    warehouse.merge(
        VERTICES, warehouse.read(VERTICES, [TEAM.type]), team_vertices(teams), step=step
    )


def _filter_changed_games(
    warehouse: Warehouse, df: DataFrame, ids: DataFrame
) -> DataFrame:
    """Filter ``df`` to the changed games. The initial load skips the join because every game is new."""
    if warehouse.is_loaded(GAME_CHECKSUMS):
        return prefiltered_semi_join(df, ids, ["game_id"])
    return df.filter(isnotnull("game_id"))


def _replace_in_graph(
    warehouse: Warehouse,
    ids: DataFrame,
    details: DataFrame,
    games: DataFrame,
    step: str,
) -> None:
    append_revision(warehouse, details, step=step, replacing=ids)
    graph.replace_game_vertices(warehouse, ids, games, step=step)
    graph.apply_pending_revisions(warehouse)


def _run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]:
            future.result()
