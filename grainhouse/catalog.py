"""Catalog of all modelled tables, used by warehouse-wide tools."""

from __future__ import annotations

from grainhouse.plans import refresh
from grainhouse.plans.activity import model as activity
from grainhouse.plans.actors import model as actors
from grainhouse.plans.games import model as games
from grainhouse.plans.graph import model as graph
from grainhouse.plans.marts import user_months
from grainhouse.plans.metrics import model as metrics
from grainhouse.plans.profiles import model as profiles
from grainhouse.plans.quality import model as quality
from grainhouse.sources.folder import Folder
from grainhouse.sources.raw import FEED_TABLES, RAW_TABLES, read_table
from grainhouse.sources.warehouse import Warehouse
from grainhouse.streaming import loads as streamed

WAREHOUSE_TABLES = (
    actors.ACTORS,
    actors.ACTORS_HISTORY,
    activity.USERS_CUMULATED,
    metrics.ARRAY_METRICS,
    metrics.DAILY_HITS,
    metrics.HOST_DAY_SKETCHES,
    metrics.FLEXIBLE_EVENTS,
    games.FCT_GAME_DETAILS,
    games.GAME_DETAILS_REJECTS,
    games.DEDUPLICATED_LINES,
    games.KNOWN_GAMES,
    games.SEASON_HISTORY,
    graph.VERTICES,
    graph.EDGES,
    graph.GRAPH_REJECTS,
    graph.LINEUPS,
    profiles.CURRENT_PROFILES,
    profiles.PROFILE_DAYS,
    profiles.PROFILE_HISTORY,
    quality.ENTITY_METRICS,
    quality.ENTITY_METRIC_REJECTS,
    user_months.USER_MONTHS,
    refresh.REFRESHES,
    refresh.GAME_CHECKSUMS,
    streamed.USER_DATE_LISTS,
    streamed.SEEN_HITS,
    streamed.HOST_DAILY_USERS,
    streamed.SEEN_CREDITS,
    streamed.COSTAR_EDGES,
)


def register_views(warehouse: Warehouse, source_dir: str | None = None) -> None:
    """Register temp views for the currently published warehouse tables and any raw tables in ``source_dir``."""
    source_files = (
        Folder(warehouse.spark.sparkContext, source_dir).names() if source_dir else []
    )
    for table in (*RAW_TABLES, *FEED_TABLES):
        if f"{table.name}.parquet" in source_files:
            read_table(warehouse.spark, source_dir, table).createOrReplaceTempView(
                table.name
            )
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
