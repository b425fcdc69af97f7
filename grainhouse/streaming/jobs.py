"""Registry of streaming jobs, with entry points to follow a source folder or replay a raw table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grainhouse.plans.games.model import (
    FCT_GAME_DETAILS,
    DEDUPLICATED_LINES,
    KNOWN_GAMES,
    GAME_DETAILS_REJECTS,
)
from grainhouse.plans.metrics.model import ARRAY_METRICS
from grainhouse.plans.profiles.model import PROFILE_DAYS, PROFILE_HISTORY
from grainhouse.sources.raw import (
    ACTOR_FILMS,
    GAME_DETAILS,
    GAMES,
    USER_PROFILES,
    WEB_EVENTS,
    read_table,
    get_table_path,
)
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse
from grainhouse.streaming import loads
from grainhouse.streaming.runner import read_stream, replay_table, start_stream

# One day of micro-batches at a five-minute trigger interval.
COMPACTION_INTERVAL = 288


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's raw source table, target table, load function and auxiliary ``state`` tables.

    ``load`` is called with a warehouse, a micro-batch and each of the ``lookups``, which are reread for every batch.
    """

    source: Table
    target: Table
    load: Callable[..., None]
    state: tuple[Table, ...] = ()
    lookups: tuple[Table, ...] = ()


STREAMS = {
    "date_lists": StreamSpec(WEB_EVENTS, loads.USER_DATE_LISTS, loads.load_date_lists),
    "hit_arrays": StreamSpec(WEB_EVENTS, ARRAY_METRICS, loads.load_hit_arrays),
    "host_days": StreamSpec(
        WEB_EVENTS, loads.HOST_DAILY_USERS, loads.load_host_days, (loads.SEEN_HITS,)
    ),
    "game_facts": StreamSpec(
        GAME_DETAILS,
        FCT_GAME_DETAILS,
        loads.load_game_facts,
        (DEDUPLICATED_LINES, KNOWN_GAMES, GAME_DETAILS_REJECTS),
        (GAMES,),
    ),
    "profile_history": StreamSpec(
        USER_PROFILES, PROFILE_HISTORY, loads.load_profile_history, (PROFILE_DAYS,)
    ),
    "costar_edges": StreamSpec(
        ACTOR_FILMS, loads.COSTAR_EDGES, loads.load_costar_edges, (loads.SEEN_CREDITS,)
    ),
}


def follow_folder(
    warehouse: Warehouse,
    source_dir: str,
    name: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Stream new files from a raw table's folder into the target table, resuming from the last checkpoint.

    Args:
        every: Trigger interval, such as ``"5 minutes"``. If omitted, the stream processes all available files and stops.
        fold_every: Number of micro-batches between table compactions, which keep reads cheap.
    """
    source = STREAMS[name].source
    stream_df = read_stream(
        warehouse.spark, get_table_path(source_dir, source), source, files_per_batch
    )
    return _start_job(warehouse, source_dir, name, stream_df, every, fold_every)


def replay_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Replay a whole raw table through a stream in several micro-batches and return the target table."""
    warehouse = Warehouse.scratch(spark)
    spec = STREAMS[name]
    _start_job(
        warehouse, source_dir, name, replay_table(spark, source_dir, spec.source)
    ).awaitTermination()
    return warehouse.read(spec.target)


def _start_job(
    warehouse: Warehouse,
    source_dir: str,
    name: str,
    stream_df: DataFrame,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    spec = STREAMS[name]

    def process_batch(
        batch_warehouse: Warehouse, batch_df: DataFrame, batch_number: int
    ) -> None:
        lookups = (
            read_table(batch_df.sparkSession, source_dir, table)
            for table in spec.lookups
        )
        spec.load(batch_warehouse, batch_df, *lookups)
        if batch_number % fold_every == 0:
            for table in (spec.target, *spec.state):
                batch_warehouse.fold(table)

    return start_stream(warehouse, name, stream_df, process_batch, every)
