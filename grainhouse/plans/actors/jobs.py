"""Load jobs for the ``actors`` and ``actors_history_scd`` tables. Each overwrites only the requested years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, when

from grainhouse.operators.cumulative import cumulate_backfill, cumulate_step
from grainhouse.operators.merge import union_all
from grainhouse.operators.quality import require_no_violations
from grainhouse.operators.scd import scd2_step
from grainhouse.operators.sieve import (
    filter_candidates,
    prefiltered_anti_join,
    mark_candidates,
)
from grainhouse.operators.skew import skew_safe_semi_join, skew_safe_anti_join
from grainhouse.plans.actors.model import (
    ACTORS,
    ACTORS_HISTORY,
    CAREERS,
    IS_LATE_CREDIT,
    ACTOR_HISTORY_SPEC,
    build_actor_history,
)
from grainhouse.sources.raw import ACTOR_FILMS, ACTOR_FILMS_FEED, read_table
from grainhouse.sources.scratch import materialize
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse

# Small enough that each task can sort all of its snapshots by year in memory.
_CREDITS_PER_TASK = 150_000


def backfill_actors(
    warehouse: Warehouse, credits: DataFrame, last: int, first: int | None = None
) -> None:
    """Write the snapshots from ``first`` (default: the earliest film year) through ``last`` in one job."""

    def is_in_backfill_range(year: str) -> bool:
        return int(year) <= last and (first is None or int(year) >= first)

    snapshots = cumulate_backfill(
        credits, CAREERS, last, first, tasks=credits.count() // _CREDITS_PER_TASK
    )
    step = f"backfill {first or 'start'} to {last}"
    warehouse.overwrite_where(
        ACTORS, snapshots, is_in_backfill_range, step=step, at_least=[last]
    )


def load_year(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    """Write the snapshot for ``year`` from the previous stored snapshot and that year's credits.

    Missed years are loaded in order, starting from the latest stored snapshot, so older credits are never
    needed. The initial snapshot must come from a backfill.
    """
    for pending_year in _get_pending_years(warehouse, ACTORS, year):
        snapshot = cumulate_step(
            warehouse.read(ACTORS, [pending_year - 1]), credits, CAREERS, pending_year
        )
        warehouse.overwrite_partitions(
            ACTORS, snapshot, [pending_year], step=f"load {pending_year}"
        )


def backfill_history(warehouse: Warehouse, snapshots: DataFrame, year: int) -> None:
    """Write the history as of ``year`` from all yearly snapshots up to it."""
    warehouse.overwrite_partitions(
        ACTORS_HISTORY, _history_as_of(snapshots, year), [year], step=f"backfill {year}"
    )


def advance_history(warehouse: Warehouse, snapshot: DataFrame, year: int) -> DataFrame:
    """Apply a snapshot to the prior year's history, write it for ``year`` and return it with a ``change`` column."""
    versions = scd2_step(
        warehouse.read_partition(ACTORS_HISTORY, year - 1),
        snapshot,
        ACTOR_HISTORY_SPEC,
        year,
    )
    history = materialize(
        versions.withColumn("snapshot_year", lit(year)).select(
            *ACTORS_HISTORY.columns, "change"
        )
    )
    warehouse.overwrite_partitions(
        ACTORS_HISTORY, history, [year], step=f"advance to {year}"
    )
    return history


def backfill_model(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    """Backfill all snapshots through ``year``, then the history as of that year from the stored snapshots."""
    backfill_actors(warehouse, credits, year)
    backfill_history(warehouse, warehouse.read(ACTORS), year)


def advance_model(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    """Incrementally load the snapshots and then the history through ``year``, catching up on any missed years."""
    for pending_year in _get_pending_years(warehouse, ACTORS_HISTORY, year):
        load_year(warehouse, credits, pending_year)
        advance_history(warehouse, warehouse.read(ACTORS, [pending_year]), pending_year)


def repair_actors(
    warehouse: Warehouse, credits: DataFrame, late_credits: DataFrame, through: int
) -> DataFrame:
    """Rebuild the snapshots and all stored histories, only for actors with late-arriving credits.

    Unlike appending the late credits, this is idempotent. ``credits`` must contain all credits for those actors;
    the repair fails if a stored film is missing from it. ``through`` must be the latest loaded year.

    Returns:
        The snapshots now stored for the affected actors, and possibly for a few other actors.
    """
    if max(map(int, warehouse.partitions(ACTORS)), default=None) != through:
        raise ValueError(
            f"cannot repair through {through}, which is not the newest year that has been loaded"
        )
    affected_ids = materialize(
        late_credits.filter(col("year") <= through).select("actorid").distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        # This is the only full table scan.
        candidates = materialize(filter_candidates(df, affected_ids, ["actorid"]))
        # Anti-join the few false positives to avoid shuffling the remaining wide rows.
        false_positives = materialize(
            skew_safe_anti_join(
                candidates.select("actorid").distinct(), affected_ids, ["actorid"]
            )
        )
        return (
            candidates
            if false_positives.isEmpty()
            else prefiltered_anti_join(candidates, false_positives, ["actorid"])
        )

    snapshots = materialize(
        cumulate_backfill(filter_affected(credits), CAREERS, through)
    )
    latest_films = snapshots.filter(col("current_year") == through).select(
        "actorid", col("films").alias("rebuilt")
    )
    comparison = filter_candidates(
        warehouse.read(ACTORS, [through]), affected_ids, ["actorid"]
    ).join(latest_films, "actorid")
    require_no_violations(
        comparison.filter("size(array_except(films, rebuilt)) > 0").select("actorid"),
        "films would be lost",
    )

    step = f"repair through {through}"
    is_resumed = warehouse.run_id is not None and step in warehouse.published_steps(
        ACTORS, [step]
    )
    warehouse.merge(
        ACTORS,
        filter_affected(_clear_stale_films(warehouse.read(ACTORS), snapshots)),
        snapshots,
        step=step,
    )
    if years := warehouse.partitions(ACTORS_HISTORY):
        histories = union_all(_history_as_of(snapshots, int(year)) for year in years)
        warehouse.merge(
            ACTORS_HISTORY,
            filter_affected(warehouse.read(ACTORS_HISTORY)),
            histories,
            step=step,
        )
    # A resumed run keeps its previously published snapshots, even if more credits have landed since.
    return (
        filter_candidates(warehouse.read(ACTORS), affected_ids, ["actorid"])
        if is_resumed
        else ACTORS.bind(snapshots)
    )


def run_actor_history(
    warehouse: Warehouse, source_dir: str, backfill_through: int, advance_to: int
) -> DataFrame:
    """Backfill snapshots and history, load each later year incrementally, and return the written histories."""
    credits = read_table(warehouse.spark, source_dir, ACTOR_FILMS)
    backfill_model(warehouse, credits, backfill_through)
    for year in range(backfill_through + 1, advance_to + 1):
        advance_model(warehouse, credits, year)
    return warehouse.read(ACTORS_HISTORY, range(backfill_through, advance_to + 1))


def run_credit_repair(
    warehouse: Warehouse, source_dir: str, landed_since: date, through: int
) -> DataFrame:
    """Repair both actor tables for credits that landed after their year ended, on or after ``landed_since``.

    Returns:
        The stored snapshots of the repaired actors, each with its count of late-arriving films (``added_films``)
        and the start and end years of the matching SCD2 version.
    """
    feed = read_table(warehouse.spark, source_dir, ACTOR_FILMS_FEED).filter(
        col("year") <= through
    )
    late_credits = feed.filter(IS_LATE_CREDIT).filter(
        f"loaded_on >= DATE '{landed_since.isoformat()}'"
    )
    late_credits = materialize(late_credits.select("actorid", "year"))
    snapshots = repair_actors(warehouse, feed, late_credits, through)
    key_cols = list(ACTORS.key)

    snapshot_years = explode(sequence("year", lit(through))).alias("current_year")
    late_counts = (
        late_credits.groupBy("actorid", "year")
        .count()
        .select("actorid", "count", snapshot_years)
    )
    added_counts = late_counts.groupBy(*ACTORS.key).agg(
        F.sum("count").cast("int").alias("added_films")
    )
    versions = filter_candidates(
        warehouse.read(ACTORS_HISTORY, [through]), late_credits, ["actorid"]
    ).selectExpr(
        "actorid",
        "explode(sequence(start_year, end_year)) AS current_year",
        "start_year",
        "end_year",
    )
    repair_details = (
        skew_safe_semi_join(snapshots.select(*key_cols), late_credits, ["actorid"])
        .join(added_counts, key_cols, "left")
        .join(versions, key_cols, "left")
    )
    enriched = snapshots.join(repair_details.fillna({"added_films": 0}), key_cols)
    return enriched.select(*ACTORS.columns, "added_films", "start_year", "end_year")


def _clear_stale_films(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Null out stored ``films`` arrays whose size changed. They are known to differ and need not be shuffled."""
    old_df, new_df = (
        df.withColumn("film_count", size("films")) for df in (stored, rebuilt)
    )
    marked = mark_candidates(
        old_df, new_df, [*ACTORS.key, "film_count"], "may_be_equal"
    )
    return marked.withColumn("films", when(col("may_be_equal"), col("films")))


def _history_as_of(snapshots: DataFrame, year: int) -> DataFrame:
    return build_actor_history(
        snapshots.filter(col("current_year") <= year)
    ).withColumn("snapshot_year", lit(year))


def _get_pending_years(warehouse: Warehouse, table: Table, year: int) -> range:
    """Return the years to load through ``year``, starting after the latest stored partition that precedes it."""
    prior_years = [
        stored_year
        for stored_year in map(int, warehouse.partitions(table))
        if stored_year < year
    ]
    if not prior_years:
        raise ValueError(
            f"{table.name} has no year before {year} to carry on from; backfill one first"
        )
    return range(max(prior_years) + 1, year + 1)
