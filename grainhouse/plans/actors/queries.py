"""Predefined load jobs and analytical queries for the actor model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size, try_subtract

from grainhouse.operators.cumulative import cumulate_backfill, unnest_history
from grainhouse.operators.scd import scd2_lookup
from grainhouse.plans.actors import jobs, model
from grainhouse.plans.actors.model import (
    ACTORS,
    ACTORS_HISTORY,
    CAREERS,
    ACTOR_HISTORY_SPEC,
)
from grainhouse.sources.raw import ACTOR_FILMS, ACTOR_FILMS_FEED, read_table
from grainhouse.sources.warehouse import Warehouse

LATEST_YEAR = 2022


def actor_history_job(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Backfill the actor model through the prior year, load ``year`` incrementally, and return both histories."""
    return jobs.run_actor_history(Warehouse.scratch(spark), source_dir, year - 1, year)


def actors_year_load(
    spark: SparkSession, source_dir: str, year: int = 2020
) -> DataFrame:
    """Incrementally load one year into the cumulative table and return the new snapshot."""
    warehouse = Warehouse.scratch(spark)
    credits = read_table(spark, source_dir, ACTOR_FILMS)
    jobs.backfill_actors(warehouse, credits, year - 1, first=year - 1)
    jobs.load_year(warehouse, credits, year)
    return warehouse.read(ACTORS, [year])


def actors_backfill(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Backfill and return every yearly snapshot through ``year``."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill_actors(warehouse, read_table(spark, source_dir, ACTOR_FILMS), year)
    return warehouse.read(ACTORS)


def actors_history_backfill(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR - 1
) -> DataFrame:
    """Backfill the SCD2 history as of ``year`` from the yearly snapshots and return it."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill_history(
        warehouse,
        model.build_yearly_states(read_table(spark, source_dir, ACTOR_FILMS), year),
        year,
    )
    return warehouse.read(ACTORS_HISTORY, [year])


def actors_history_increment(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Incrementally load ``year`` into the SCD2 history and return it with each version's change type."""
    warehouse = Warehouse.scratch(spark)
    credits = read_table(spark, source_dir, ACTOR_FILMS)
    jobs.backfill_history(
        warehouse, model.build_yearly_states(credits, year - 1), year - 1
    )
    return jobs.advance_history(
        warehouse, model.build_yearly_states(credits, year, first=year), year
    )


def actors_late_credit_repair(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Backfill the model from on-time credits, apply late-arriving credits, and return the repaired snapshots."""
    warehouse = Warehouse.scratch(spark)
    on_time_credits = read_table(spark, source_dir, ACTOR_FILMS_FEED).filter(
        f"NOT ({model.IS_LATE_CREDIT})"
    )
    jobs.backfill_model(warehouse, on_time_credits, year)
    return jobs.run_credit_repair(warehouse, source_dir, date.min, year)


def actors_films_unnested(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Explode one snapshot's film arrays for analysis, preserving each film's position."""
    snapshot = cumulate_backfill(
        read_table(spark, source_dir, ACTOR_FILMS), CAREERS, year, first=year
    )
    films = unnest_history(
        snapshot.select("actorid", size("films").alias("film_count"), "films"), "films"
    )
    return films.select("actorid", "position", "film_count", *CAREERS.item_fields)


def credits_with_prior_version(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Join each credit to the actor's SCD2 version in effect the year before the film."""
    credits = read_table(spark, source_dir, ACTOR_FILMS)
    history = model.build_actor_history(model.build_yearly_states(credits, year))
    prior_year = try_subtract("year", lit(1))
    return scd2_lookup(
        credits.select("actorid", "filmid", "year", "rating"),
        history,
        ACTOR_HISTORY_SPEC,
        prior_year,
    )


def actor_class_transitions(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Count actor transitions between quality classes per year."""
    return model.count_class_transitions(
        model.build_yearly_states(read_table(spark, source_dir, ACTOR_FILMS), year)
    )


def actor_career_summary(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Summarize each actor's career through ``year``."""
    return model.summarize_careers(
        model.build_yearly_states(read_table(spark, source_dir, ACTOR_FILMS), year)
    )
