"""Tables and transformations of the actor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, max_by, when

from grainhouse.functions.tiers import TierScale
from grainhouse.operators.cumulative import CumulativeSpec, cumulate_states
from grainhouse.operators.scd import SCD2Spec, scd2_backfill
from grainhouse.sources.table import Table

# The mean rating that a year's films must exceed for each quality class.
QUALITY_CLASSES = TierScale({"star": 8, "good": 7, "average": 6}, lowest="bad")

CAREERS = CumulativeSpec(
    key="actorid",
    label="actor",
    period="year",
    score="rating",
    item_fields=("film", "votes", "rating", "filmid"),
    item_order=("filmid",),
    tiers=QUALITY_CLASSES,
    items="films",
    tier="quality_class",
    snapshot="current_year",
)

# Matches late-arriving credits, which landed after their year was loaded.
IS_LATE_CREDIT = "year(loaded_on) > year"

ACTOR_HISTORY_SPEC = SCD2Spec(
    keys=("actorid",),
    tracked=("is_active", "quality_class"),
    start="start_year",
    end="end_year",
)

ACTORS = Table(
    "actors",
    {
        "actorid": "string",
        "actor": "string",
        "films": "array<struct<film:string,votes:int,rating:decimal(3,1),filmid:bigint>>",
        "quality_class": "string",
        "is_active": "boolean",
        "current_year": "int",
    },
    key=("actorid", "current_year"),
    enums={"quality_class": QUALITY_CLASSES.names},
    partition_by="current_year",
)

ACTORS_HISTORY = Table(
    "actors_history_scd",
    {
        "actorid": "string",
        "is_active": "boolean",
        "quality_class": "string",
        "snapshot_year": "int",
        "start_year": "int",
        "end_year": "int",
    },
    key=("snapshot_year", "actorid", "start_year"),
    enums={"quality_class": QUALITY_CLASSES.names},
    partition_by="snapshot_year",
    sort_by=("actorid", "start_year"),
)


def build_yearly_states(
    credits: DataFrame, last: int, first: int | None = None
) -> DataFrame:
    """Build yearly snapshots of each actor's activity status and quality class, without names or films."""
    return cumulate_states(credits, CAREERS, last, first)


def build_actor_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD2 history: one row per actor and range of consecutive years with the same activity and class."""
    return scd2_backfill(snapshots, ACTOR_HISTORY_SPEC, "current_year")


def count_class_transitions(states: DataFrame) -> DataFrame:
    """Count actors by year and class transition. Debuts transition from 'new'; a null class maps to 'unrated'."""
    to_class = coalesce("quality_class", lit("unrated"))
    transitions = states.select(
        col("current_year").alias("year"),
        lag(to_class, default="new").over(_actor_year_window()).alias("from_class"),
        to_class.alias("to_class"),
        "is_active",
    )
    return transitions.groupBy("year", "from_class", "to_class").agg(
        count("*").alias("actors"), count_if("is_active").alias("active_actors")
    )


def summarize_careers(states: DataFrame) -> DataFrame:
    """Aggregate each actor's career span, active years, comebacks after inactivity, star years and current class."""
    is_comeback = col("is_active") & ~lag("is_active").over(_actor_year_window())
    return (
        states.withColumn("is_comeback", is_comeback)
        .groupBy("actorid")
        .agg(
            F.min("current_year").alias("first_year"),
            F.max(when(col("is_active"), col("current_year"))).alias(
                "last_active_year"
            ),
            count_if("is_active").cast("int").alias("active_years"),
            count_if("is_comeback").cast("int").alias("comebacks"),
            count_if(col("quality_class") == "star").cast("int").alias("star_years"),
            max_by("quality_class", "current_year").alias("current_class"),
        )
    )


def _actor_year_window() -> WindowSpec:
    return Window.partitionBy("actorid").orderBy("current_year")
