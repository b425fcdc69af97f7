"""Cumulative dimensions: one row per entity and period, holding the full history up to that period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    try_element_at,
    when,
)

from grainhouse.functions.arrays import array_concat, collect_records, inclusive_range
from grainhouse.functions.tiers import TierScale
from grainhouse.operators.sieve import mark_candidates
from grainhouse.operators.skew import repartition_for_fanout

# An entity with more facts than this is a hot key, and its snapshots are built by multiple tasks.
_BUSY_FACTS = 5_000


@dataclass(frozen=True)
class CumulativeSpec:
    """Configuration for accumulating facts into snapshots.

    A snapshot row has the entity's key, its earliest non-null label, all its items to date, the tier of
    the latest period that had a score, and whether it has a fact in the snapshot period.

    Attributes:
        key, label, period, score: Fact column names. Periods are consecutive integers.
        item_fields: Fact columns that make up each item struct.
        item_order: Leading sort keys for the items within one period.
        tiers: Scale used to classify a period's mean score.
        items, tier, active, snapshot: Snapshot column names.
    """

    key: str
    label: str
    period: str
    score: str
    item_fields: Sequence[str]
    item_order: Sequence[str]
    tiers: TierScale
    items: str = "items"
    tier: str = "tier"
    active: str = "is_active"
    snapshot: str = "snapshot"


def cumulate_step(
    previous: DataFrame, facts: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` incrementally from the previous snapshot and that period's facts."""
    period_summary = _summarize_periods(facts.filter(col(spec.period) == period), spec)
    return previous.join(period_summary, spec.key, "full").select(
        spec.key,
        coalesce(spec.label, "_label").alias(spec.label),
        array_concat(spec.items, "_items").alias(spec.items),
        coalesce("_tier", spec.tier).alias(spec.tier),
        isnotnull("_period").alias(spec.active),
        lit(period).alias(spec.snapshot),
    )


def cumulate_backfill(
    facts: DataFrame,
    spec: CumulativeSpec,
    last: int,
    first: int | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Backfill all snapshots from ``first`` (by default each entity's first period) through ``last``.

    Runs as one job with at least ``tasks`` tasks. An entity's facts are shuffled once, and its snapshots are derived
    after the shuffle. Only a hot key's facts are replicated to each snapshot that includes them, to spread
    those snapshots across tasks.
    """
    facts = facts.filter(col(spec.period) <= last)

    def get_snapshot_periods(start_period: Column) -> Column:
        return inclusive_range(greatest(start_period, lit(first)), lit(last))

    hot_keys = (
        facts.groupBy(spec.key)
        .agg(count("*").alias("_facts"))
        .filter(col("_facts") > _BUSY_FACTS)
    )
    target_snapshot = explode_outer(
        when(col("_is_busy"), get_snapshot_periods(col(spec.period)))
    )
    replicated = mark_candidates(facts, hot_keys, [spec.key], "_is_busy").withColumn(
        "_only", target_snapshot
    )
    summaries = _summarize_periods(
        repartition_for_fanout(replicated, spec.key, "_only", at_least=tasks),
        spec,
        "_only",
    )
    histories = summaries.groupBy(spec.key, "_only").agg(
        collect_records(["_period", "_label", "_items", "_tier"]).alias("_career")
    )

    periods = when(
        isnull("_only"), get_snapshot_periods(col("_career")[0]["_period"])
    ).otherwise(array("_only"))
    history_to_date = F.filter(
        "_career", lambda summary: summary["_period"] <= col(spec.snapshot)
    )
    snapshots = histories.withColumn(spec.snapshot, explode(periods)).withColumn(
        "_career", history_to_date
    )
    return snapshots.select(
        spec.key,
        get(array_compact("_career._label"), 0).alias(spec.label),
        flatten("_career._items").alias(spec.items),
        try_element_at(array_compact("_career._tier"), lit(-1)).alias(spec.tier),
        (array_max("_career._period") == col(spec.snapshot)).alias(spec.active),
        spec.snapshot,
    )


def cumulate_states(
    facts: DataFrame, spec: CumulativeSpec, last: int, first: int | None = None
) -> DataFrame:
    """Build the snapshots of :func:`cumulate_backfill` without labels and items, which is much cheaper.

    The state is computed once per active period and forward-filled into inactive periods after the last shuffle.
    """
    period_window = Window.partitionBy(spec.key).orderBy("_period")
    cumulative_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = _summarize_periods(facts.filter(col(spec.period) <= last), spec).select(
        spec.key,
        "_period",
        F.last("_tier", ignorenulls=True).over(cumulative_window).alias(spec.tier),
        coalesce(lead("_period").over(period_window) - 1, lit(last)).alias(
            "_holds_until"
        ),
    )
    periods = inclusive_range(greatest("_period", lit(first)), col("_holds_until"))
    is_active = (col(spec.snapshot) == col("_period")).alias(spec.active)
    return states.withColumn(spec.snapshot, explode(periods)).select(
        spec.key, spec.tier, is_active, spec.snapshot
    )


def nest_history(
    df: DataFrame, keys: Sequence[str], time_col: str, fields: Sequence[str], into: str
) -> DataFrame:
    """Collect flat history into one row per key, with a time-ordered array of ``time_col`` and ``fields`` structs."""
    return df.groupBy(*keys).agg(collect_records([time_col, *fields]).alias(into))


def unnest_history(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into rows with the other columns, a 1-based ``position`` and the element's fields."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, posexplode(array_col).alias("_offset", "_element")
    )
    return exploded.select(
        *other_cols, (col("_offset") + 1).alias("position"), "_element.*"
    )


def _summarize_periods(
    facts: DataFrame, spec: CumulativeSpec, *extra_keys: str
) -> DataFrame:
    return facts.groupBy(spec.key, *extra_keys, col(spec.period).alias("_period")).agg(
        F.max(spec.label).alias("_label"),
        collect_records(spec.item_fields, spec.item_order).alias("_items"),
        spec.tiers.classify(F.sum(spec.score), count(spec.score)).alias("_tier"),
    )
