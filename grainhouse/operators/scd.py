"""Slowly changing dimensions (SCD) of types 0 to 3.

Tracked values are always compared null-safely, and both bounds of a type 2 version are inclusive. Window
partitions have at most one row per key and period, so their size is bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from grainhouse.functions.arrays import inclusive_range
from grainhouse.operators.dedupe import dedupe
from grainhouse.operators.skew import join_summary


@dataclass(frozen=True)
class SCD2Spec:
    """The columns of an SCD type 2 table: business keys, tracked attributes and validity bounds."""

    keys: Sequence[str]
    tracked: Sequence[str]
    start: str
    end: str

    @property
    def columns(self) -> list[str]:
        """All columns, in table order."""
        return [*self.keys, *self.tracked, self.start, self.end]


def scd0(
    df: DataFrame, keys: Sequence[str], attribute: str, order: Sequence[str]
) -> DataFrame:
    """Keep each key's first non-null value of a fixed attribute, with ``distinct_values`` and ``has_changed``."""
    first_seen_df = df.groupBy(*keys, attribute).agg(
        F.min(struct(*order)).alias("_first_seen")
    )
    return first_seen_df.groupBy(*keys).agg(
        min_by(attribute, when(isnotnull(attribute), col("_first_seen"))).alias(
            attribute
        ),
        count(attribute).alias("distinct_values"),
        (count(attribute) > 1).alias("has_changed"),
    )


def scd1(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the latest record per key. The ``order`` columns are retained so later merges can rank against it."""
    return dedupe(df.select(*keys, *order, *attributes), keys, order)


def scd3(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return ``original_*`` and ``current_*`` for each attribute, with a ``differs`` flag if any pair differs."""
    record = struct(*order, struct(*attributes).alias("state"))
    first_last_df = df.groupBy(*keys).agg(
        F.min(record)["state"].alias("original"),
        F.max(record)["state"].alias("current"),
    )
    value_cols = (
        col(prefix)[name].alias(f"{prefix}_{name}")
        for name in attributes
        for prefix in ("original", "current")
    )
    return first_last_df.select(
        *keys, *value_cols, (col("original") != col("current")).alias("differs")
    )


def scd2_backfill(
    snapshots_df: DataFrame, spec: SCD2Spec, period_col: str
) -> DataFrame:
    """Build type 2 history from snapshots that have one row per key and integer or date period.

    Uses gaps and islands: within a key and state, the period and its row number increase together until
    another state or a gap interrupts the sequence, so their difference identifies the version.
    """
    state_window = Window.partitionBy(*spec.keys, *spec.tracked).orderBy(period_col)
    return (
        snapshots_df.withColumn(
            "_run", col(period_col) - row_number().over(state_window)
        )
        .groupBy(*spec.keys, *spec.tracked, "_run")
        .agg(F.min(period_col).alias(spec.start), F.max(period_col).alias(spec.end))
        .drop("_run")
    )


def scd2_step(
    history_df: DataFrame, snapshot_df: DataFrame, spec: SCD2Spec, period: int
) -> DataFrame:
    """Merge the snapshot for ``period`` into history that ends at the previous period.

    Closed versions pass through without a shuffle; open versions are joined to the snapshot once. ``change``
    labels each version as closed, unchanged (extended), changed (it replaces a version that has just
    closed) or new (its key had no open version).
    """
    state = struct(*spec.tracked)
    is_open = col(spec.end) == period - 1
    open_df = history_df.filter(is_open).select(
        *spec.keys, state.alias("_before"), col(spec.start).alias("_since")
    )
    joined_df = open_df.join(
        snapshot_df.select(*spec.keys, state.alias("_now")), list(spec.keys), "full"
    )

    def build_version(
        state_col: str, start: Column, end: int, change_type: Column
    ) -> Column:
        bounds = start.alias(spec.start), lit(end).alias(spec.end)
        return struct(
            col(state_col).alias("_state"), *bounds, change_type.alias("change")
        )

    extended = build_version("_now", col("_since"), period, lit("unchanged"))
    closed = build_version("_before", col("_since"), period - 1, lit("closed"))
    opened = build_version(
        "_now", lit(period), period, when(isnull("_before"), "new").otherwise("changed")
    )
    versions = when(col("_before") == col("_now"), array(extended)).otherwise(
        array(closed, opened)
    )
    updated_df = joined_df.select(*spec.keys, inline(versions)).filter(
        isnotnull("_state")
    )
    return updated_df.select(
        *spec.keys, "_state.*", spec.start, spec.end, "change"
    ).unionByName(
        history_df.filter(~is_open).select(*spec.columns, lit("closed").alias("change"))
    )


def scd2_from_changes(
    states_df: DataFrame, spec: SCD2Spec, date_col: str, end_date: date | None = None
) -> DataFrame:
    """Convert states, at most one per key and date, into versions that are valid until the next change.

    The last version of each key ends on ``end_date``, or has a null end if none is given.
    """
    if end_date is not None:
        states_df = states_df.filter(col(date_col) <= end_date)
    key_window = Window.partitionBy(*spec.keys).orderBy(date_col)
    state = struct(*spec.tracked)
    changes_df = states_df.withColumn("_before", lag(state).over(key_window)).filter(
        ~state.eqNullSafe(col("_before"))
    )
    end = coalesce(date_sub(lead(date_col).over(key_window), 1), lit(end_date))
    return changes_df.select(
        *spec.keys, *spec.tracked, col(date_col).alias(spec.start), end.alias(spec.end)
    )


def scd2_population(
    history_df: DataFrame,
    spec: SCD2Spec,
    group_cols: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Count the keys (``population``) in each state for each ``period`` from ``start`` through ``end``.

    Versions are aggregated by their bounds before the explode, so its output does not grow with the key count.
    """
    bounds = greatest(spec.start, start).alias("_from"), least(spec.end, end).alias(
        "_to"
    )
    counts_df = history_df.groupBy(*group_cols, *bounds).count()
    periods_df = counts_df.withColumn(
        "period", explode(inclusive_range(col("_from"), col("_to")))
    )
    return periods_df.groupBy("period", *group_cols).agg(
        F.sum("count").alias("population")
    )


def check_scd2_history(history_df: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Add a ``defect`` column flagging inverted bounds, or an overlap, gap or no change from the previous version."""
    key_window = Window.partitionBy(*spec.keys).orderBy(spec.start, spec.end)
    state = struct(*spec.tracked)
    start = col(spec.start)
    prev_state = lag(state).over(key_window)
    prev_end = lag(spec.end).over(key_window)
    defect = (
        when(start > col(spec.end), "inverted")
        .when(prev_state.isNull(), None)
        .when(prev_end.isNull() | (start <= prev_end), "overlap")
        .when(start - 1 > prev_end, "gap")
        .when(state == prev_state, "no_change")
    )
    return history_df.withColumn("defect", defect)


def scd2_lookup(
    facts_df: DataFrame, history_df: DataFrame, spec: SCD2Spec, as_of: Column
) -> DataFrame:
    """Left join each fact to the version of its key that is valid at ``as_of``. A null end means open-ended.

    A plain range join would compare every fact of a hot key with every version of that key. Instead, the
    range is resolved once per distinct key and period, and the facts are then equi-joined on both.
    """
    keys = list(spec.keys)
    dated_df = facts_df.withColumn("_at", as_of)
    is_in_range = (col("_at") >= col(spec.start)) & (
        isnull(spec.end) | (col("_at") <= col(spec.end))
    )
    lookup_df = (
        dated_df.select(*keys, "_at")
        .distinct()
        .join(history_df.select(*spec.columns), keys)
        .filter(is_in_range)
    )
    joined_df = join_summary(dated_df, lookup_df, [*keys, "_at"], "left")
    return joined_df.select(*facts_df.columns, *spec.tracked, spec.start, spec.end)
