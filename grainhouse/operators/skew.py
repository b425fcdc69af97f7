"""Data skew helpers that prevent a hot key from being processed by a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from grainhouse.session import get_shuffle_partitions

_MAX_PARTITIONS = 2**31 - 1


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An aggregation on the same key just before or after
    would share the join's stage and leave the hot key in one task, so the join is isolated from both.
    """
    return hide_partitioning(df.join(hide_partitioning(summary_df), list(keys), how))


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Force the next join or aggregation to perform its own shuffle.

    Coalescing to more partitions than exist moves no rows and merges no tasks. It only hides the output
    partitioning from the planner.
    """
    return df.coalesce(_MAX_PARTITIONS)


def skew_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other_df``, tolerating skew on either side."""
    return join_summary(df, other_df.select(*keys).distinct(), keys, "left_semi")


def skew_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, tolerating skew on either side."""
    return join_summary(df, other_df.select(*keys).distinct(), keys, "left_anti")


def repartition_for_fanout(
    df: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Hash partition rows before a fan-out, using the shuffle partition count or ``at_least``, whichever is larger.

    AQE sizes tasks by their input, so it would otherwise coalesce partitions just before the row count grows.
    """
    return df.repartition(max(get_shuffle_partitions(df.sparkSession), at_least), *keys)


def with_offsets(
    df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size_col`` over the preceding rows in each group.

    Rows are ordered by a hash of ``id_cols``, independent of the input partitioning. Hash ranges are summed
    separately, so no task processes all of a large group. The ``group_cols`` must not contain nulls.
    """
    id_hash = xxhash64(*id_cols)
    hash_range = shiftright(
        shiftright(id_hash, 32) * get_shuffle_partitions(df.sparkSession), 32
    )
    bucketed_df = df.withColumn("_range", hash_range)
    bucket_keys = [*group_cols, "_range"]

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(size_col)

    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum(size_col).alias(size_col))
    base_offsets_df = totals_df.select(
        *bucket_keys,
        sum_preceding(Window.partitionBy(*group_cols).orderBy("_range")).alias("_base"),
    )
    offset = col("_base") + sum_preceding(
        Window.partitionBy(*bucket_keys).orderBy(id_hash, *id_cols)
    )
    return bucketed_df.join(base_offsets_df, bucket_keys).select(
        *df.columns, offset.alias("offset")
    )
