"""Detection of runs of equal values (gaps and islands) in ordered fact sequences of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, min_by, struct

from grainhouse.operators.scd import SCD2Spec
from grainhouse.operators.skew import join_summary


def collapse_runs(
    facts_df: DataFrame, spec: SCD2Spec, order: Sequence[str], block: Column
) -> DataFrame:
    """Collapse each key's facts into runs of equal tracked values, with their ``run`` number and count of ``facts``.

    A run's bounds come from the first ``order`` column of its first and last fact. ``block`` must be
    non-decreasing along ``order``, e.g. the month of a date. Facts are sorted only within a key and block,
    which spreads a hot key across tasks; one summary row per block is then used to merge runs across blocks.
    """
    state = struct(*spec.tracked)
    block_keys = [*spec.keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    partial_runs_df = (
        facts_df.withColumn("_block", block)
        .withColumn("_differs", ~state.eqNullSafe(lag(state).over(block_window)))
        .withColumn("_piece", count_if("_differs").over(block_window))
        .groupBy(*block_keys, "_piece", *spec.tracked)
        .agg(
            F.min(order[0]).alias(spec.start),
            F.max(order[0]).alias(spec.end),
            count("*").alias("facts"),
        )
    )

    block_summary_df = partial_runs_df.groupBy(*block_keys).agg(
        F.max("_piece").alias("_pieces"),
        min_by(state, "_piece").alias("_first"),
        max_by(state, "_piece").alias("_last"),
    )
    key_window = Window.partitionBy(*spec.keys).orderBy("_block")
    continues_prev_run = col("_first").eqNullSafe(lag("_last").over(key_window))
    offsets_df = block_summary_df.withColumn(
        "_started", col("_pieces") - continues_prev_run.cast("int")
    ).select(
        *block_keys,
        (F.sum("_started").over(key_window) - col("_pieces")).alias("_offset"),
    )

    return (
        join_summary(partial_runs_df, offsets_df, block_keys)
        .groupBy(
            *spec.keys, (col("_offset") + col("_piece")).alias("run"), *spec.tracked
        )
        .agg(
            F.min(spec.start).alias(spec.start),
            F.max(spec.end).alias(spec.end),
            F.sum("facts").alias("facts"),
        )
    )
