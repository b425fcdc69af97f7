"""Deterministic deduplication and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from grainhouse.operators.sieve import split_candidates


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``prefer``, then by the other columns in order, nulls lowest.

    This uses an aggregate, so duplicates of a hot key are reduced before the shuffle. Pass ``columns`` to
    return only those and the keys; tie-breakers that rank after all of them are then never read.
    """
    ranking_cols = ranking_columns(df, keys, prefer)
    output_cols = df.columns if columns is None else [*keys, *columns]
    while ranking_cols and ranking_cols[-1] not in output_cols:
        ranking_cols.pop()
    if not ranking_cols:
        return df.select(*output_cols).distinct()
    deduped = df.groupBy(*keys).agg(F.max(struct(*ranking_cols)).alias("_kept"))
    return deduped.selectExpr(
        *(f"`{name}`" if name in keys else f"_kept.`{name}`" for name in output_cols)
    )


def dedupe_wide(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`dedupe`, for wide stored tables. Finds duplicates from the keys alone to avoid shuffling other rows."""
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    candidates_df, unique_df = split_candidates(df, duplicate_keys, keys)
    return unique_df.unionByName(dedupe(candidates_df, keys, prefer))


def ranking_columns(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str]
) -> list[str]:
    """Return the columns ``dedupe`` uses to rank rows with the same key, in priority order."""
    return [*prefer, *(name for name in df.columns if name not in (*keys, *prefer))]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``place``. Each task emits at most ``k`` rows per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, ranked in ``place``. Only those rows reach the unpartitioned window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )
