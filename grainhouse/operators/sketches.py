"""Approximation of non-additive measures using sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from grainhouse.functions.arrays import inclusive_range
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.sources.scratch import materialize

# 2**14 registers or samples: a standard error of 0.8%, in at most 16 KB (HyperLogLog) or 256 KB (theta).
LOG_SKETCH_SIZE = 14
# The reciprocal of a percentile's maximum relative rank error.
PERCENTILE_ACCURACY = 2000
_SKETCHES_PER_BLOCK = 32


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], entity_col: str
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the distinct entities per key."""
    return df.groupBy(*keys).agg(
        hll_sketch_agg(entity_col, LOG_SKETCH_SIZE).alias("sketch")
    )


def estimate_trailing_distinct(
    sketches_df: DataFrame,
    key: str,
    windows: Mapping[str, int],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Estimate distinct entities in each trailing window for every key and day, from sketches per key and ``date``."""
    last_report_date = least(date_add("date", max(windows.values()) - 1), lit(end_date))
    exploded_df = sketches_df.select(
        key,
        "sketch",
        col("date").alias("_sketched"),
        explode(
            inclusive_range(greatest("date", lit(start_date)), last_report_date)
        ).alias("date"),
    )
    date_spine_df = (
        sketches_df.select(key)
        .distinct()
        .withColumn("date", explode(inclusive_range(lit(start_date), lit(end_date))))
    )
    age_days = datediff("date", "_sketched")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(age_days < window_days, col("sketch")))
        ).alias(name)
        for name, window_days in windows.items()
    )
    grouped = exploded_df.unionByName(date_spine_df, allowMissingColumns=True).groupBy(
        key, "date"
    )
    return grouped.agg(*estimates).fillna(0, list(windows))


def build_theta_sketches(df: DataFrame, key: str, entity_col: str) -> DataFrame:
    """Build one theta ``sketch`` of the distinct entities per key. Unlike HyperLogLog, these can be intersected."""
    return df.groupBy(key).agg(
        theta_sketch_agg(entity_col, LOG_SKETCH_SIZE).alias("sketch")
    )


def estimate_overlaps(sketches_df: DataFrame, key: str) -> DataFrame:
    """Estimate union (``either``) and intersection (``both``) sizes for each key pair (``smaller``, ``greater``)."""
    pairs_df = generate_group_pairs(
        materialize(sketches_df.withColumn("_all", lit(0))),
        "_all",
        key,
        block_size=_SKETCHES_PER_BLOCK,
    )
    union_size = theta_sketch_estimate(
        theta_union("a_sketch", "b_sketch", LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a_sketch", "b_sketch")
    )
    estimates_df = pairs_df.select(
        f"b_{key}", f"a_{key}", union_size, intersection_size
    ).toDF("smaller", "greater", "either", "both")
    return estimates_df.withColumn("both", least("both", "either"))


def estimate_percentiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate the percentile ``value`` per key, ``measure`` and ``percent``, with the exact non-null count ``n``."""
    values_df = df.unpivot(list(keys), list(measures), "measure", "value").filter(
        isnotnull("value")
    )
    estimates_df = values_df.groupBy(*keys, "measure").agg(
        count("*").alias("n"),
        percentile_approx(
            "value", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
        ).alias("_values"),
    )
    values_by_percent = map_from_arrays(lit(list(percents)), "_values")
    exploded_df = estimates_df.select(
        "*", explode(values_by_percent).alias("percent", "value")
    )
    return exploded_df.select(*keys, "measure", "percent", "n", "value")
