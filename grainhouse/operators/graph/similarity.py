"""Find members with similar group sets using MinHash and locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.sources.scratch import materialize

# Computing the full signature in one aggregate generates a method too large for the JVM to compile and runs 4x slower.
_BANDS_PER_ROW = 5


def find_similar_members(
    memberships: DataFrame,
    threshold: float,
    recall: float = 0.9995,
    band_width: int = 4,
) -> DataFrame:
    """Return pairs ``a > b`` whose group sets have a Jaccard ``similarity`` of at least ``threshold``.

    Candidate pairs must match on a full signature band and are then verified, so ``common`` and
    ``similarity`` are exact and there are no false positives. The number of bands is chosen to find a pair
    exactly at the threshold with probability ``recall``, so lower thresholds are more expensive.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    num_bands = (
        1
        if threshold == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**band_width)))
    )
    candidates = (
        generate_group_pairs(
            materialize(_assign_lsh_buckets(memberships, num_bands, band_width)),
            "bucket",
            "member",
        )
        .filter(least("a_size", "b_size") / greatest("a_size", "b_size") >= threshold)
        .selectExpr("a_member AS a", "b_member AS b", "a_size + b_size AS sizes")
        .distinct()
    )
    shared_groups = candidates.join(
        memberships.selectExpr("member AS a", "`group`"), "a"
    ).join(memberships.selectExpr("member AS b", "`group`"), ["b", "group"])
    return (
        shared_groups.groupBy("a", "b", "sizes")
        .agg(count("*").alias("common"))
        .selectExpr("a", "b", "common", "common / (sizes - common) AS similarity")
        .filter(col("similarity") >= threshold)
    )


def _assign_lsh_buckets(
    memberships: DataFrame, num_bands: int, band_width: int
) -> DataFrame:
    """Return each member with its group count (``size``) and one ``bucket`` per band of its MinHash signature."""

    def hash_band(offset: int) -> Column:
        minhashes = ", ".join(
            f"min(xxhash64({offset}, {hash_index}, token))"
            for hash_index in range(band_width)
        )
        return expr(
            f"IF(first_band + {offset} < {num_bands}, xxhash64({minhashes}), NULL)"
        )

    first_bands = lit(list(range(0, num_bands, _BANDS_PER_ROW)))
    return (
        memberships.withColumn("first_band", explode(first_bands))
        .withColumn("token", xxhash64("first_band", "group"))
        .groupBy("member", "first_band")
        .agg(
            count("*").alias("size"),
            array(*map(hash_band, range(_BANDS_PER_ROW))).alias("buckets"),
        )
        .select("member", "size", explode("buckets").alias("bucket"))
        .filter(isnotnull("bucket"))
    )
