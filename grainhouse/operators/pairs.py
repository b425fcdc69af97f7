"""Pair generation within groups, for results that have one row per pair.

The output is inherently quadratic in group size, but the work can be distributed so that no single task
generates all pairs of a large group. Computations that do not need the pairs themselves, such as
connected components, distances and ranks, use the membership rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from grainhouse.operators.skew import join_summary, repartition_for_fanout

BLOCK_SIZE = 512


def generate_group_pairs(
    members_df: DataFrame,
    group_col: str,
    member_col: str,
    involving: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Generate each unordered pair of distinct members of a group once, with the greater member as ``a``.

    Groups larger than ``block_size`` are hashed into blocks, and each pair of blocks (a tile) gets its
    own join key. A join key therefore covers at most two blocks, regardless of group size.

    Args:
        members_df: One row per group and member. Neither may be null.
        involving: Optional boolean column. If given, only pairs where it is true for at least one member
            are generated. If it is true for exactly one, that member is ``a``.

    Returns:
        The group column, and every other column twice, prefixed with ``a_`` and ``b_``.
    """
    block_counts_df = members_df.groupBy(group_col).agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    replicated_df = join_summary(
        members_df, block_counts_df.filter("blocks > 1"), [group_col], "left"
    ).select(
        *members_df.columns,
        pmod(F.hash(member_col), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )

    tile_keys = [group_col, "low", "high"]
    payload_cols = [name for name in members_df.columns if name != group_col]
    keyed_df = replicated_df.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tiles_df = repartition_for_fanout(
        keyed_df.select(*tile_keys, *payload_cols, "block"), *tile_keys
    )
    a_df, b_df = (
        tiles_df.toDF(*tile_keys, *_prefix_names(prefix, [*payload_cols, "block"]))
        for prefix in "ab"
    )

    pair_filter = col(f"a_{member_col}") > col(f"b_{member_col}")
    if involving:
        a_df = a_df.filter(f"a_{involving}")
        pair_filter = pair_filter | ~col(f"b_{involving}")
    # Members of the same block match in every tile of that block; use only the diagonal tile to avoid duplicates.
    pairs_df = a_df.join(b_df, tile_keys).filter(
        pair_filter & expr("low = high OR a_block <> b_block")
    )
    return pairs_df.select(
        group_col, *_prefix_names("a", payload_cols), *_prefix_names("b", payload_cols)
    )


def _prefix_names(prefix: str, names: Sequence[str]) -> list[str]:
    return [f"{prefix}_{name}" for name in names]
