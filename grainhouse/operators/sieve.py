"""Bloom filtering by key before a shuffle, so that only rows that may have a match are shuffled.

The lookup keys are hashed into a bitmap of bounded size, which is broadcast. There are no false negatives, and
the false positive rate grows with the key count. A saturated bitmap causes a full shuffle but never loses rows.
Both inputs are read more than once, so they should be materialized or cheap to derive from materialized data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from grainhouse.operators.skew import skew_safe_semi_join, skew_safe_anti_join

# The bitmap has at most 2 ** 20 words of 64 bits, and each key sets two bits of one word.
_WORD_NUMBER_BITS = 20


def mark_candidates(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col``, true for all keys in ``other_df`` (even with nulls) and some false positives."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS)
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)

    lookup_keys_df = other_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bitmap_df = lookup_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    return joined_df.select(
        *df.columns, col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )


def split_candidates(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches in ``other_df`` and definite non-matches. Rows sharing a key stay together."""
    marked_df = mark_candidates(df, other_df, keys, "_candidate")
    return marked_df.filter("_candidate").drop("_candidate"), marked_df.filter(
        "NOT _candidate"
    ).drop("_candidate")


def filter_candidates(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``other_df`` or is a false positive."""
    return split_candidates(df, other_df, keys)[0]


def prefiltered_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is in ``other_df``, dropping most non-matches before the shuffle."""
    return skew_safe_semi_join(filter_candidates(df, other_df, keys), other_df, keys)


def prefiltered_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is not in ``other_df``. Most of them bypass the shuffle."""
    candidates_df, unmatched_df = split_candidates(df, other_df, keys)
    return unmatched_df.unionByName(skew_safe_anti_join(candidates_df, other_df, keys))
