"""Candidate generation for set similarity joins using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", ICDE 2018. Each set is embedded
as the tokens of its MinHash signature. Buckets are split recursively on a sample of tokens, with one child
bucket for the sets that share each token, until they are small enough for pairwise comparison. Two similar sets
share a bucket on some path with reasonable probability, and independent runs raise that to the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from grainhouse.llm.batches import (
    Columns,
    from_byte_buffer,
    to_byte_buffer,
    map_groups,
    map_batches,
    column_to_numpy,
)
from grainhouse.llm.vectors import (
    component_labels,
    mix64,
    lengths_to_segment_ids,
    random_keys,
    concat_ranges,
)
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize, materialize_measured

# Recursion levels expanded in each distributed pass. Most sets are in singleton buckets after the first pass.
_LEVELS_PER_PASS = (2, 4)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for a Chosen Path search.

    Attributes:
        threshold: Minimum Jaccard similarity of a matching pair.
        recall: Minimum probability of finding a pair exactly at the threshold, even at the maximum depth.
        tokens: MinHash signature length.
        bucket_size: Buckets with at most this many sets are compared by brute force instead of being split.
        seed: Random seed for the signatures and paths.
    """

    threshold: float = 0.8
    recall: float = 0.99
    tokens: int = 128
    bucket_size: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @property
    def sampling_rate(self) -> float:
        """The probability of splitting on a token, chosen so a matching pair shares at least one child on average."""
        return min(1.0, 1 / (self.threshold * self.tokens))

    @property
    def min_shared_tokens(self) -> int:
        """The minimum number of matching tokens in a candidate pair. Uses 0.1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_odds()), (1 - self.recall) / 1000
            )
        )

    @property
    def runs(self) -> int:
        """The number of independent runs needed to reach the target recall."""
        n_shared = np.arange(self.tokens + 1)
        survival_prob = 1.0
        for _ in range(sum(_LEVELS_PER_PASS)):
            survival_prob = 1 - (1 - self.sampling_rate * survival_prob) ** n_shared
        miss_prob, n_runs = self._shared_token_odds(), 0
        while miss_prob.sum() > 1 - self.recall:
            if miss_prob[0] > 1 - self.recall:
                raise ValueError(
                    "signatures need more tokens to reach this recall at this threshold"
                )
            miss_prob = miss_prob * (
                1 - survival_prob * (n_shared >= self.min_shared_tokens)
            )
            n_runs = n_runs + 1
        return n_runs

    def _shared_token_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair exactly at the threshold."""
        n, p = self.tokens, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def embedding(signatures: np.ndarray) -> Columns:
    """Encode a signature matrix as a binary ``signature`` column and a ``sketch`` column with one byte per token."""
    tokens = signatures.ravel()
    offsets = np.arange(len(signatures) + 1) * signatures.shape[1]
    return {
        "signature": from_byte_buffer(tokens.view(np.uint8), 8 * offsets),
        "sketch": from_byte_buffer(tokens.astype(np.uint8), offsets),
    }


def candidate_labels(sets_df: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return (``label``, ``member``) rows, where sets that are candidate matches in some bucket share a label.

    ``sets_df`` must have a numeric ``member`` and the :func:`embedding` columns. Each bucket emits rows per
    matched set rather than per pair. If a bucket is still oversized at the maximum depth, all of its members get
    the same label so that no matching pair is lost.
    """
    frontier_df = sets_df.withColumn(
        "paths", lit(random_keys(search.seed + 1, search.runs).view(np.int64).tolist())
    )
    label_dfs = []
    for levels in _LEVELS_PER_PASS:
        expand = partial(_expand_paths, levels=levels, search=search)
        bucketed_df = map_batches(
            frontier_df.select("member", "signature", "paths"),
            expand,
            "bucket bigint, member bigint",
        )
        labeled_df = materialize(
            _compare_buckets(materialize(bucketed_df), sets_df, search)
        )
        label_dfs.append(labeled_df.filter("label <> member").select("label", "member"))

        unresolved_buckets_df = (
            labeled_df.filter("unsettled").select("bucket").distinct()
        )
        unresolved_buckets_df, metrics = materialize_measured(
            unresolved_buckets_df, buckets=count("*")
        )
        if not metrics["buckets"]:
            break
        unresolved_members_df = labeled_df.join(unresolved_buckets_df, "bucket")
        frontier_df = (
            unresolved_members_df.groupBy("member")
            .agg(collect_set("bucket").alias("paths"))
            .join(sets_df, "member")
        )
    else:
        label_dfs.append(unresolved_members_df.select("pivot", "member"))
    return reduce(DataFrame.union, label_dfs).select(
        "label", explode(array("label", "member")).alias("member")
    )


def _expand_paths(
    piece: pa.RecordBatch, levels: int, search: ChosenPathConfig
) -> Columns:
    """Assign each set to its descendant buckets ``levels`` levels down. Sampling depends only on the bucket id."""
    signatures = (
        to_byte_buffer(piece["signature"])[0]
        .view(np.uint64)
        .reshape(len(piece), search.tokens)
    )
    row_idx = piece["paths"].value_parent_indices().to_numpy()
    paths = piece["paths"].flatten().to_numpy().view(np.uint64)
    for _ in range(levels):
        buckets, bucket_idx = np.unique(paths, return_inverse=True)
        counts, positions = _sample_split_positions(buckets, search)
        parent_idx = lengths_to_segment_ids(counts[bucket_idx])
        token_idx = positions[
            concat_ranges((np.cumsum(counts) - counts)[bucket_idx], counts[bucket_idx])
        ]
        row_idx, paths = row_idx[parent_idx], mix64(
            paths[parent_idx] + signatures[row_idx[parent_idx], token_idx]
        )
    return {
        "bucket": paths.view(np.int64),
        "member": column_to_numpy(piece, "member")[row_idx],
    }


def _sample_split_positions(
    buckets: np.ndarray, search: ChosenPathConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the signature positions to split on, and return the count per bucket and the flattened positions."""
    is_sampled = np.empty((search.tokens, len(buckets)), bool)
    for position in range(search.tokens):
        is_sampled[position] = mix64(buckets + np.uint64(position)) >> 32 < round(
            search.sampling_rate * 2**32
        )
    return is_sampled.sum(axis=0), np.nonzero(is_sampled.T)[1]


def _compare_buckets(
    bucketed_df: DataFrame, sets_df: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Label each set with the smallest member of its connected component of similar sketches, per bucket.

    Singleton buckets are skipped. An oversized bucket is compared in small partitions that each include its
    smallest member, the ``pivot``. If every set is connected to the pivot, the bucket is a cluster of
    near-duplicates and needs no further splitting. Sets not connected to it are flagged as ``unsettled``.
    """
    n_parts = ceil(count("*") / search.bucket_size).alias("parts")
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        count("*").alias("size"), F.min("member").alias("pivot"), n_parts
    )
    hashed_part = array(pmod(xxhash64("bucket", "member"), "parts"))
    all_parts = sequence(lit(0), col("parts") - 1)
    part = explode(
        when(col("member") == col("pivot"), all_parts).otherwise(hashed_part)
    )
    members_df = (
        join_summary(bucketed_df, bucket_stats_df.filter("size > 1"), ["bucket"])
        .join(sets_df.select("member", "sketch"), "member")
        .select("bucket", "pivot", "parts", "member", "sketch", part.alias("part"))
    )
    compare = partial(_compare_sketches, min_shared=search.min_shared_tokens)
    schema = (
        "bucket bigint, pivot bigint, member bigint, label bigint, unsettled boolean"
    )
    return map_groups(members_df, ["bucket", "part"], compare, schema)


def _compare_sketches(
    piece: pa.RecordBatch, bounds: np.ndarray, min_shared: int
) -> Columns:
    sketches = to_byte_buffer(piece["sketch"])[0].reshape(len(piece), -1)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint16
        ) >= min_shared

    # Start with each group's first set: two sets that both match it are already connected and need no comparison.
    row_idx, group_starts, group_stops = np.arange(len(piece)), *(
        np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
    )
    matches_first = is_similar(row_idx, group_starts)
    edges = [(group_starts[matches_first], row_idx[matches_first])]
    distance = 1
    while len(row_idx := row_idx[row_idx + distance < group_stops[row_idx]]):
        left = row_idx[~(matches_first[row_idx] & matches_first[row_idx + distance])]
        left = left[is_similar(left, left + distance)]
        edges.append((left, left + distance))
        distance += 1

    components = component_labels(len(piece), *map(np.concatenate, zip(*edges)))
    members = column_to_numpy(piece, "member")
    min_members = members.copy()
    np.minimum.at(min_members, components, members)
    labels = min_members[components]
    pivots = column_to_numpy(piece, "pivot")
    is_unresolved = (column_to_numpy(piece, "parts") > 1) & (labels != pivots)
    return {
        "bucket": piece["bucket"],
        "pivot": pivots,
        "member": members,
        "label": labels,
        "unsettled": is_unresolved,
    }
