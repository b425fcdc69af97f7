"""Exact substring deduplication with prefix-partitioned suffix trees.

The word-level suffix tree of the corpus is never built in full. Suffixes are grouped by prefixes that are
extended until each group fits in memory, and one task builds the subtree of each group; see Mansour,
Allam, Skiadopoulos and Kalnis, "ERA: efficient serial and parallel suffix tree construction", VLDB 2011.
An internal node at least ``min_words`` deep is a repeat. Its descendants cover no additional words, so
subtrees are truncated at that depth, and leaves at consecutive positions are merged into maximal repeats.

Hashes are used only to partition suffixes and to prune those that cannot reach that depth. The trees
compare the actual words, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from grainhouse.llm.batches import (
    Columns,
    map_batches,
    map_batch_stream,
    column_to_numpy,
    split_stream_by_key,
)
from grainhouse.llm.corpus import (
    KEY,
    TEXT,
    unwrap_documents,
    wrap_documents,
    wrap_distinct_documents,
)
from grainhouse.llm.expressions import collect_spans, empty_spans, count_span_words
from grainhouse.llm.vectors import (
    run_start_mask,
    lookup_sorted,
    duplicate_run_mask,
    merge_intervals,
    mix64,
    run_bounds,
    stable_argsort,
    window_hashes,
)
from grainhouse.llm.words import VERBATIM, TokenizedTexts, remove_spans
from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.sources.scratch import materialize, materialize_measured, staged

# Maximum number of hot prefixes tracked per length, at 8 bytes each. Above this, all prefixes of that length are extended.
MAX_LISTED_PREFIXES = 1 << 17

_SPAN_SCHEMA = "id bigint, version bigint, start int, stop int"


def remove_repeats(
    docs: DataFrame, min_words: int = 20, group_size: int = 100_000
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``, then by
    position in the document, and are matched against the original input, before any removal.
    Every row is returned with its deduplicated ``text``, the ``removed_spans`` and their word count, ``n_removed``.
    Null or short text is unchanged, and duplicate rows are not treated as repeats of each other. ``group_size``
    is the target number of suffixes in memory per task, and does not affect the result.
    """
    docs_with_spans = wrap_documents(docs).join(
        repeated_spans(docs, min_words, group_size), list(KEY), "left"
    )
    spans = coalesce("spans", empty_spans())
    text = remove_spans(docs.sparkSession, col(TEXT), spans, VERBATIM)
    return unwrap_documents(
        docs_with_spans,
        text=text,
        removed_spans=spans,
        n_removed=count_span_words(spans),
    )


@staged
def repeated_spans(docs: DataFrame, min_words: int, group_size: int) -> DataFrame:
    """Return the key and the merged duplicate ``spans`` of each document that repeats earlier text."""
    passages, metrics = materialize_measured(
        _find_candidate_passages(docs, min_words),
        suffixes=F.sum(col("stop") - col("start") - min_words + 1),
    )
    groups = max(1, math.ceil((metrics["suffixes"] or 0) / group_size))
    partitioner = build_prefix_partitioner(
        passages, min_words, groups, max(1, group_size // 4)
    )

    assign_groups = partial(
        _partition_suffixes,
        depth=min_words,
        prefixes=docs.sparkSession.sparkContext.broadcast(partitioner),
    )
    suffixes = repartition_for_fanout(
        map_batch_stream(
            passages, assign_groups, f"group bigint, {_SPAN_SCHEMA}, text binary"
        ),
        "group",
    )
    build_subtrees = partial(_build_subtrees, depth=min_words, group_size=group_size)
    repeats = map_batch_stream(
        suffixes.sortWithinPartitions("group"), build_subtrees, _SPAN_SCHEMA
    )
    return repeats.groupBy(*KEY).agg(collect_spans().alias("spans"))


@dataclass(frozen=True)
class PrefixPartitioner:
    """Hash-partitions suffixes into ``groups`` by their shortest prefix that is not hot (shared by too many suffixes).

    ``crowded`` holds the sorted hashes of the hot prefixes of 1, 2, ... words, or None where all are treated as hot.
    """

    groups: int
    crowded: tuple[np.ndarray | None, ...] = ()

    def follow(
        self, word_hashes: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices of the suffixes whose prefix reached the maximum length."""
        prefix = mix64(word_hashes[suffixes])
        active_idx = np.arange(len(suffixes))
        for length, hot_hashes in enumerate(self.crowded, start=1):
            if hot_hashes is not None:
                active_idx = active_idx[
                    lookup_sorted(hot_hashes, prefix[active_idx])[1]
                ]
            prefix[active_idx] = mix64(
                prefix[active_idx] + word_hashes[suffixes[active_idx] + length]
            )
        return prefix, active_idx

    def group_of(self, prefix: np.ndarray) -> np.ndarray:
        """Return the group id for each prefix hash."""
        return (prefix % np.uint64(self.groups)).astype(np.int64)


def build_prefix_partitioner(
    passages: DataFrame, depth: int, groups: int, max_suffixes: int
) -> PrefixPartitioner:
    """Build a partitioner by extending prefixes shared by more than ``max_suffixes`` suffixes, one word at a time."""
    partitioner = PrefixPartitioner(groups)
    while groups > 1 and len(partitioner.crowded) < depth - 1:
        broadcast_partitioner = passages.sparkSession.sparkContext.broadcast(
            partitioner
        )
        count_prefixes = partial(
            _count_prefixes, depth=depth, prefixes=broadcast_partitioner
        )
        counts = map_batches(
            passages.select("text"), count_prefixes, "prefix bigint, suffixes bigint"
        )
        hot_prefixes = (
            counts.groupBy("prefix")
            .agg(F.sum("suffixes").alias("total"))
            .filter(col("total") > max_suffixes)
        )
        hot_hashes = (
            hot_prefixes.select("prefix")
            .limit(MAX_LISTED_PREFIXES + 1)
            .toArrow()["prefix"]
            .to_numpy()
        )
        if not len(hot_hashes):
            break
        level = (
            np.sort(hot_hashes.view(np.uint64))
            if len(hot_hashes) <= MAX_LISTED_PREFIXES
            else None
        )
        partitioner = PrefixPartitioner(groups, (*partitioner.crowded, level))
    return partitioner


class SuffixSubtree:
    """A suffix tree for a batch of passages, built top-down and truncated at ``depth`` words.

    Each step splits the nodes whose suffixes differ in their next word. Single-suffix nodes are leaves and are pruned.
    """

    def __init__(self, passages: pa.RecordBatch, depth: int):
        self._passages, self._depth = passages, depth
        self.words = TokenizedTexts(passages["text"], VERBATIM)
        suffixes = self.words.windows(depth)
        self._codes = self.words.coded()[0] if len(suffixes) > len(passages) else None
        locations = self._spans(suffixes, suffixes)
        leaves = suffixes[
            np.lexsort((locations["start"], locations["version"], locations["id"]))
        ]

        # A node's suffixes are contiguous, and ``is_node_start`` marks the first. Most nodes do not branch in a given step.
        is_node_start = np.arange(len(leaves)) == 0
        for offset in range(depth):
            symbols = self._symbols(leaves + offset)
            node_ids = np.cumsum(is_node_start)
            branch_idx = np.flatnonzero(
                np.isin(
                    node_ids,
                    node_ids[run_start_mask(symbols) & ~is_node_start],
                    kind="table",
                )
            )
            order = branch_idx[
                stable_argsort(
                    node_ids[branch_idx] * (int(symbols.max(initial=0)) + 1)
                    + symbols[branch_idx]
                )
            ]
            leaves[branch_idx] = leaves[order]
            is_node_start[branch_idx] |= run_start_mask(symbols[order])
            if not (is_internal := duplicate_run_mask(is_node_start)).all():
                leaves = leaves[is_internal]
                is_node_start = is_node_start[is_internal]

        self._later = leaves[~is_node_start]
        self.earliest = suffixes[~np.isin(suffixes, self._later, kind="table")]

    def repeats(self) -> Columns:
        """Return the maximal spans covered by the leaves of the deepest nodes, excluding each node's first occurrence."""
        return self._spans(*merge_intervals(self._later, self._later + self._depth))

    def unrepeated(self) -> Columns:
        """Return the first occurrence of each distinct suffix as a passage of ``depth`` words."""
        stops = self.earliest + self._depth
        return {
            **self._spans(self.earliest, stops),
            "text": self.words.passages(self.earliest, stops),
        }

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        """Return dictionary codes for the words at ``positions``. Batches of single-suffix passages are encoded lazily."""
        return (
            self.words.coded(positions)[0]
            if self._codes is None
            else self._codes[positions]
        )

    def _spans(self, starts: np.ndarray, stops: np.ndarray) -> Columns:
        passage_idx, position = self.words.locate(starts)
        start = column_to_numpy(self._passages, "start")[passage_idx] + position
        key = {name: column_to_numpy(self._passages, name)[passage_idx] for name in KEY}
        return {**key, "start": start, "stop": start + stops - starts}


def _find_candidate_passages(docs: DataFrame, depth: int) -> DataFrame:
    """Return the passages that may contain a repeat of ``depth`` words, with similar passages co-located.

    Identical windows have the same minimizer (``anchor``), so a window whose minimizer occurs once is not repeated.
    """
    texts = wrap_documents(docs).select(*KEY, TEXT)
    minimizers = map_batches(
        texts,
        partial(_find_minimizer_runs, depth=depth),
        f"anchor bigint, shared boolean, {_SPAN_SCHEMA}",
    )
    is_shared = col("shared") | (count("*").over(Window.partitionBy("anchor")) > 1)
    candidates = (
        minimizers.withColumn("shared", is_shared)
        .filter("shared")
        .groupBy(*KEY)
        .agg(collect_spans().alias("spans"))
    )
    candidate_docs = wrap_distinct_documents(docs.select("doc_id", "text")).join(
        materialize(candidates), list(KEY)
    )
    extract = partial(_extract_passages, depth=depth)
    passages = map_batches(
        candidate_docs.select(*KEY, TEXT, "spans"),
        extract,
        f"likeness bigint, {_SPAN_SCHEMA}, text binary",
    )
    return (
        passages.hint("rebalance", "likeness")
        .sortWithinPartitions("likeness")
        .drop("likeness")
    )


def _minimizer_width(depth: int) -> int:
    return max(1, depth * 2 // 5)


def _find_minimizer_runs(piece: pa.RecordBatch, depth: int) -> Columns:
    """Return one row per run of windows with the same minimizer, the n-gram with the smallest hash in the window."""
    words = TokenizedTexts(piece["text"], VERBATIM)
    width = _minimizer_width(depth)
    ngram_hashes = window_hashes(words.hashes(), width)
    packed_keys = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    window_min = packed_keys.copy()
    for offset in range(1, depth - width + 1):
        np.minimum(window_min[:-offset], packed_keys[offset:], out=window_min[:-offset])

    windows = words.windows(depth)
    minimizer_idx = window_min[windows].astype(np.uint32)
    runs = run_bounds(minimizer_idx)
    minimizers = ngram_hashes[minimizer_idx[runs[:-1]]]
    text_idx, start = words.locate(windows[runs[:-1]])
    key = {name: column_to_numpy(piece, name)[text_idx] for name in KEY}

    # A minimizer repeated within the batch is already known to be shared. Keep it on one row and salt the rest to avoid skew.
    _, first_idx, inverse, counts = np.unique(
        minimizers, return_index=True, return_inverse=True, return_counts=True
    )
    salted = mix64(
        mix64(key["id"]) + minimizers + np.arange(len(minimizers), dtype=np.uint64)
    )
    salted[first_idx] = minimizers[first_idx]
    stop = start + np.diff(runs) + depth - 1
    return {
        "anchor": salted.view(np.int64),
        "shared": counts[inverse] > 1,
        **key,
        "start": start,
        "stop": stop,
    }


def _extract_passages(piece: pa.RecordBatch, depth: int) -> Columns:
    words = TokenizedTexts(piece["text"], VERBATIM)
    width = _minimizer_width(depth)
    text_idx = piece["spans"].value_parent_indices().to_numpy()
    start, stop = (field.to_numpy() for field in piece["spans"].flatten().flatten())
    flat_start = words.bounds[text_idx] + start
    flat_stop = words.bounds[text_idx] + stop
    ngram_hashes = np.append(window_hashes(words.hashes(), width).view(np.int64), 0)
    min_hashes = np.minimum.reduceat(
        ngram_hashes, np.column_stack([flat_start, flat_stop - width + 1]).ravel()
    )[::2]
    key = {name: column_to_numpy(piece, name)[text_idx] for name in KEY}
    return {
        "likeness": min_hashes,
        **key,
        "start": start,
        "stop": stop,
        "text": words.passages(flat_start, flat_stop),
    }


def _count_prefixes(piece: pa.RecordBatch, depth: int, prefixes: Broadcast) -> Columns:
    words = TokenizedTexts(piece["text"], VERBATIM)
    word_hashes = words.hashes()
    suffixes = words.windows(depth)
    _, distinct_idx = np.unique(
        window_hashes(word_hashes, depth)[suffixes], return_index=True
    )
    prefix, longest_idx = prefixes.value.follow(word_hashes, suffixes[distinct_idx])
    distinct_prefixes, counts = np.unique(prefix[longest_idx], return_counts=True)
    return {"prefix": distinct_prefixes.view(np.int64), "suffixes": counts}


def _partition_suffixes(
    stream: Iterator[pa.RecordBatch], depth: int, prefixes: Broadcast
) -> Iterator[Columns]:
    """Assign each suffix to a group. Repeats within a batch are resolved map-side and shuffled as spans without text."""
    for piece in stream:
        tree = SuffixSubtree(piece, depth)
        local_repeats = tree.repeats()
        yield {
            "group": prefixes.value.group_of(mix64(local_repeats["id"])),
            **local_repeats,
            "text": pa.nulls(len(local_repeats["id"])),
        }
        prefix, _ = prefixes.value.follow(tree.words.hashes(), tree.earliest)
        yield {"group": prefixes.value.group_of(prefix), **tree.unrepeated()}


def _build_subtrees(
    stream: Iterator[pa.RecordBatch], depth: int, group_size: int
) -> Iterator[Columns]:
    for _, group in split_stream_by_key(stream, "group"):
        buffer, capacity = [], 2 * group_size
        for batch in group:
            yield batch.filter(batch["text"].is_null())
            buffer.append(batch.drop_columns("group").drop_null())
            # Identical suffixes cannot be split by prefix, so compact a full buffer by keeping only first occurrences.
            if sum(map(len, buffer)) > capacity:
                tree = SuffixSubtree(pa.concat_batches(buffer), depth)
                yield tree.repeats()
                buffer = [pa.record_batch(tree.unrepeated()).cast(buffer[0].schema)]
                capacity = max(capacity, 2 * len(buffer[0]))
        yield SuffixSubtree(pa.concat_batches(buffer), depth).repeats()
