"""Detect benchmark contamination in training documents using one FM-index per corpus shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    flatten,
    octet_length,
    size,
    sort_array,
)

from grainhouse.llm.batches import BATCH_BYTES, Columns, build_list_array, map_batches
from grainhouse.llm.corpus import KEY, TEXT, unwrap_documents, wrap_documents
from grainhouse.llm.expressions import SPANS_TYPE, merge_spans, count_span_words
from grainhouse.llm.fm_index import FMIndex
from grainhouse.llm.vectors import (
    distinct,
    merge_intervals,
    lengths_to_segment_ids,
    concat_ranges,
)
from grainhouse.llm.words import ALPHANUMERIC, TokenizedTexts, remove_spans
from grainhouse.operators.skew import with_offsets
from grainhouse.sources.scratch import materialize, materialize_measured, staged

BLOCK_BYTES = 8 << 20

# Reserved symbols in a shard's index: 0 for out-of-vocabulary words and 1 for the document separator.
_SEPARATOR, _FIRST_WORD = 1, 2


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the phrases it shares with a ``benchmark`` of (``item_id``, ``text``) rows.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A phrase is any
    ``window`` consecutive words of an item, or an entire shorter item that has at least one word.

    Adds ``n_words``, ``hit_spans`` (the merged spans of all matches), ``n_hit`` (the number of words in those
    spans) and ``item_ids`` (the sorted, distinct ids of the matched items, as strings). Items with a null id
    still produce hits but are omitted from ``item_ids``.

    Text is indexed map-side in shards of ``shard_bytes``, without a shuffle. The benchmark is broadcast in blocks
    of at most ``block_bytes`` plus one item, and each block requires one pass over the corpus.
    """
    hits_df = _find_contamination(docs, benchmark, window, shard_bytes, block_bytes)
    return unwrap_documents(
        wrap_documents(docs).join(hits_df, list(KEY)),
        "n_words",
        "hit_spans",
        "item_ids",
        n_hit=count_span_words("hit_spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents in which :func:`mark_contamination` finds a match."""
    contaminated_df = _find_contamination(docs, benchmark, window).filter(
        size("hit_spans") > 0
    )
    return unwrap_documents(
        wrap_documents(docs).join(contaminated_df, list(KEY), "left_anti")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans found by :func:`mark_contamination` from ``text``, keeping every row."""
    annotated_df = wrap_documents(docs).join(
        _find_contamination(docs, benchmark, window), list(KEY)
    )
    return unwrap_documents(
        annotated_df,
        text=remove_spans(docs.sparkSession, col(TEXT), col("hit_spans"), ALPHANUMERIC),
    )


class BenchmarkPhrases:
    """The phrases (word n-grams) in a block of benchmark items, stored as slices of the items' words."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        phrase_lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(
            phrase_lengths > 0, words.counts - phrase_lengths + 1, 0
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.items = lengths_to_segment_ids(phrase_counts)
        self.starts, self.lengths = (
            concat_ranges(words.bounds[:-1], phrase_counts),
            phrase_lengths[self.items],
        )
        self._codes, self._vocabulary = words.coded()

    def symbols(self, shard_vocabulary: pa.Array) -> np.ndarray:
        """Map the items' words to a shard's index symbols, using 0 for out-of-vocabulary words."""
        vocab_idx = (
            pc.index_in(shard_vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        code_to_symbol = np.zeros(len(self._vocabulary), np.int64)
        code_to_symbol[vocab_idx[vocab_idx >= 0]] = (
            np.flatnonzero(vocab_idx >= 0) + _FIRST_WORD
        )
        return code_to_symbol[self._codes]


@staged
def _find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    texts_df = wrap_documents(docs).select(*KEY, TEXT)
    hit_dfs = [
        _search_block(texts_df, phrases, shard_bytes)
        for phrases in _blocks(benchmark, window, block_bytes)
    ]
    return (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(*KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            merge_spans(flatten(collect_set("spans"))).alias("hit_spans"),
            sort_array(
                array_distinct(array_compact(flatten(collect_set("items"))))
            ).alias("item_ids"),
        )
    )


def _blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[BenchmarkPhrases]:
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    sized_df = items_df.withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text"))
    )
    offsets_df, metrics = materialize_measured(
        with_offsets(sized_df, [], items_df.columns, "size"), last=F.max("offset")
    )
    for start in range(0, (metrics["last"] or 0) + 1, block_bytes):
        yield BenchmarkPhrases(
            offsets_df.filter(
                col("offset").between(start, start + block_bytes - 1)
            ).toArrow(),
            window,
        )


def _search_block(
    texts_df: DataFrame, phrases: BenchmarkPhrases, shard_bytes: int
) -> DataFrame:
    schema = f"id bigint, version bigint, n_words bigint, spans {SPANS_TYPE}, items array<string>"
    broadcast_phrases = texts_df.sparkSession.sparkContext.broadcast(phrases)
    hits_df = materialize(
        map_batches(
            texts_df,
            partial(_search_shard, block=broadcast_phrases),
            schema,
            shard_bytes,
        )
    )
    broadcast_phrases.destroy()
    return hits_df


def _search_shard(shard: pa.RecordBatch, block: Broadcast) -> Columns:
    phrases = block.value
    words = TokenizedTexts(shard["text"], ALPHANUMERIC)
    codes, vocabulary = words.coded()
    index = FMIndex(np.insert(codes + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    first_rows, hit_counts = index.search(
        phrases.symbols(vocabulary), phrases.starts, phrases.lengths
    )

    # Identical phrases match the same index rows, so deduplicate them to locate each only once.
    matched_idx = np.flatnonzero(hit_counts)
    _, first_idx, phrase_ids = np.unique(
        first_rows[matched_idx] << 32 | phrases.lengths[matched_idx], True, True
    )
    unique_idx = matched_idx[first_idx]
    hit_phrase_ids = lengths_to_segment_ids(hit_counts[unique_idx])
    hit_starts = index.locate(
        concat_ranges(first_rows[unique_idx], hit_counts[unique_idx])
    )

    text_starts = words.bounds + np.arange(len(words.bounds))
    starts, stops = merge_intervals(
        hit_starts, hit_starts + phrases.lengths[unique_idx][hit_phrase_ids]
    )
    span_text_idx = np.searchsorted(text_starts, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [offsets - text_starts[span_text_idx] for offsets in (starts, stops)],
        ["start", "stop"],
    )

    phrase_text_pairs = _distinct_pairs(
        kind=hit_phrase_ids,
        text=np.searchsorted(text_starts, hit_starts, side="right") - 1,
    )
    matches = phrase_text_pairs.join(
        _distinct_pairs(kind=phrase_ids, item=phrases.items[matched_idx]),
        "kind",
        use_threads=False,
    )
    text_item_pairs = _distinct_pairs(
        text=matches["text"].to_numpy(), item=matches["item"].to_numpy()
    )
    return {
        **{name: shard[name] for name in KEY},
        "n_words": words.counts,
        "spans": build_list_array(spans, span_text_idx, len(shard)),
        "items": build_list_array(
            phrases.item_ids.take(text_item_pairs["item"].to_numpy()),
            text_item_pairs["text"].to_numpy(),
            len(shard),
        ),
    }


def _distinct_pairs(**columns: np.ndarray) -> pa.Table:
    """Return the sorted, distinct rows of two integer columns. Values must be small enough to pack into 32 bits."""
    high, low = columns.values()
    return pa.table(list(np.divmod(distinct(high << 32 | low), 1 << 32)), list(columns))
