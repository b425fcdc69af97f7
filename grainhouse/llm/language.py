"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is classified as the language whose tree encodes it in the fewest
bits, with escape method C and exclusion; see Moffat, "Implementing the PPM data compression scheme", 1990.
The counts are frozen while scoring, so no text affects another's result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    floor,
    inline,
    log2,
    shiftright,
    struct,
    when,
)

from grainhouse.llm.batches import (
    Columns,
    to_byte_buffer,
    apply_batch_udf,
    map_batch_stream,
    pad_texts,
)
from grainhouse.llm.corpus import TEXT, unwrap_documents, wrap_documents
from grainhouse.llm.vectors import lookup_sorted
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import frugal_scope, materialize, materialize_measured

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF
_MAX_ORDER = 6
# Contexts are pruned in tiers of similar frequency. The empty (root) context gets the highest tier.
_ROOT_TIER = 1000


class ContextTree:
    """One language's next-byte counts for contexts of up to ``order`` bytes.

    A byte string is packed into a little-endian integer with a sentinel 1 bit above its last byte. Shifting
    right by one byte therefore maps a context, or an n-gram (a context plus the next byte), to its parent.
    """

    def __init__(
        self, order: int, contexts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ):
        sort_idx = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, context_idx, self._kinds = np.unique(
            contexts, return_inverse=True, return_counts=True
        )
        self._totals = np.bincount(context_idx, counts)
        # Counts to exclude from the parent after an escape. The parent has seen every byte that its child has.
        parent_idx, has_parent = lookup_sorted(self._grams, ngrams >> 8)
        self._totals_in_parent = np.bincount(
            context_idx, self._counts[parent_idx] * has_parent
        )

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its ``order`` bytes of context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_distinct = 0
        for length in range(self._order, -1, -1):
            sentinel_bit = 1 << 8 * length
            context_idx, has_context = lookup_sorted(
                self._contexts, ngrams & (sentinel_bit - 1) | sentinel_bit
            )
            ngram_idx, seen = lookup_sorted(self._grams, ngrams)
            n_distinct = has_context * (self._kinds[context_idx] - excluded_distinct)
            total = self._totals[context_idx] - excluded_total + n_distinct
            count = np.where(seen, self._counts[ngram_idx], n_distinct)
            bits[pending] += np.log2(
                np.divide(total, count, out=np.ones(len(ngrams)), where=n_distinct > 0)
            )

            context_idx = context_idx[~seen]
            has_context = has_context[~seen]
            pending = pending[~seen]
            ngrams = ngrams[~seen] >> 8
            excluded_total = has_context * self._totals_in_parent[context_idx]
            excluded_distinct = has_context * self._kinds[context_idx]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _grams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        unique_ngrams = encoded.dictionary.to_numpy()
        valid_idx = np.flatnonzero(_is_text_ngram(unique_ngrams, self.order))
        valid_idx = valid_idx[np.argsort(unique_ngrams[valid_idx])]
        bits = np.zeros((len(texts), len(self.trees)))
        ngram_bits = np.zeros(len(unique_ngrams))
        for language_idx, tree in enumerate(self.trees.values()):
            ngram_bits[valid_idx] = tree.code_lengths(unique_ngrams[valid_idx])
            bits[:, language_idx] = np.add.reduceat(ngram_bits[indices], offsets[:-1])
        return bits


def train_languages(
    docs: DataFrame,
    label_col: str = "lang",
    order: int = 4,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model on rows with a non-null ``label_col`` by counting bytes after contexts of 0 to ``order`` bytes.

    The model holds at most ``max_entries`` counts, about 40 bytes each, split evenly across languages. A language
    that exceeds its budget has its rarest contexts pruned, so its tree is deep only where there is enough data.
    Duplicate rows are counted each time, and languages without any text are omitted.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    labelled_docs = docs.select(
        col(label_col).cast("string").alias("lang"), "text"
    ).dropna()
    with frugal_scope(docs.sparkSession):
        entries = _prune_contexts(
            _context_counts(labelled_docs, order), max_entries
        ).toArrow()
    trees = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        language_entries = entries.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            order,
            *(
                language_entries[name].to_numpy()
                for name in ("context", "gram", "count")
            ),
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and its ``bits_per_byte``.

    Ties go to the first language by name. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with a score of 0 and a null ``bits_per_byte``.
    """
    spark = docs.sparkSession
    identify = partial(_identify_batch, model=spark.sparkContext.broadcast(model))
    text_with_letters = when(col(TEXT).rlike(r"\p{L}"), col(TEXT))
    prediction = apply_batch_udf(
        spark,
        identify,
        "lang_pred string, score double, bits_per_byte double",
        text=text_with_letters,
    )
    return unwrap_documents(
        wrap_documents(docs).select("document", inline(array(prediction))),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, including the padding between texts, and the offsets of the texts."""
    buffer, offsets = to_byte_buffer(
        pad_texts(texts, before=bytes([_START_BYTE]) * (order + 1))
    )
    buffer = np.append(buffer, np.full(8, _START_BYTE, np.uint8))
    sentinel_bit = 1 << 8 * (order + 1)
    ngrams = np.ndarray(offsets[-1], "<i8", buffer, strides=(1,)) & (sentinel_bit - 1)
    ngrams |= sentinel_bit
    return ngrams, offsets


def _is_text_ngram(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams >> 8 * order & 0xFF != _START_BYTE


def _count_ngrams(stream: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for batch in stream:
        for language in batch["lang"].unique():
            ngrams, _ = _grams(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
            unique_ngrams, counts = (
                column.to_numpy() for column in pc.value_counts(ngrams).flatten()
            )
            is_text = _is_text_ngram(unique_ngrams, order)
            yield {
                "lang": pa.repeat(language, is_text.sum()),
                "gram": unique_ngrams[is_text],
                "count": counts[is_text],
            }


def _context_counts(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of every length per language, and add the ``total`` count of each context."""
    count = F.sum("count").alias("count")
    partial_counts = map_batch_stream(
        labelled_docs,
        partial(_count_ngrams, order=order),
        "lang string, gram bigint, count bigint",
    )
    suffixes = []
    for length in range(order + 1):
        ngram = shiftright("gram", 8 * (order - length))
        sentinel_bit = 1 << 8 * length
        suffixes.append(
            struct(
                (ngram % sentinel_bit + sentinel_bit).alias("context"),
                ngram.alias("gram"),
            )
        )
    ngrams = (
        partial_counts.groupBy("lang", "gram")
        .agg(count)
        .select("lang", "count", inline(array(*suffixes)))
    )
    entries = ngrams.groupBy("lang", "context", "gram").agg(count)
    return entries.withColumn(
        "total", F.sum("count").over(Window.partitionBy("lang", "context"))
    )


def _prune_contexts(entries: DataFrame, max_entries: int) -> DataFrame:
    """Keep each language's most frequent contexts. No count exceeds its parent's, so the result is still a tree."""
    tier = when(col("context") == 1, _ROOT_TIER).otherwise(floor(4 * log2("total")))
    entries = materialize(entries.withColumn("tier", tier))
    tier_window = Window.partitionBy("lang").orderBy(desc("tier"))
    tiers = (
        entries.groupBy("lang", "tier")
        .count()
        .select("lang", "tier", F.sum("count").over(tier_window).alias("needed"))
    )
    tiers, metrics = materialize_measured(
        tiers, languages=count_if(col("tier") == _ROOT_TIER)
    )
    max_per_language = max_entries // max(1, metrics["languages"])
    if max_per_language < 256:
        raise ValueError(
            f"{metrics['languages']} languages need max_entries of 256 each at least"
        )
    retained_entries = join_summary(
        entries,
        tiers.filter(col("needed") <= max_per_language),
        ["lang", "tier"],
        "left_semi",
    )
    return retained_entries.select("lang", "context", "gram", "count")


def _identify_batch(piece: pa.RecordBatch, model: Broadcast) -> Columns:
    languages = np.array([*model.value.trees, UNDETERMINED], object)
    predicted_idx = np.full(len(piece), -1)
    score = np.zeros(len(piece))
    bits_per_byte = np.zeros(len(piece))
    is_scorable = piece["text"].is_valid().to_numpy(zero_copy_only=False) & bool(
        model.value.trees
    )
    if is_scorable.any():
        texts = piece["text"].drop_null()
        bits = model.value.code_lengths(texts)
        min_bits = bits.min(axis=1)
        predicted_idx[is_scorable] = bits.argmin(axis=1)
        score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[is_scorable] = min_bits / pc.binary_length(texts).to_numpy()
    return {
        "lang_pred": languages[predicted_idx],
        "score": score,
        "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
    }
