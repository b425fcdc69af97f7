"""Word-level tokenization of a batch of texts into flat arrays."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import size, when

from grainhouse.llm.batches import (
    Columns,
    from_byte_buffer,
    to_byte_buffer,
    apply_batch_udf,
    pad_texts,
)
from grainhouse.llm.vectors import lengths_to_offsets, concat_ranges, slice_hashes

_SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    upper = string.ascii_uppercase if fold_case else ""
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )


# Normalization modes, as byte translation tables that map every separator to a space.
VERBATIM = _build_translation_table(string.whitespace, fold_case=False)
CASELESS = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()), fold_case=True
)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Attributes:
        content: The normalized bytes of the texts, each followed by a space.
        text_bounds: Byte offsets of the texts in ``content``.
        starts, stops: Start and end byte offsets of each word in ``content``.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        content, self.text_bounds = to_byte_buffer(pad_texts(texts, after=b" "))
        # Pad with trailing spaces so that any word can be read in 8-byte blocks.
        self.content = content.tobytes().translate(alphabet) + b" " * 8
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(self.content, np.uint8) != _SPACE, prepend=False)
        )
        self.starts, self.stops = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_bounds) // 2
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        stops = (
            self.stops
            if max_bytes is None
            else np.minimum(self.stops, self.starts + max_bytes)
        )
        return slice_hashes(self.content, self.starts, stops)

    def coded(
        self, word_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode all words, or those at ``word_indices``, returning the codes and the dictionary."""
        word_indices = (
            np.arange(len(self.starts)) if word_indices is None else word_indices
        )
        words_and_gaps = from_byte_buffer(
            np.frombuffer(self.content, np.uint8),
            self._edges if len(self._edges) else [0],
        )
        encoded = words_and_gaps.take(2 * word_indices).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, side="right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the normalized bytes of each half-open range of words."""
        byte_ranges = zip(self.starts[starts].tolist(), self.stops[stops - 1].tolist())
        return pa.array(
            [self.content[start:stop] for start, stop in byte_ranges], pa.binary()
        )


def remove_spans(
    spark: SparkSession, text: Column, spans: Column, alphabet: bytes
) -> Column:
    """Remove the words in the already merged ``spans`` and their trailing separators, leaving the rest unchanged."""
    affected = when(size(spans) > 0, text)
    cleaned = apply_batch_udf(
        spark,
        partial(_remove_spans_batch, alphabet=alphabet),
        "text string",
        text=affected,
        spans=spans,
    )
    return when(size(spans) > 0, cleaned["text"]).otherwise(text)


def _remove_spans_batch(piece: pa.RecordBatch, alphabet: bytes) -> Columns:
    words = TokenizedTexts(piece["text"], alphabet)
    content, offsets = to_byte_buffer(piece["text"])
    text_indices = piece["spans"].value_parent_indices().to_numpy()
    word_starts, word_stops = (
        words.bounds[text_indices] + field.to_numpy()
        for field in piece["spans"].flatten().flatten()
    )

    # ``TokenizedTexts`` appends one space to each text, so subtract the text index to get the original byte offsets.
    byte_starts = words.starts[word_starts] - text_indices
    byte_stops = np.minimum(
        np.append(words.starts, len(words.content))[word_stops] - text_indices,
        offsets[text_indices + 1],
    )
    keep_mask = np.ones(len(content), bool)
    keep_mask[concat_ranges(byte_starts, byte_stops - byte_starts)] = False
    removed_lengths = np.bincount(
        text_indices, byte_stops - byte_starts, len(piece)
    ).astype(np.int64)
    return {
        "text": from_byte_buffer(
            content[keep_mask], offsets - lengths_to_offsets(removed_lengths)
        )
    }
