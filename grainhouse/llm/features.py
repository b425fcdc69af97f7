"""Hashed text features for linear models: bag of words and bucketized text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from grainhouse.llm.batches import to_byte_buffer
from grainhouse.llm.vectors import (
    distinct,
    mix64,
    lengths_to_segment_ids,
    window_hashes,
)
from grainhouse.llm.words import ALPHANUMERIC, TokenizedTexts

# Longer words also emit their prefix as a feature, so that the model generalizes across suffixes.
_STEM_BYTES = 6
# Byte classes whose ratios are computed for each text. All remaining bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,:;",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Each statistic sets one binary feature per threshold that it crosses.
_RATIO_THRESHOLDS = 0.5 ** np.arange(1, 7)
_LENGTH_THRESHOLDS = 2.0 ** np.arange(3, 9)


def _build_byte_class_lookup() -> np.ndarray:
    lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        lookup[list(characters.encode())] = class_id
    return lookup


def extract_text_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two arrays. Nulls are treated as empty."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    word_hashes = words.hashes()
    word_text_idx = lengths_to_segment_ids(words.counts)
    stat_text_idx, stat_ids = np.nonzero(
        _bucketize_text_stats(texts, words, word_hashes)
    )
    stem_hashes = words.hashes(_STEM_BYTES)
    feature_idx = mix64(
        np.concatenate([word_hashes, stem_hashes, stat_ids.astype(np.uint64)])
    ) >> (64 - hash_bits)
    text_idx = np.concatenate([word_text_idx, word_text_idx, stat_text_idx])
    packed_pairs = distinct(text_idx << hash_bits | feature_idx.astype(np.int64))
    return packed_pairs >> hash_bits, packed_pairs & ((1 << hash_bits) - 1)


def _bucketize_text_stats(
    texts: pa.Array, words: TokenizedTexts, word_hashes: np.ndarray
) -> np.ndarray:
    """Return threshold indicators for each text's byte class ratios, repetition ratios and word count."""
    data, offsets = to_byte_buffer(texts)
    byte_lengths = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_idx = (
        np.repeat(np.arange(len(texts)) * n_classes, byte_lengths)
        + _build_byte_class_lookup()[data]
    )
    byte_counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        len(texts), n_classes
    )

    repetition_ratios = _repeated_ngram_ratio(
        words, word_hashes, width=3
    ), _adjacent_repeat_ratio(words, word_hashes)
    ratios = np.column_stack(
        [byte_counts / np.maximum(byte_lengths, 1)[:, None], *repetition_ratios]
    )
    ratio_indicators = (ratios[:, :, None] >= _RATIO_THRESHOLDS).reshape(len(texts), -1)
    return np.hstack([ratio_indicators, words.counts[:, None] < _LENGTH_THRESHOLDS])


def _repeated_ngram_ratio(
    words: TokenizedTexts, word_hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that duplicate an earlier one in the same text."""
    starts = words.windows(width)
    ngram_counts = np.maximum(words.counts - width + 1, 0)
    unique_ngrams = distinct(
        lengths_to_segment_ids(ngram_counts) << 40
        | (window_hashes(word_hashes, width)[starts] >> 24).astype(np.int64)
    )
    return (
        ngram_counts - np.bincount(unique_ngrams >> 40, minlength=len(ngram_counts))
    ) / np.maximum(ngram_counts, 1)


def _adjacent_repeat_ratio(
    words: TokenizedTexts, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's words that are immediately followed by the same word."""
    bigram_starts = words.windows(2)
    text_idx, _ = words.locate(
        bigram_starts[word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]]
    )
    return np.bincount(text_idx, minlength=len(words.counts)) / np.maximum(
        words.counts, 1
    )
