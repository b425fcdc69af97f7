"""MinHash signatures and exact Jaccard similarity for sets of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from grainhouse.llm.vectors import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    duplicate_run_mask,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from grainhouse.llm.words import CASELESS, TokenizedTexts

_COLUMN_BATCH_SIZE = 2048


class Shingles:
    """Hashed ``width``-word shingles for a batch of texts. A shorter text with at least one word yields one shingle.

    Attributes:
        hashes: Concatenated shingle hashes of all texts, including duplicates.
        bounds: Offsets of each text's shingles in ``hashes``.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts, CASELESS)
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts, width)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        lengths = np.repeat(lengths, counts)
        shingle_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += word_hashes.take(starts + offset, mode="clip") * (
                offset < lengths
            )
        self.hashes = mix64(shingle_hashes)
        self.bounds = lengths_to_offsets(counts)

    def signatures(self, keys: np.ndarray) -> np.ndarray:
        """Return MinHash signatures, with one row per text and one column per permutation key. No text may be empty."""
        min_hashes = np.empty((len(keys), len(self.bounds) - 1), np.uint64)
        permuted = np.empty_like(self.hashes)
        for row, key in zip(min_hashes, keys | 1):
            np.minimum.reduceat(
                np.multiply(self.hashes, key, out=permuted), self.bounds[:-1], out=row
            )
        return mix64(min_hashes.T)

    def similarities(self, start: int, split: int, stop: int) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the texts in ``[start, split)`` and ``[split, stop)``.

        If the second range is empty, the first is compared with itself.
        """
        hashes = self.hashes[self.bounds[start] : self.bounds[stop]]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_idx = lengths_to_segment_ids(np.diff(self.bounds[start : stop + 1]))[order]
        distinct_mask = run_start_mask(hashes, text_idx)
        text_idx = text_idx[distinct_mask]
        is_run_start = run_start_mask(hashes[distinct_mask])
        set_sizes = np.bincount(text_idx, minlength=stop - start)

        # Intersection sizes are dot products of incidence matrix rows, so only shared shingles need a column.
        is_shared = duplicate_run_mask(is_run_start)
        text_idx = text_idx[is_shared]
        col_idx = np.cumsum(is_run_start[is_shared]) - 1
        left = slice(split - start)
        right = slice(split - start, None) if split < stop else left
        intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
        for col_start in range(0, col_idx.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
            entries = slice(
                *np.searchsorted(col_idx, [col_start, col_start + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (stop - start, col_idx[entries][-1] - col_start + 1), np.float32
            )
            incidence[text_idx[entries], col_idx[entries] - col_start] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (
            set_sizes[left, None] + set_sizes[right] - intersections
        )
