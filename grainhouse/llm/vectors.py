"""NumPy utilities for ragged arrays and hashing."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit values deterministically from ``seed``."""
    return mix64(mix64(np.array([seed])) + np.arange(count, dtype=np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of :func:`run_start_mask`, mark the rows that equal an adjacent row."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On large integer arrays this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    # Pack the index into the low bits: sort is vectorised on every processor, while argsort is not.
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def lookup_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a non-empty sorted array, returning an in-bounds index for each value and a match mask."""
    index = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return index, sorted_array[index] == values


def slice_hashes(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each slice to 64 bits. Slices must be non-empty, and ``content`` needs seven more bytes after the last."""
    blocks = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    lengths = stops - starts

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (blocks[positions] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_slices] - 1) >> 3
    slice_ids = np.repeat(long_slices, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        slice_ids,
        hash_blocks(starts[slice_ids] + offsets, lengths[slice_ids] - offsets),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position. Trailing windows are truncated."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals and return them sorted. Adjacent intervals are not merged."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_interval = starts >= np.roll(stops, 1)
    is_new_interval[:1] = True
    return starts[is_new_interval], stops[np.roll(is_new_interval, -1)]


def component_labels(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex id in its connected component, given undirected edges."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
