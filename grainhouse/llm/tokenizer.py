"""A byte-level BPE tokenizer that is serialized to the executors together with its vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from grainhouse.llm.batches import from_byte_buffer, to_byte_buffer
from grainhouse.llm.vectors import (
    lengths_to_offsets,
    distinct,
    concat_ranges,
    slice_hashes,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern of GPT-2-style vocabularies, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine fails on very long runs of one character class, so longer texts are encoded in segments.
_SEGMENT_SIZE = 100_000
# Delimits chunks that are encoded in one call. It has a split point in the middle, so no chunk can contain it.
_SEPARATOR = "<| |>"
_CACHE_BYTES = 6 << 20


@dataclass(frozen=True)
class Tokenizer:
    """Encodes any text losslessly. It has no special tokens; ids from ``size`` up are free for callers to use."""

    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a file of base64 tokens and their ranks. Defaults to the multilingual one in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def size(self) -> int:
        """The vocabulary size: the highest token id plus one."""
        return self._coder.size

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        return self._coder.encode(text)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Each distinct word is encoded only once."""
        content, text_offsets = to_byte_buffer(texts)
        split_points = distinct(
            np.concatenate([text_offsets, _find_safe_split_points(content)])
        )
        ids, lengths = self._coder.encode_chunks(content, split_points)
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._coder.encoding.decode(ids.tolist())

    @cached_property
    def _coder(self) -> _CachingEncoder:
        return _get_shared_encoder(self.ranks)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks,)


class _ChunkTable(NamedTuple):
    """Distinct text chunks with their hashes, token ids and offsets into ``ids``."""

    chunks: pa.Array
    hashes: pd.Index
    ids: np.ndarray
    bounds: np.ndarray


class _CachingEncoder:
    """A BPE encoder that caches the token ids of the first chunks it sees, which tend to include the frequent ones."""

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.size = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self.size},
        )
        empty = pa.array([], pa.large_binary())
        self._remembered = _ChunkTable(
            empty,
            pd.Index([], np.uint64),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        segments, start = [], 0
        while len(text) - start > _SEGMENT_SIZE:
            last_space = text.rfind(" ", start + 1, start + _SEGMENT_SIZE)
            stop = last_space if last_space > 0 else start + _SEGMENT_SIZE
            segments.append(text[start:stop])
            start = stop
        segments.append(text[start:])
        return np.concatenate(
            [
                self.encoding.encode_to_numpy(segment, disallowed_special=())
                for segment in segments
            ]
        )

    def encode_chunks(
        self, content: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the chunks between ``split_points``, returning concatenated token ids and per-chunk token counts.

        Chunks are looked up by hash, then verified by value. On a hash collision, all are encoded without the cache.
        """
        cache = self._remembered
        chunks = from_byte_buffer(content, split_points)
        hashes = pd.Index(
            slice_hashes(
                content.tobytes() + bytes(8), split_points[:-1], split_points[1:]
            )
        )
        indices = cache.hashes.get_indexer(hashes)
        misses = np.flatnonzero(indices < 0)
        codes, new_hashes = hashes[misses].factorize()
        indices[misses] = len(cache.hashes) + codes
        new_chunk_indices = np.zeros(len(new_hashes), np.int64)
        new_chunk_indices[codes] = misses
        unique_chunks = pa.concat_arrays([cache.chunks, chunks.take(new_chunk_indices)])
        if not unique_chunks.take(indices).equals(chunks):
            return self._encode_new(chunks)

        new_ids, new_lengths = self._encode_new(unique_chunks[len(cache.chunks) :])
        ids = np.append(cache.ids, new_ids)
        offsets = np.append(cache.bounds, len(cache.ids) + np.cumsum(new_lengths))
        if unique_chunks.nbytes <= _CACHE_BYTES:
            self._remembered = _ChunkTable(
                unique_chunks, cache.hashes.append(new_hashes), ids, offsets
            )
        lengths = offsets[indices + 1] - offsets[indices]
        return ids[concat_ranges(offsets[indices], lengths)], lengths

    def _encode_new(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = chunks.to_numpy(zero_copy_only=False)
        if max(map(len, chunks), default=0) > _SEGMENT_SIZE:
            encoded = [self.encode(chunk.decode(errors="replace")) for chunk in chunks]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        joined = _SEPARATOR.encode().join([*chunks, b""]).decode(errors="replace")
        ids = self.encoding.encode_to_numpy(joined, allowed_special="all")
        return (
            ids[ids != self.size],
            np.diff(np.flatnonzero(ids == self.size), prepend=-1) - 1,
        )


_get_shared_encoder = lru_cache(maxsize=2)(_CachingEncoder)


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Find offsets that no token spans: before the space or punctuation after a word, and after a single newline."""
    positions = np.flatnonzero(content[1:-1] < ord("0")) + 1
    lead_byte, prev_byte, current_byte, next_byte = (
        content[positions + shift] for shift in (-2, -1, 0, 1)
    )
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte | 0x20) - ord("a") < 26
    ends_line = (
        after_visible
        & (current_byte == ord("\n"))
        & (next_byte > 0x20)
        & (next_byte < 0x7F)
    )
    return np.concatenate(
        [
            positions[after_letter | (after_visible & (current_byte == ord(" ")))],
            positions[ends_line] + 1,
        ]
    )
