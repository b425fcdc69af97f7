"""Keyed permutations of ``[0, size)``, computed element-wise without a sort or a lookup table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from grainhouse.llm.vectors import mix64, random_keys

_FEISTEL_ROUNDS = 8
_SWAP_ROUNDS = 48


def feistel(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Permute integers in ``[0, size)`` with a Feistel network and cycle-walking.

    The network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are re-encrypted until
    they are in range; see Black and Rogaway, "Ciphers with arbitrary finite domains", CT-RSA 2002.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    round_keys = random_keys(key, _FEISTEL_ROUNDS)
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def swap_or_not(value: Column, size: Column, key: Column) -> Column:
    """Permute integers in ``[0, size)`` in a fixed number of rounds, so the permutation can be expressed in SQL.

    Each round pairs up the values and uses a keyed hash to decide whether to swap each pair; see Hoang, Morris
    and Rogaway, "An enciphering scheme based on a card shuffle", CRYPTO 2012.
    """

    def apply_round(current: Column, round_idx: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_idx), size) - current, size)
        return when(
            xxhash64(key, round_idx, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), value.cast("bigint"), apply_round
    )
