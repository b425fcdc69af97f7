"""Fixed-width hash digests of wide values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the columns as two longs, ``digest_0`` and ``digest_1``."""
    # Spark's hash functions skip nulls, so (x, NULL) and (NULL, x) would collide without the null flags.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return [
        expr(f"xxhash64({seed}, {hash_args})").alias(f"digest_{seed}")
        for seed in range(2)
    ]
