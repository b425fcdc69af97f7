"""Helpers for flexible schemas that store properties in a single JSON or map column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    to_json,
    try_element_at,
    when,
)

from grainhouse.functions.arrays import array_concat


def build_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def pack_properties(columns: Sequence[str]) -> Column:
    """Pack the columns into a ``map<string, string>``, omitting null values."""

    def to_entry_array(name: str) -> Column:
        entry = struct(lit(name).alias("key"), col(name).cast("string").alias("value"))
        return when(isnotnull(name), array(entry))

    return map_from_entries(array_concat(*(to_entry_array(name) for name in columns)))


def unpack_properties(map_col: str, columns: Sequence[str]) -> list[Column]:
    """Extract one column per name from a map, with null for missing keys. Inverse of ``pack_properties``."""
    return [try_element_at(map_col, lit(name)).alias(name) for name in columns]
