"""Expressions that parse manually entered text into flags and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, split_part, when

# Digits with an optional sign, fraction and padding. Spark's cast alone would also accept 1e3 and NaN.
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def contains_token(text: Column, token: str) -> Column:
    """Check whether ``token`` is a case-sensitive substring of ``text``; false for null text."""
    return coalesce(text.contains(token), lit(False))


def parse_clock_minutes(duration: Column) -> Column:
    """Parse ``minutes:seconds`` into fractional minutes. Seconds default to 0; malformed input returns null."""
    minutes, seconds = (
        split_part(duration, lit(":"), lit(part_num)) for part_num in (1, 2)
    )
    return (
        _parse_decimal(minutes)
        + when(seconds == "", 0.0).otherwise(_parse_decimal(seconds)) / 60
    )


def format_composite_key(*key_cols: str) -> Column:
    """Format a composite key as a ``|``-delimited string, with ``NULL`` for null values."""
    return concat_ws(
        "|", *(coalesce(col(name).cast("string"), lit("NULL")) for name in key_cols)
    )


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
