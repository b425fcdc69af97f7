"""Activity bitmaps: 32 days in the low 32 bits of a long, with the most recent day in the highest of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    datediff,
    getbit,
    least,
    lit,
    lpad,
    sequence,
    transform,
    when,
)

BITMAP_WIDTH = 32


def activity_bitmap(dates: Column | str, newest: Column, oldest: Column) -> Column:
    """Encode an array of dates as a bitmap whose most significant bit represents ``newest``.

    Dates after ``newest``, before ``oldest`` or beyond the bitmap width are ignored.
    """
    high_bit = lit(1 << (BITMAP_WIDTH - 1))
    max_age_days = least(datediff(newest, oldest), lit(BITMAP_WIDTH - 1))

    def set_bit(bitmap: Column, date: Column) -> Column:
        age_days = datediff(newest, date)
        mask = call_function("shiftright", high_bit, age_days)
        return when(
            age_days.between(0, max_age_days), bitmap.bitwiseOR(mask)
        ).otherwise(bitmap)

    return aggregate(dates, lit(0).cast("bigint"), set_bit)


def days_active(bitmap: Column, num_days: int = BITMAP_WIDTH) -> Column:
    """Count the active days in the most recent ``num_days`` days."""
    if not 1 <= num_days <= BITMAP_WIDTH:
        raise ValueError(f"a window covers 1 to {BITMAP_WIDTH} days, not {num_days}")
    mask = ((1 << num_days) - 1) << (BITMAP_WIDTH - num_days)
    return bit_count(bitmap.bitwiseAND(mask))


def activity_flags(bitmap: Column, windows: dict[str, int]) -> list[Column]:
    """Return one named boolean column per lookback window, true if any day in the window was active."""
    return [
        (days_active(bitmap, num_days) > 0).alias(name)
        for name, num_days in windows.items()
    ]


def bit_string(bitmap: Column) -> Column:
    """Format the bitmap as a 32-digit binary string."""
    return lpad(F.bin(bitmap.bitwiseAND((1 << BITMAP_WIDTH) - 1)), BITMAP_WIDTH, "0")


def bit_array(bitmap: Column, num_days: int = BITMAP_WIDTH) -> Column:
    """Unpack the most recent ``num_days`` days into an array of zeros and ones, most recent first."""
    return transform(
        sequence(lit(BITMAP_WIDTH - 1), lit(BITMAP_WIDTH - num_days)),
        lambda pos: getbit(bitmap, pos),
    )
