"""Classification of a mean score into named tiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


@dataclass(frozen=True)
class TierScale:
    """Maps a score to the highest tier whose threshold it strictly exceeds."""

    thresholds: Mapping[str, int]
    lowest: str

    @property
    def names(self) -> tuple[str, ...]:
        """All tier names, from highest to lowest."""
        return (
            *sorted(self.thresholds, key=self.thresholds.get, reverse=True),
            self.lowest,
        )

    def classify(self, total: Column, count: Column | int = 1) -> Column:
        """Return the tier for the mean ``total / count``, or null if ``total`` is null.

        Avoids decimal division, which can round a mean just above a threshold down to that threshold.
        """
        tier_cases = (
            when(total > self.thresholds[name] * count, name)
            for name in self.names[:-1]
        )
        return coalesce(*tier_cases, when(total.isNotNull(), self.lowest))
