"""Logging of small job results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100


def log_preview(title: str, df: DataFrame) -> None:
    """Log the column names and up to ``PREVIEW_ROWS`` rows of ``df``, without sorting it."""
    lines = [df.columns, *df.take(PREVIEW_ROWS)]
    log.info("%s\n%s", title, "\n".join("\t".join(map(str, line)) for line in lines))
