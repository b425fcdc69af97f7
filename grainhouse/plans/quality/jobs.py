"""Load job for the shared ``entity_metrics`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from grainhouse.operators.conform import conform_source
from grainhouse.operators.merge import union_all
from grainhouse.plans.quality.model import (
    ENTITY_METRIC_REJECTS,
    ENTITY_METRICS,
    FEEDS,
    SHARED_COLUMNS,
    Feed,
)
from grainhouse.sources.warehouse import Warehouse


def load_feeds(
    warehouse: Warehouse, source_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Overwrite each feed's partition of the shared table and quarantine invalid rows with a rejection reason.

    Returns:
        The union of the shared and rejects tables. ``problem`` is null for valid rows.
    """
    source_names = [feed.source.name for feed in feeds]
    conformed = union_all(
        conform_source(
            feed.read(warehouse.spark, source_dir), feed.source, SHARED_COLUMNS
        )
        for feed in feeds
    )
    step = f"load {', '.join(source_names)}"
    warehouse.overwrite_partitions(
        ENTITY_METRIC_REJECTS,
        conformed.filter(isnotnull("problem")),
        source_names,
        step=step,
    )
    warehouse.overwrite_partitions(
        ENTITY_METRICS, conformed.filter(isnull("problem")), source_names, step=step
    )
    return warehouse.read(ENTITY_METRICS).unionByName(
        warehouse.read(ENTITY_METRIC_REJECTS), allowMissingColumns=True
    )
