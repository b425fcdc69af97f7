"""Fact tables and the metrics layer on top of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping_id, when


def build_fact(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    measures: Mapping[str, Column],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Select ``dim_*`` columns to filter and group by, ``m_*`` columns to aggregate, and ``passthrough`` unchanged."""
    return df.select(
        *(value.alias(f"dim_{name}") for name, value in dimensions.items()),
        *(value.alias(f"m_{name}") for name, value in measures.items()),
        *passthrough,
    )


def aggregate_levels(
    facts: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at several named grains in one pass. Dimensions outside a row's ``level`` are null."""
    dimensions = list(
        dict.fromkeys(name for grain in levels.values() for name in grain)
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    level = coalesce(
        *(
            when(grouping_id() == get_grouping_id(grain), name)
            for name, grain in levels.items()
        )
    )
    grouped = facts.groupingSets(
        [list(grain) for grain in levels.values()], *dimensions
    )
    return grouped.agg(level.alias("level"), *measures)


def check_additivity(
    df: DataFrame, scope: str, dimensions: Sequence[str], entity: str
) -> DataFrame:
    """Check, within each ``scope``, whether subtotals by each dimension add up to the grand total.

    The ``measure`` is ``rows``, which is always additive, or distinct ``entities``, which is additive only if no
    entity appears under multiple values of the dimension. Null is treated as a separate dimension value.
    """
    total_level = "_whole"
    levels = {
        total_level: [scope, entity],
        **{name: [scope, entity, name] for name in dimensions},
    }
    per_entity = aggregate_levels(df, levels, count("*").alias("rows"))
    per_level = per_entity.groupBy(scope, "level").agg(
        F.sum("rows").alias("rows"), count(entity).alias("entities")
    )
    totals = per_level.unpivot(
        [scope, "level"], ["rows", "entities"], "measure", "_total"
    )
    pivoted = totals.groupBy(scope, "measure").agg(
        *(
            F.max(when(col("level") == name, col("_total"))).alias(name)
            for name in levels
        )
    )
    return pivoted.unpivot(
        [scope, "measure", total_level], list(dimensions), "dimension", "subtotal_sum"
    ).select(
        scope,
        "dimension",
        "measure",
        "subtotal_sum",
        col(total_level).alias("grand_total"),
        (col("subtotal_sum") == col(total_level)).alias("is_additive"),
    )
