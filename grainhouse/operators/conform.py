"""Conform heterogeneous sources to a shared schema, driven by an enumeration of the sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when


@dataclass(frozen=True)
class SourceSpec:
    """Column mappings and data quality checks for one source. Expressions are Spark SQL.

    Attributes:
        name: The source's value in the enumeration.
        static: Shared columns that are constant for the source.
        fields: The other shared columns, as expressions over the source columns.
        checks: Failure conditions over the shared columns, in evaluation order.
    """

    name: str
    static: Mapping[str, object]
    fields: Mapping[str, str]
    checks: Mapping[str, str]


def conform_source(
    df: DataFrame, source: SourceSpec, schema: Mapping[str, str]
) -> DataFrame:
    """Map and cast rows to the shared ``schema``, adding ``source`` and ``problem`` (the first failed check)."""
    columns = {name: lit(value) for name, value in source.static.items()}
    columns |= {name: expr(expression) for name, expression in source.fields.items()}
    conformed = df.select(
        lit(source.name).alias("source"),
        *(columns[name].cast(dtype).alias(name) for name, dtype in schema.items()),
    )
    failed_checks = (
        when(expr(condition), name) for name, condition in source.checks.items()
    )
    return conformed.withColumn(
        "problem", coalesce(*failed_checks, lit(None).cast("string"))
    )
