"""Array expressions that handle nulls and empty ranges safely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    concat,
    element_at,
    get,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def coalesce_to_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def array_concat(*arrays: Column | str) -> Column:
    """Concatenate arrays, skipping null ones where Spark's ``concat`` would return null."""
    return concat(*(coalesce_to_empty(array) for array in arrays))


def array_sum(array: Column | str) -> Column:
    """Sum an integer array, returning 0 if it is empty or null."""
    return aggregate(
        coalesce_to_empty(array), lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def running_totals(array: Column | str) -> Column:
    """Return the inclusive cumulative sums of an integer array."""
    return aggregate(
        array,
        F.array(lit(0).cast("bigint")),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        lambda acc: F.slice(acc, 2, size(acc)),
    )


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers or dates from ``start`` to ``end`` inclusive; empty, not descending, if ``end < start``."""
    return coalesce_to_empty(when(start <= end, sequence(start, end)))


def collect_records(fields: Sequence[str], order: Sequence[str] = ()) -> Column:
    """Collect rows into an array of structs, sorted ascending by ``order`` and then the other fields, nulls first."""
    sort_cols = [*order, *(name for name in fields if name not in order)]
    records = sort_array(collect_list(struct(*sort_cols)))
    if sort_cols == list(fields):
        return records
    return transform(
        records, lambda record: struct(*(record[name].alias(name) for name in fields))
    )


def collect_distinct(column: str) -> Column:
    """Collect distinct values in ascending order. Unlike ``collect_set``, include null (last) if present."""
    values = sort_array(collect_set(column))
    return when(
        bool_or(isnull(column)), array_append(values, get(values, -1))
    ).otherwise(values)
