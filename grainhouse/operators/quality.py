"""Data quality checks for primary keys, enums and row-level rules, none of which Parquet enforces."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from grainhouse.functions.digests import digest
from grainhouse.operators.sieve import filter_candidates
from grainhouse.operators.skew import join_summary, repartition_for_fanout

_MAX_ERROR_EXAMPLES = 5
# Small enough for a task to aggregate in memory.
_KEYS_PER_TASK = 1_000_000


class DataQualityError(ValueError):
    """Raised when rows violate a table constraint."""


def check_primary_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count`` and ``has_null``."""
    counts_df = rows.groupBy(*key).agg(
        count("*").alias("row_count"), _has_null(key).alias("has_null")
    )
    return counts_df.filter((col("row_count") > 1) | col("has_null"))


def check_enums(rows: DataFrame, enums: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return non-null values outside each column's allowed set as ``column_name``, ``value`` and ``row_count``."""
    invalid_values = {
        name: when(~col(name).isin(*enums[name]), col(name).cast("string"))
        for name in enums
    }
    return (
        rows.filter(_violates_enums(enums))
        .withColumns(invalid_values)
        .unpivot([], list(enums), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def count_failures(rows: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Compute ``rows_checked`` and ``rows_failed`` for each named Spark SQL failure condition in a single scan.

    A condition that evaluates to null does not count as a failure.
    """
    failure_counts = (
        count_if(expr(condition)).alias(name) for name, condition in checks.items()
    )
    totals_df = rows.agg(count("*").alias("rows_checked"), *failure_counts)
    return totals_df.unpivot(
        "rows_checked", list(checks), "check_name", "rows_failed"
    ).select("check_name", "rows_checked", "rows_failed")


def summarize_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``row_count``, number of distinct ``versions`` and ``differing_columns`` for each duplicate key.

    Keys containing a null are excluded. Duplicates are rare, so they are identified from the key columns
    alone before full rows are compared.
    """
    duplicates_df = join_summary(
        rows, rows.groupBy(*key).count().filter("count > 1"), key, "left_semi"
    )
    versions_df = duplicates_df.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    non_key_cols = [name for name in rows.columns if name not in key]
    diff_exprs = (
        expr(f"IF(min(struct(`{name}`)) <> max(struct(`{name}`)), '{name}', NULL)")
        for name in non_key_cols
    )
    return versions_df.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("versions"),
        array_compact(array(*diff_exprs)).alias("differing_columns"),
    )


def summarize_arrival_delays(
    rows: DataFrame, feed_col: str, event_time_col: str, arrival_time_col: str
) -> DataFrame:
    """Compute the ``row_count`` and cumulative ``share_arrived`` by ``days_late`` for each feed.

    Rows with a null event time are excluded.
    """
    days_late = datediff(arrival_time_col, event_time_col).alias("days_late")
    counts_df = (
        rows.filter(isnotnull(event_time_col))
        .groupBy(feed_col, days_late)
        .agg(count("*").alias("row_count"))
    )
    feed_window = Window.partitionBy(feed_col)
    total = F.sum("row_count")
    return counts_df.withColumn(
        "share_arrived",
        total.over(feed_window.orderBy("days_late")) / total.over(feed_window),
    )


def require_no_violations(violations_df: DataFrame, problem: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{problem}, for example {[row.asDict() for row in examples]}"
        )


def require_constraints(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    enums: Mapping[str, Sequence[str]],
    size: int | None = None,
) -> None:
    """Raise ``DataQualityError`` on a duplicate key, a null in a key column or an invalid enum value.

    Valid data costs one scan of the constrained columns and a shuffle of 64-bit key digests. Actual values
    are compared only if that pass finds potential violations. The rows are counted to choose the number
    of tasks, unless ``size`` gives an upper bound on the row count.
    """
    if key:
        hashed_df = rows.withColumn("_digest", digest(key)[0])
        flagged_df = hashed_df.select(
            "_digest", (_has_null(key) | _violates_enums(enums)).alias("_broken")
        )
        # Valid keys are unique, so partial aggregation before the shuffle would only waste memory.
        partitioned_df = repartition_for_fanout(
            flagged_df,
            "_digest",
            at_least=(rows.count() if size is None else size) // _KEYS_PER_TASK,
        )
        is_suspect = (count("*") > 1) | bool_or("_broken")
        suspect_digests_df = (
            partitioned_df.groupBy("_digest")
            .agg(is_suspect.alias("_suspect"))
            .filter("_suspect")
        )
        if not suspect_digests_df.count():
            return
        candidates_df = filter_candidates(hashed_df, suspect_digests_df, ["_digest"])
        require_no_violations(
            check_primary_key(candidates_df, key), f"{name} has repeated or null keys"
        )
    if enums:
        require_no_violations(
            check_enums(rows, enums), f"{name} has values outside its enums"
        )


def require_same_rows(
    actual_df: DataFrame, expected_df: DataFrame, problem: str
) -> None:
    """Raise ``DataQualityError`` if the row counts or checksums differ. The comparison needs no join."""

    def compute_signed_digests(rows: DataFrame, sign: int) -> DataFrame:
        checksum = digest(expected_df.columns)[0].cast("decimal(20,0)")
        return rows.select(lit(sign).alias("rows"), (checksum * sign).alias("checksum"))

    digests_df = compute_signed_digests(actual_df, 1).unionByName(
        compute_signed_digests(expected_df, -1)
    )
    diff_df = digests_df.agg(
        F.sum("rows").alias("surplus_rows"),
        F.sum("checksum").alias("checksum_difference"),
    )
    require_no_violations(
        diff_df.filter("surplus_rows <> 0 OR checksum_difference <> 0"), problem
    )


def _has_null(columns: Sequence[str]) -> Column:
    return _any(isnull(name) for name in columns)


def _violates_enums(enums: Mapping[str, Sequence[str]]) -> Column:
    return _any(~col(name).isin(*allowed) for name, allowed in enums.items())


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
