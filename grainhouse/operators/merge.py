"""Union, upsert and change data capture (CDC) operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from grainhouse.operators.dedupe import dedupe, dedupe_wide
from grainhouse.operators.sieve import split_candidates


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target``, inserting rows with new keys and replacing rows with matching keys.

    If ``columns`` is given, only those columns are overwritten in matched rows, and keys must be unique.
    """
    if columns is not None:
        preserved_cols = [
            name for name in target.columns if name not in (*keys, *columns)
        ]
        joined = updates.join(
            target.select(*keys, struct(*preserved_cols).alias("_stored")),
            list(keys),
            "left",
        )
        preserved_values = {
            name: when(isnull("_stored"), col(name)).otherwise(col("_stored")[name])
            for name in preserved_cols
        }
        updates = joined.withColumns(preserved_values).drop("_stored")
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def upsert_greatest(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by ``order``, tolerating late, duplicate and out-of-order updates."""
    return dedupe(target.unionByName(updates), keys, order)


def upsert_sums(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``updates`` to the totals in every non-key column. A total stays null if all its inputs are null."""
    totals = (F.sum(name).alias(name) for name in target.columns if name not in keys)
    return target.unionByName(updates).groupBy(*keys).agg(*totals)


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``after`` with a ``change`` column of ``inserted``, ``updated`` or ``kept``, relative to ``before``."""
    values = struct(*(name for name in after.columns if name not in keys))
    previous = before.select(*keys, values.alias("_before"))
    change_type = (
        when(isnull("_before"), "inserted")
        .when(col("_before") == values, "kept")
        .otherwise("updated")
    )
    return after.join(previous, list(keys), "left").select(
        *after.columns, change_type.alias("change")
    )


def compute_row_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning changed rows with a ``change`` of ``inserted``, ``updated`` or ``deleted``.

    Deleted rows retain their old values.
    """
    # Aliasing drops hidden key columns from earlier joins, which are ambiguous when one side derives from the other.
    old = before.alias("before").select(struct(*after.columns).alias("old"))
    new = after.alias("after").select(struct(*after.columns).alias("new"))
    changed_rows = old.join(
        new, _null_safe_join_condition("old", "new", keys), "full"
    ).filter("NOT old <=> new")
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return changed_rows.select(
        coalesce("new", "old").alias("row"), change_type.alias("change")
    ).select("row.*", "change")


def apply_changes(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], order: str | None
) -> DataFrame:
    """Apply change sets from :func:`compute_row_changes`, using the latest change per key by ``order``.

    If ``order`` is None, each key must have at most one change.
    """
    latest_changes = changes if order is None else dedupe_wide(changes, keys, [order])
    return get_unchanged_rows(df, changes, keys).union(
        latest_changes.filter("change <> 'deleted'").select(*df.columns)
    )


def get_unchanged_rows(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``changes``, using a null-safe anti join that avoids shuffling most rows."""
    candidates, unchanged = split_candidates(df, changes, keys)
    join_condition = _null_safe_join_condition("row", "changed", keys)
    return unchanged.union(
        candidates.alias("row").join(
            changes.alias("changed"), join_condition, "left_anti"
        )
    )


def _null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{left}.`{key}` <=> {right}.`{key}`" for key in keys))
