"""Denormalized mart with one row per user and month, joining activity date lists, hit arrays and profile history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    last_day,
    lit,
    size,
    struct,
)

from grainhouse.functions.arrays import array_sum
from grainhouse.functions.dates import month_end
from grainhouse.operators.scd import scd2_lookup
from grainhouse.plans.activity.model import USERS_CUMULATED
from grainhouse.plans.metrics.model import ARRAY_METRICS, SITE_HITS
from grainhouse.plans.profiles.model import PROFILE_HISTORY, PROFILE_HISTORY_SPEC
from grainhouse.sources.scratch import materialize
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse

# One hit with a bad timestamp gives its user a row for every month since, so months up to this one share a partition.
_OLDEST_PARTITION = date(2000, 1, 1)

USER_MONTHS = Table(
    "user_months",
    {
        "user_id": "bigint",
        "month_start": "date",
        "days_active": "int",
        "hits": "bigint",
        "lifetime_hits": "bigint",
        "first_active": "date",
        "last_active": "date",
        "has_profile": "boolean",
        **{
            name: PROFILE_HISTORY.columns[name] for name in PROFILE_HISTORY_SPEC.tracked
        },
        "stored_under": "date",
    },
    key=("user_id", "month_start"),
    partition_by="stored_under",
)


def load_user_months(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Overwrite and return the mart's rows for the months spanning ``first`` through ``last``.

    Each user has a month-end snapshot row for every month, starting with the month of their first hit.
    All three upstream tables must be loaded through the end of the last month.
    """
    first, last = first.replace(day=1), last.replace(day=1)
    snapshot = warehouse.read_partition(USERS_CUMULATED, month_end(last))
    activity = materialize(
        _monthly_activity(snapshot, warehouse.read(ARRAY_METRICS), first)
    )
    mart_df = scd2_lookup(
        activity,
        warehouse.read(PROFILE_HISTORY),
        PROFILE_HISTORY_SPEC,
        last_day("month_start"),
    )
    partition_expr = greatest("month_start", lit(_OLDEST_PARTITION))
    mart_df = USER_MONTHS.bind(
        mart_df.withColumns(
            {
                "has_profile": isnotnull(PROFILE_HISTORY_SPEC.start),
                "stored_under": partition_expr,
            }
        )
    )

    def should_overwrite(partition: str) -> bool:
        return first <= date.fromisoformat(partition) <= max(last, _OLDEST_PARTITION)

    in_load_range = expr(
        f"month_start BETWEEN DATE '{first.isoformat()}' AND DATE '{last.isoformat()}'"
    )
    preserved_df = warehouse.read(
        USER_MONTHS, filter(should_overwrite, [str(_OLDEST_PARTITION)])
    ).filter(~in_load_range)
    mart_df = mart_df.union(preserved_df).hint("rebalance", "stored_under")
    warehouse.overwrite_where(
        USER_MONTHS, mart_df, should_overwrite, step=f"load {first} to {last}"
    )
    return warehouse.read(USER_MONTHS).filter(in_load_range).drop("stored_under")


def _monthly_activity(snapshot: DataFrame, arrays: DataFrame, first: date) -> DataFrame:
    """Compute monthly activity per user, joining the inputs at user grain before exploding to months."""
    monthly_totals = collect_list(
        struct("month_start", array_sum("metric_array").alias("hits"))
    ).alias("totals")
    hits = (
        arrays.filter(col("metric_name").isin(*SITE_HITS))
        .groupBy("user_id")
        .agg(monthly_totals)
    )
    users = snapshot.withColumn("user_id", col("user_id").cast("bigint")).join(
        hits, "user_id", "left"
    )
    start_month_sql = (
        f"greatest(trunc(array_min(dates_active), 'month'), DATE '{first.isoformat()}')"
    )
    user_months = users.withColumn(
        "month_start",
        expr(f"explode(sequence({start_month_sql}, date, INTERVAL 1 MONTH))"),
    )

    month = col("month_start")
    dates_through_month_end = F.filter(
        "dates_active", lambda day: day <= last_day(month)
    )

    def sum_hits_since(start_month: Column) -> Column:
        return array_sum(
            F.filter(
                "totals", lambda total: total["month_start"].between(start_month, month)
            )["hits"]
        )

    return user_months.select(
        "user_id",
        month,
        size(F.filter(dates_through_month_end, lambda day: day >= month)).alias(
            "days_active"
        ),
        sum_hits_since(month).alias("hits"),
        sum_hits_since(array_min("totals.month_start")).alias("lifetime_hits"),
        array_min("dates_active").alias("first_active"),
        array_max(dates_through_month_end).alias("last_active"),
    )
