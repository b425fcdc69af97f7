"""Load jobs for the profile dimensions. Records may be late, duplicated or out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from grainhouse.operators.merge import upsert, upsert_greatest
from grainhouse.operators.skew import skew_safe_semi_join
from grainhouse.plans.profiles import model
from grainhouse.plans.profiles.model import (
    CURRENT_PROFILES,
    PROFILE_DAYS,
    PROFILE_HISTORY,
    RECORD_ORDER,
)
from grainhouse.sources.raw import USER_PROFILES, read_table
from grainhouse.sources.scratch import materialize, materialize_partitions
from grainhouse.sources.warehouse import Warehouse


def merge_current(warehouse: Warehouse, profiles: DataFrame, *, step: str) -> None:
    """Upsert records into the SCD Type 1 table, ignoring any that are older than the existing record."""
    incoming = materialize(model.get_latest_records(profiles))
    existing = skew_safe_semi_join(
        warehouse.read(CURRENT_PROFILES), incoming, CURRENT_PROFILES.key
    )
    warehouse.merge(
        CURRENT_PROFILES,
        existing,
        upsert_greatest(existing, incoming, ["user_id"], RECORD_ORDER),
        step=step,
    )


def load_history(
    warehouse: Warehouse, profiles: DataFrame, through: date | None
) -> None:
    """Fully refresh the SCD Type 2 history and the daily records needed for incremental merges."""
    step = f"load through {through}"
    warehouse.overwrite(
        PROFILE_DAYS, model.get_latest_daily_records(profiles), step=step
    )
    warehouse.overwrite(
        PROFILE_HISTORY,
        model.build_profile_history(warehouse.read(PROFILE_DAYS), through),
        step=step,
    )


def merge_history(
    warehouse: Warehouse,
    profiles: DataFrame,
    *,
    step: str,
    covered: date | None = None,
    through: date | None = None,
) -> None:
    """Merge records into the SCD Type 2 history, rebuilding versions only for the affected users.

    Args:
        covered: End date of the existing history, or None if its latest versions are open-ended.
        through: End date of the merged history, or None to leave its latest versions open-ended.
    """
    incoming, affected_months = materialize_partitions(
        model.get_latest_daily_records(profiles), "month_start"
    )
    existing = skew_safe_semi_join(
        warehouse.read(PROFILE_DAYS, affected_months), incoming, PROFILE_DAYS.key
    )
    warehouse.merge(
        PROFILE_DAYS,
        existing,
        upsert_greatest(existing, incoming, PROFILE_DAYS.key, RECORD_ORDER),
        step=step,
    )

    daily_records = warehouse.read(PROFILE_DAYS)
    history = warehouse.read(PROFILE_HISTORY)
    if covered is None:
        rebuilt_history = model.build_profile_history(
            skew_safe_semi_join(daily_records, incoming, ["user_id"]), through
        )
        warehouse.merge(
            PROFILE_HISTORY,
            skew_safe_semi_join(history, incoming, ["user_id"]),
            rebuilt_history,
            step=step,
        )
        return

    # Extend every user's latest version and apply any previously stored future-dated records.
    pending_records = daily_records.filter(
        (col("month_start") >= covered.replace(day=1)) & (col("date") > covered)
    )
    rebuilt_history = model.build_profile_history(
        skew_safe_semi_join(
            daily_records, incoming.unionByName(pending_records), ["user_id"]
        ),
        through,
    )
    new_end_date = when(col("end_date") == covered, lit(through)).otherwise(
        col("end_date")
    )
    warehouse.overwrite(
        PROFILE_HISTORY,
        upsert(
            history.withColumn("end_date", new_end_date), rebuilt_history, ["user_id"]
        ),
        step=step,
    )


def run_profiles(
    warehouse: Warehouse, source_dir: str, first: date, last: date
) -> DataFrame:
    """Merge the records loaded from ``first`` through ``last`` into both dimensions and return the history."""
    batch = read_table(warehouse.spark, source_dir, USER_PROFILES).filter(
        col("loaded_on").between(first, last)
    )
    step = f"landed {first} to {last}"
    merge_current(warehouse, batch, step=step)
    merge_history(warehouse, batch, step=step)
    return warehouse.read(PROFILE_HISTORY)
