"""Table definitions and transformations for the profile dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grainhouse.functions.dates import month_start
from grainhouse.operators.scd import SCD2Spec, scd1, scd2_from_changes
from grainhouse.sources.table import Table

RECORD_ORDER = ("changed_at", "record_id")

_TRACKED_SCHEMA = {"weight_kg": "decimal(4,1)", "notification_channel": "string"}
_RECORD_SCHEMA = {
    "user_id": "bigint",
    "record_id": "bigint",
    "changed_at": "timestamp_ntz",
    **_TRACKED_SCHEMA,
}

PROFILE_HISTORY_SPEC = SCD2Spec(
    keys=("user_id",),
    tracked=tuple(_TRACKED_SCHEMA),
    start="start_date",
    end="end_date",
)

CURRENT_PROFILES = Table("current_profiles", _RECORD_SCHEMA, key=("user_id",))

# The latest record per user and day. History alone is not enough to merge a back-dated record: it omits
# no-op updates, but such an update can close the version that the back-dated record opens.
PROFILE_DAYS = Table(
    "profile_days",
    {**_RECORD_SCHEMA, "date": "date", "month_start": "date"},
    key=("user_id", "date"),
    partition_by="month_start",
)

PROFILE_HISTORY = Table(
    "profile_history",
    {"user_id": "bigint", **_TRACKED_SCHEMA, "start_date": "date", "end_date": "date"},
    key=("user_id", "start_date"),
    sort_by=("user_id", "start_date"),
)


def filter_valid_records(profiles: DataFrame) -> DataFrame:
    """Drop records with a null ``user_id`` or ``changed_at``, and derive ``date`` from ``changed_at``."""
    valid_records = profiles.filter("user_id IS NOT NULL AND changed_at IS NOT NULL")
    return valid_records.withColumn("date", col("changed_at").cast("date"))


def get_latest_records(profiles: DataFrame) -> DataFrame:
    """Return the latest record for each user."""
    return scd1(
        filter_valid_records(profiles),
        ["user_id"],
        PROFILE_HISTORY_SPEC.tracked,
        RECORD_ORDER,
    )


def get_latest_daily_records(profiles: DataFrame) -> DataFrame:
    """Return the latest record for each user and day, which represents the user's state on that day."""
    daily_records = scd1(
        filter_valid_records(profiles),
        ["user_id", "date"],
        PROFILE_HISTORY_SPEC.tracked,
        RECORD_ORDER,
    )
    return daily_records.select("*", month_start("date"))


def build_profile_history(
    daily_records: DataFrame, through: date | None = None
) -> DataFrame:
    """Build SCD Type 2 history from daily records. Latest versions end on ``through``, or stay open if it is None."""
    return scd2_from_changes(daily_records, PROFILE_HISTORY_SPEC, "date", through)
