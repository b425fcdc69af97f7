"""Test that marts match queries on the raw tables and that loads overwrite only the requested partitions."""

from datetime import date

import pytest

from grainhouse.plans.activity import jobs as activity
from grainhouse.plans.activity import queries as activity_queries
from grainhouse.plans.marts import analyses
from grainhouse.plans.marts.reports import run_reports
from grainhouse.plans.marts.sql import USER_MONTHS as USER_MONTHS_SQL
from grainhouse.plans.marts.user_months import USER_MONTHS, load_user_months
from grainhouse.plans.metrics import jobs as metrics
from grainhouse.plans.profiles import jobs as profiles
from grainhouse.plans.web import LAST_DAY
from grainhouse.sources.raw import USER_PROFILES, WEB_EVENTS, read_table
from grainhouse.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    events_df = read_table(spark, awkward_dir, WEB_EVENTS)
    activity.backfill_days(warehouse, events_df, date(2023, 1, 30), LAST_DAY)
    metrics.backfill_arrays(warehouse, events_df, through=LAST_DAY)
    profiles.load_history(
        warehouse, read_table(spark, awkward_dir, USER_PROFILES), LAST_DAY
    )
    return warehouse


@pytest.mark.parametrize(
    "analysis",
    [
        analyses.activity_bitmap_completed_days,
        analyses.activity_days_histogram,
        analyses.activity_streaks,
        analyses.active_users_daily,
        analyses.user_growth_accounting,
        analyses.retention_cohorts,
    ],
)
def test_activity_analysis_matches_raw_table_query(
    spark, loaded, awkward_dir, analysis
):
    query = getattr(activity_queries, analysis.__name__)
    assert to_multiset(analysis(loaded, *query.__defaults__)) == to_multiset(
        query(spark, awkward_dir)
    )


def test_run_reports_rejects_unloaded_date_and_unknown_report(loaded):
    with pytest.raises(ValueError, match="has not been loaded"):
        run_reports(loaded, date(2023, 1, 15))
    with pytest.raises(ValueError, match="choose reports"):
        run_reports(loaded, LAST_DAY, ["revenue"])


def test_load_user_months_overwrites_only_requested_months(loaded, awkward_dir):
    load_user_months(loaded, date(2022, 12, 1), date(2023, 2, 1))
    january_df = load_user_months(loaded, date(2023, 1, 5), date(2023, 1, 5))
    assert {row.month_start for row in january_df.collect()} == {date(2023, 1, 1)}
    expected_sql = f"FROM ({USER_MONTHS_SQL}) WHERE month_start >= '2022-12-01'"
    assert_matches_sql(
        loaded.read(USER_MONTHS).drop("stored_under"), awkward_dir, expected_sql
    )
