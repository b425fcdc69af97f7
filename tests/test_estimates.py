"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import lit

from grainhouse.operators import sketches
from grainhouse.plans.games.queries import approx_stat_quantiles
from grainhouse.plans.games.sql import FACT_LINES
from grainhouse.plans.metrics.queries import approx_active_users, approx_host_overlap
from tests.support import fetch_sql_rows


def test_approx_active_users_is_within_tolerance(spark, source_dir):
    exact = fetch_sql_rows(
        source_dir,
        """SELECT host, date,
                  count(DISTINCT user_id) FILTER (date - event_time::DATE = 0) AS daily,
                  count(DISTINCT user_id) FILTER (date - event_time::DATE BETWEEN 0 AND 6) AS weekly,
                  count(DISTINCT user_id) FILTER (date - event_time::DATE BETWEEN 0 AND 30) AS monthly
           FROM (SELECT *, DATE '2022-12-01' + unnest(range(90))::INT AS date FROM web_events)
           WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (
            *row[:2],
            *(count and pytest.approx(count, rel=0.05, abs=2) for count in row[2:]),
        )
        for row in exact
    ]
    assert (
        sorted(map(tuple, approx_active_users(spark, source_dir).collect())) == expected
    )


def test_approx_host_overlap_is_within_tolerance(spark, source_dir):
    exact = fetch_sql_rows(
        source_dir,
        """WITH sites AS (SELECT host, list(user_id) AS users FROM web_events WHERE user_id NOT NULL GROUP BY host)
           SELECT a.host AS host_a, b.host AS host_b,
                  list_unique(a.users || b.users), len(list_intersect(a.users, b.users))
           FROM sites a JOIN sites b ON a.host < b.host ORDER BY ALL""",
    )
    expected = [
        (
            *row[:2],
            *(pytest.approx(count, abs=max(0.05 * row[2], 2)) for count in row[2:]),
        )
        for row in exact
    ]
    assert (
        sorted(map(tuple, approx_host_overlap(spark, source_dir).collect())) == expected
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    first_day = date(2023, 1, 1)
    second_day = date(2023, 1, 2)
    visits = spark.range(300_000).withColumn("date", lit(first_day))
    visits = visits.union(
        spark.range(200_000, 400_000).withColumn("date", lit(second_day))
    )

    daily_sketches = sketches.build_hll_sketches(
        visits.withColumn("site", lit("s")), ["site", "date"], "id"
    )
    assert all(len(row.sketch) < 20_000 for row in daily_sketches.collect())
    trailing = sketches.estimate_trailing_distinct(
        daily_sketches, "site", {"one": 1, "two": 2}, second_day, second_day
    ).first()
    assert (trailing.one, trailing.two) == pytest.approx((200_000, 400_000), rel=0.05)

    overlap = sketches.estimate_overlaps(
        sketches.build_theta_sketches(visits, "date", "id"), "date"
    ).first()
    assert (overlap.either, overlap.both) == pytest.approx((400_000, 100_000), rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, source_dir):
    exact_rows = fetch_sql_rows(
        source_dir,
        f"""SELECT season, measure, list(value ORDER BY value)
            FROM ({FACT_LINES}) UNPIVOT (value FOR measure IN (pts, reb, ast)) WHERE season IS NOT NULL GROUP BY ALL""",
    )
    exact = {(season, measure): values for season, measure, values in exact_rows}
    rows = approx_stat_quantiles(spark, source_dir).collect()
    percentiles = (25, 50, 75, 90, 99)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, percentile) for key in exact for percentile in percentiles
    )
    for season, measure, percentile, n, value in rows:
        values = exact[season, measure]
        assert n == len(values) and value in values
        assert bisect_left(values, value) <= (percentile + 0.5) / 100 * n
        assert bisect_right(values, value) >= (percentile - 0.5) / 100 * n


@pytest.mark.parametrize(
    "query", [approx_active_users, approx_host_overlap, approx_stat_quantiles]
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
