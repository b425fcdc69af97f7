"""Test date lists, activity bitmaps and monthly metric arrays."""

from collections import Counter
from datetime import date

from hypothesis import given
from hypothesis import strategies as st

from grainhouse.operators import datelist, metric_arrays
from grainhouse.plans.activity.model import activity_bits
from tests.support import to_multiset, create_df

ACTIVITY_SCHEMA = "user_id string, date date"
DAILY_SCHEMA = "user int, date date, hits bigint"
METRIC_ARRAY_SCHEMA = (
    "user int, month_start date, metric_name string, metric_array array<bigint>"
)
JANUARY = {day: date(2023, 1, day) for day in range(1, 32)}

visits = st.lists(
    st.tuples(
        st.sampled_from("abcdef"), st.dates(date(2022, 12, 29), date(2023, 1, 5))
    ),
    min_size=12,
)


def load_day(spark, existing_arrays, daily_metrics, day):
    existing_arrays = create_df(spark, METRIC_ARRAY_SCHEMA, existing_arrays)
    daily_metrics = create_df(spark, DAILY_SCHEMA, daily_metrics)
    arrays_df = metric_arrays.update_metric_arrays(
        existing_arrays, daily_metrics, ["user"], ["hits"], day
    )
    return [tuple(row) for row in arrays_df.collect()]


def test_activity_bits_and_flags_are_relative_to_snapshot_date(spark):
    activity_df = create_df(
        spark,
        ACTIVITY_SCHEMA,
        [("1", JANUARY[1]), ("1", JANUARY[1]), ("1", JANUARY[3]), ("2", JANUARY[2])],
    )
    snapshots_df = datelist.datelist_backfill(
        activity_df, "user_id", JANUARY[3], JANUARY[9]
    ).filter("day(date) IN (3, 9)")
    assert to_multiset(activity_bits(snapshots_df).drop("bit_string")) == to_multiset(
        [
            ("1", JANUARY[3], 0xA0000000, True, True, True),
            ("2", JANUARY[3], 0x40000000, True, True, False),
            ("1", JANUARY[9], 0x02800000, True, True, False),
            ("2", JANUARY[9], 0x01000000, True, False, False),
        ]
    )
    completed_days_df = activity_bits(
        snapshots_df, since=JANUARY[1], completed_days_only=True
    )
    assert {row.activity_bits for row in completed_days_df.collect()} == {
        0x40000000,
        0x80000000,
        0x05000000,
        0x02000000,
    }


@given(visits)
def test_incremental_datelist_matches_backfill(spark, rows):
    activity_df = create_df(spark, ACTIVITY_SCHEMA, rows)
    previous_df = datelist.datelist_snapshot(activity_df, "user_id", JANUARY[1])
    incremental_df = datelist.datelist_step(
        previous_df, activity_df, "user_id", JANUARY[2]
    )
    assert to_multiset(incremental_df) == to_multiset(
        datelist.datelist_backfill(activity_df, "user_id", JANUARY[2], JANUARY[2])
    )


@given(visits, visits)
def test_merging_late_arriving_dates_matches_full_rebuild(
    spark, initial_rows, late_rows
):
    date_lists_df = datelist.date_lists(
        create_df(spark, ACTIVITY_SCHEMA, initial_rows), "user_id"
    )
    merged_df = datelist.datelist_merge(
        date_lists_df, create_df(spark, ACTIVITY_SCHEMA, late_rows), "user_id"
    )
    users = {user for user, _ in initial_rows + late_rows}
    expected = [
        (
            user,
            sorted(
                {day for row_user, day in initial_rows + late_rows if row_user == user},
                reverse=True,
            ),
        )
        for user in users
    ]
    assert to_multiset(merged_df.select("user_id", "dates_active")) == to_multiset(
        expected
    )


def test_daily_loads_are_order_independent_and_idempotent(spark):
    daily_rows = [
        (1, JANUARY[1], 2),
        (1, JANUARY[3], 1),
        (2, JANUARY[2], 1),
        (3, JANUARY[3], 3),
    ]
    array_rows = []
    for day in (3, 1, 2, 1):
        array_rows = load_day(spark, array_rows, daily_rows, JANUARY[day])
        assert {len(row[3]) for row in array_rows} == {3}
    assert {row[0]: row[3] for row in array_rows} == {
        1: [2, 0, 1],
        2: [0, 1, 0],
        3: [0, 0, 3],
    }
    backfilled_df = metric_arrays.backfill_metric_arrays(
        create_df(spark, DAILY_SCHEMA, daily_rows), ["user"], ["hits"], JANUARY[3]
    )
    assert to_multiset(array_rows) == to_multiset(backfilled_df)


def test_reload_zeroes_deleted_value_and_preserves_other_metrics(spark):
    other_metric_row = (1, JANUARY[1], "errors", [9])
    reloaded_rows = load_day(
        spark, [(1, JANUARY[1], "hits", [4, 5, 6]), other_metric_row], [], JANUARY[2]
    )
    assert to_multiset(reloaded_rows) == to_multiset(
        [(1, JANUARY[1], "hits", [4, 0, 6]), other_metric_row]
    )


def test_length_histogram_and_sum_handle_variable_length_arrays(spark):
    arrays_df = create_df(
        spark, "k int, a array<bigint>", [(1, [1, 2, 3]), (1, [10]), (1, []), (2, [])]
    )
    assert to_multiset(
        metric_arrays.array_length_histogram(arrays_df, "a")
    ) == to_multiset([(3, 1), (1, 1), (0, 2)])
    assert to_multiset(metric_arrays.sum_arrays(arrays_df, ["k"], "a")) == to_multiset(
        [(1, [11, 2, 3], 3), (2, [], 1)]
    )


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.dates(date(2024, 1, 25), date(2024, 3, 2))),
        st.integers(1, 9),
        min_size=10,
    )
)
def test_exploded_array_sums_match_daily_totals(spark, counts):
    daily_df = create_df(
        spark, DAILY_SCHEMA, [(*user_day, hits) for user_day, hits in counts.items()]
    )
    arrays_df = metric_arrays.backfill_metric_arrays(daily_df, ["user"], ["hits"])
    sums_df = metric_arrays.sum_arrays(arrays_df, ["month_start"], "metric_array")
    expected = Counter()
    for (_, day), hits in counts.items():
        expected[day] += hits
    daily_totals = metric_arrays.explode_array_to_daily(
        sums_df, "summed_array"
    ).collect()
    assert {
        row.adjusted_date: row.value for row in daily_totals if row.value != 0
    } == expected
