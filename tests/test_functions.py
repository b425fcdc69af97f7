from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit, struct

from grainhouse.functions import arrays, bits, properties, text
from grainhouse.functions.dates import date_series, days_between
from grainhouse.plans.actors.model import QUALITY_CLASSES
from tests.support import to_multiset, create_df


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_parse_clock_minutes_accepts_only_plain_numbers(spark):
    valid_cases = {
        "30:30": 30.5,
        "7": 7,
        "9:": 9,
        " 14:15 ": 14.25,
        "31.50:30": 32,
        "-3": -3,
        "1:30:59": 1.5,
    }
    invalid_inputs = [None, "", ":30", "n/a", "5:xx", "1e3", "NaN", ".5", "7\n", "5d"]
    minutes = evaluate(
        spark,
        "string",
        [*valid_cases, *invalid_inputs],
        text.parse_clock_minutes(col("x")),
    )
    assert minutes == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_contains_token_is_case_sensitive_and_false_for_null(spark):
    assert evaluate(
        spark, "string", ["a DNP b", "dnp", None], text.contains_token(col("x"), "DNP")
    ) == [True, False, False]


def test_format_composite_key_renders_nulls_and_dates(spark):
    keys = create_df(
        spark, "a date, b bigint, c string", [(date(2023, 1, 2), None, "")]
    )
    assert (
        keys.select(text.format_composite_key("a", "b", "c")).first()[0]
        == "2023-01-02|NULL|"
    )


def test_tier_thresholds_are_exclusive(spark):
    scores = [Decimal(score) for score in ("8.1", "8.0", "7.0", "6.0")] + [None]
    tiers = evaluate(spark, "decimal(3,1)", scores, QUALITY_CLASSES.classify(col("x")))
    assert tiers == ["star", "good", "average", "bad", None]


def test_mean_just_above_threshold_maps_to_higher_tier(spark):
    tiers = evaluate(
        spark,
        "decimal(13,1)",
        [Decimal("80000000.1")],
        QUALITY_CLASSES.classify(col("x"), 10_000_000),
    )
    assert tiers == ["star"]


def test_activity_bitmap_ignores_dates_outside_window(spark):
    as_of_date = date(2023, 2, 1)
    before_window = date(2022, 12, 31)
    after_window = date(2023, 2, 2)
    date_lists = [
        [as_of_date],
        [as_of_date, as_of_date, date(2023, 1, 30)],
        [date(2023, 1, 1)],
        [before_window, after_window],
        [],
    ]
    bitmaps = evaluate(
        spark,
        "array<date>",
        date_lists,
        bits.activity_bitmap("x", lit(as_of_date), lit(date(2000, 1, 1))),
    )
    assert bitmaps == [0x80000000, 0xA0000000, 1, 0, 0]


def test_bitmap_representations_are_consistent(spark):
    bitmap = col("x")
    decoded = struct(
        bits.bit_string(bitmap),
        bits.days_active(bitmap),
        bits.days_active(bitmap, 7),
        bits.bit_array(bitmap, 3),
    )
    assert to_multiset(evaluate(spark, "bigint", [0x81000001], decoded)) == to_multiset(
        [("10000001" + "0" * 23 + "1", 3, 1, [1, 0, 0])]
    )


def test_days_active_rejects_window_larger_than_bitmap(spark):
    with pytest.raises(ValueError, match="1 to 32 days"):
        bits.days_active(lit(0), 33)


def test_array_helpers_treat_null_as_empty(spark):
    concat_and_sum = struct(
        arrays.array_concat("x", array(lit(9))), arrays.array_sum("x")
    )
    assert to_multiset(
        evaluate(spark, "array<int>", [None, [1, 2]], concat_and_sum)
    ) == to_multiset([([9], 0), ([1, 2, 9], 3)])


def test_inclusive_range_never_descends(spark):
    assert evaluate(
        spark, "int", [1, 3, 4, None], arrays.inclusive_range(col("x"), lit(3))
    ) == [[1, 2, 3], [3], [], []]


def test_collect_distinct_keeps_single_null_sorted_last(spark):
    df = create_df(
        spark,
        "k int, x bigint",
        [(1, 10), (1, None), (1, 9), (1, None), (1, 9), (2, None), (3, 1)],
    )
    assert to_multiset(
        df.groupBy("k").agg(arrays.collect_distinct("x"))
    ) == to_multiset([(1, [9, 10, None]), (2, [None]), (3, [1])])


def test_date_series_is_inclusive_and_empty_for_reversed_range(spark):
    start_date = date(2024, 2, 28)
    end_date = date(2024, 3, 1)
    assert [
        row.date for row in date_series(spark, start_date, end_date).collect()
    ] == days_between(start_date, end_date)
    assert len(days_between(start_date, end_date)) == 3
    assert date_series(spark, end_date, start_date).isEmpty()


def test_pack_and_unpack_properties_round_trip(spark):
    df = create_df(spark, "a string, b string", [("x", None), (None, ""), (None, None)])
    packed = df.select(properties.pack_properties(["a", "b"]).alias("map"))
    assert [row.map for row in packed.collect()] == [{"a": "x"}, {"b": ""}, {}]
    assert to_multiset(
        packed.select(properties.unpack_properties("map", ["a", "b"]))
    ) == to_multiset(df)


def test_build_json_object_preserves_null_fields(spark):
    assert evaluate(spark, "int", [None], properties.build_json_object("x")) == [
        '{"x":null}'
    ]
