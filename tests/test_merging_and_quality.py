import pytest

from grainhouse.operators import merge, quality
from grainhouse.operators.conform import SourceSpec, conform_source
from grainhouse.operators.dedupe import dedupe
from grainhouse.plans.quality.queries import check_enum_values
from tests.support import to_multiset, create_df

BOX_SCORE_SCHEMA = "key int, name string, pts int, reb int"
ROWS_WITH_DUPLICATES = [
    (1, "z", None, 9),
    (1, "a", 5, 8),
    (1, "b", 5, None),
    (2, None, None, None),
    (None, "n", 1, 1),
]
DEDUPLICATED_ROWS = [(1, "b", 5, None), (2, None, None, None), (None, "n", 1, 1)]


@pytest.mark.parametrize(
    "rows, partitions", [(ROWS_WITH_DUPLICATES, 1), (ROWS_WITH_DUPLICATES[::-1] * 2, 5)]
)
def test_dedupe_is_deterministic_across_row_order_and_partitioning(
    spark, rows, partitions
):
    assert to_multiset(
        dedupe(
            create_df(spark, BOX_SCORE_SCHEMA, rows).repartition(partitions),
            ["key"],
            prefer=["pts"],
        )
    ) == to_multiset(DEDUPLICATED_ROWS)


def test_dedupe_ranks_by_columns_excluded_from_output(spark):
    deduped_df = dedupe(
        create_df(spark, BOX_SCORE_SCHEMA, ROWS_WITH_DUPLICATES),
        ["key"],
        prefer=["pts"],
        columns=["reb"],
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(row[0], row[3]) for row in DEDUPLICATED_ROWS]
    )


def test_upserts(spark):
    target_df = create_df(
        spark, "key int, value bigint", [(1, 5), (2, 5), (3, None), (4, 5)]
    )
    updates_df = create_df(
        spark, "key int, value bigint", [(2, 1), (3, None), (4, None), (5, 7)]
    )
    merged_df = merge.upsert(target_df, updates_df, ["key"])
    assert to_multiset(
        merge.label_changes(target_df, merged_df, ["key"])
    ) == to_multiset(
        [
            (1, 5, "kept"),
            (2, 1, "updated"),
            (3, None, "kept"),
            (4, None, "updated"),
            (5, 7, "inserted"),
        ]
    )
    assert dict(merge.upsert_sums(target_df, updates_df, ["key"]).collect()) == {
        1: 5,
        2: 6,
        3: None,
        4: 5,
        5: 7,
    }
    greatest_df = merge.upsert_greatest(target_df, updates_df, ["key"], ["value"])
    assert dict(greatest_df.collect()) == {1: 5, 2: 5, 3: None, 4: 5, 5: 7}


def test_partial_upsert_preserves_other_columns_including_nulls(spark):
    target_df = create_df(spark, BOX_SCORE_SCHEMA, [(1, None, 1, 1), (2, "b", 2, 2)])
    updates_df = create_df(spark, BOX_SCORE_SCHEMA, [(1, "x", None, 9), (3, "c", 3, 3)])
    merged_df = merge.upsert(target_df, updates_df, ["key"], columns=["pts"])
    assert to_multiset(merged_df) == to_multiset(
        [(1, None, None, 1), (2, "b", 2, 2), (3, "c", 3, 3)]
    )


@pytest.mark.parametrize(
    "altered", [[("x", None)], [("x", None), (None, "x")], [("x", None)] * 4]
)
def test_checksum_detects_missing_shifted_and_duplicated_rows(spark, altered):
    original_df = create_df(spark, "a string, b string", [("x", None)] * 2)
    quality.require_same_rows(original_df.repartition(2), original_df, "differs")
    with pytest.raises(quality.DataQualityError, match="differs"):
        quality.require_same_rows(
            create_df(spark, "a string, b string", altered), original_df, "differs"
        )


def test_strict_enum_check_raises_only_on_invalid_values(spark, awkward_dir, empty_dir):
    assert check_enum_values(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(quality.DataQualityError, match="outside their enums"):
        check_enum_values(spark, awkward_dir, strict=True)


def test_conform_source_reports_first_failed_check_per_row(spark):
    checks = {"negative": "amount < 0", "small": "amount < 1"}
    source_spec = SourceSpec("shop", {"unit": "kg"}, {"amount": "grams / 1000"}, checks)
    source_df = create_df(spark, "grams int", [(-1000,), (0,), (2000,), (None,)])
    conformed_df = conform_source(
        source_df, source_spec, {"unit": "string", "amount": "int"}
    )
    expected = [(-1, "negative"), (0, "small"), (2, None), (None, None)]
    assert to_multiset(conformed_df) == to_multiset(
        [("shop", "kg", *row) for row in expected]
    )
