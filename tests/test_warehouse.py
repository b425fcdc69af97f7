import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from grainhouse.operators.quality import DataQualityError
from grainhouse.sources.scratch import (
    materialize,
    materialize_partitions,
    new_scratch_path,
    staged,
)
from grainhouse.sources.table import Table
from tests.support import to_multiset, create_df

SALES = Table(
    "sales",
    {"day": "date", "shop": "bigint", "size": "string"},
    key=("shop",),
    enums={"size": ("small", "large")},
    partition_by="day",
)
MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
FIRST_LOAD = [(MONDAY, 1, "small"), (TUESDAY, 2, None), (None, 3, "large")]


@pytest.fixture
def sales(spark):
    return lambda *rows: create_df(spark, SALES.schema, rows)


@pytest.fixture
def loaded(warehouse, sales):
    warehouse.overwrite(SALES, sales(*FIRST_LOAD), step="first")
    return warehouse


def test_read_of_unloaded_table_returns_empty_df_with_schema(warehouse):
    df = warehouse.read(SALES)
    assert df.isEmpty()
    assert dict(df.dtypes) == SALES.columns


def test_overwrite_resolves_columns_by_name_and_casts_types(spark, warehouse):
    df = create_df(
        spark,
        "size string, extra int, shop int, day string",
        [("small", 0, 1, "2023-01-02")],
    )
    warehouse.overwrite(SALES, df, step="load")
    assert to_multiset(warehouse.read(SALES)) == to_multiset([(MONDAY, 1, "small")])


def test_read_returns_requested_partitions_including_null(loaded):
    assert to_multiset(
        loaded.read(SALES, [MONDAY, None, date(1999, 1, 1)])
    ) == to_multiset([FIRST_LOAD[0], FIRST_LOAD[2]])


def test_overwrite_drops_partitions_missing_from_input(loaded, sales):
    loaded.overwrite(SALES, sales((MONDAY, 9, None)), step="again")
    assert to_multiset(loaded.read(SALES)) == to_multiset([(MONDAY, 9, None)])


def test_overwrite_partitions_clears_target_partition_without_input_rows(loaded, sales):
    loaded.overwrite_partitions(
        SALES, sales((MONDAY, 9, None)), [MONDAY, TUESDAY], step="rerun"
    )
    assert to_multiset(loaded.read(SALES)) == to_multiset(
        [(MONDAY, 9, None), FIRST_LOAD[2]]
    )


def test_overwrite_where_replaces_partitions_matching_predicate(loaded, sales):
    loaded.overwrite_where(
        SALES,
        sales((MONDAY, 9, None)),
        lambda day: day.startswith("2023-01"),
        step="rerun",
    )
    assert to_multiset(loaded.read(SALES)) == to_multiset(
        [(MONDAY, 9, None), FIRST_LOAD[2]]
    )


def test_append_adds_rows_to_existing_partition(loaded, sales):
    loaded.append(SALES, sales((MONDAY, 9, None)), step="more")
    assert to_multiset(loaded.read(SALES)) == to_multiset(
        [*FIRST_LOAD, (MONDAY, 9, None)]
    )


def test_partition_values_support_special_characters(spark, warehouse):
    table = Table("notes", {"topic": "string", "n": "int"}, partition_by="topic")
    warehouse.overwrite(
        table, create_df(spark, table.schema, [("a/b: 5%", 1), ("c", 2)]), step="load"
    )
    warehouse.overwrite_partitions(
        table,
        create_df(spark, table.schema, [("a/b: 5%", 3)]),
        ["a/b: 5%"],
        step="rerun",
    )
    assert to_multiset(warehouse.read(table)) == to_multiset([("a/b: 5%", 3), ("c", 2)])


@pytest.mark.parametrize(
    "rows, error, message",
    [
        (
            [(MONDAY, 7, None), (MONDAY, 7, "small")],
            DataQualityError,
            "repeated or null keys",
        ),
        ([(MONDAY, None, None)], DataQualityError, "repeated or null keys"),
        ([(MONDAY, 7, "Small")], DataQualityError, "outside its enums"),
        ([(TUESDAY, 7, None)], ValueError, "outside its partitions"),
    ],
)
def test_validation_failure_leaves_table_unchanged(loaded, sales, rows, error, message):
    with pytest.raises(error, match=message):
        loaded.overwrite_partitions(SALES, sales(*rows), [MONDAY], step="bad")
    assert to_multiset(loaded.read(SALES)) == to_multiset(FIRST_LOAD)


def test_task_failure_during_write_leaves_table_unchanged(loaded):
    failing_df = loaded.read(SALES).withColumn(
        "size", when(col("shop") == 2, raise_error("task lost"))
    )
    with pytest.raises(PySparkException, match="task lost"):
        loaded.overwrite(SALES, failing_df, step="bad")
    assert to_multiset(loaded.read(SALES)) == to_multiset(FIRST_LOAD)
    assert len(loaded.unused_folders(SALES)) == 1


def test_self_overwrite_preserves_snapshot_for_existing_readers(loaded):
    snapshot_df = loaded.read(SALES)
    loaded.overwrite(
        SALES, snapshot_df.withColumn("shop", col("shop") + 10), step="shift"
    )
    assert {row.shop for row in loaded.read(SALES).collect()} == {11, 12, 13}
    assert to_multiset(snapshot_df) == to_multiset(FIRST_LOAD)


def test_append_is_idempotent_per_run_and_step(warehouse, sales):
    for run_id, step, shop in [
        ("a", "x", 1),
        ("a", "y", 2),
        ("b", "x", 3),
        ("a", "x", 4),
    ]:
        warehouse.for_run(run_id).append(SALES, sales((MONDAY, shop, None)), step=step)
    assert {row.shop for row in warehouse.read(SALES).collect()} == {1, 2, 3}


def test_overwrite_detects_concurrent_write(loaded, sales):
    def append_concurrently(_):
        loaded.append(SALES, sales((MONDAY, 8, None)), step="rival")

    with pytest.raises(RuntimeError, match="another writer"):
        loaded.overwrite(
            SALES, sales((MONDAY, 9, None)), step="slow", audit=append_concurrently
        )


def test_replaced_directories_are_listed_as_unused_but_not_deleted(loaded, sales):
    loaded.overwrite_partitions(SALES, sales((MONDAY, 9, None)), [MONDAY], step="rerun")
    (unused_dir,) = loaded.unused_folders(SALES)
    assert unused_dir.endswith("day=2023-01-02")
    assert list(Path(unused_dir).glob("*.parquet"))


def test_merge_writes_only_changes_and_compaction_preserves_result(loaded, sales):
    moved_row = (MONDAY, 2, None)
    new_row = (None, 4, "small")
    changes_df = loaded.merge(
        SALES,
        loaded.read(SALES),
        sales(FIRST_LOAD[0], moved_row, (None, 3, None), new_row),
        step="a",
    )
    expected_changes = [
        (*FIRST_LOAD[1], "deleted"),
        (*moved_row, "inserted"),
        (None, 3, None, "updated"),
        (*new_row, "inserted"),
    ]
    assert to_multiset(changes_df) == to_multiset(expected_changes)
    loaded.merge(
        SALES,
        loaded.read(SALES).filter("shop IN (2, 4)"),
        sales(FIRST_LOAD[1]),
        step="b",
    )
    assert loaded.merge(
        SALES, loaded.read(SALES), loaded.read(SALES), step="c"
    ).isEmpty()

    expected_rows = [*FIRST_LOAD[:2], (None, 3, None)]
    assert to_multiset(loaded.read(SALES)) == to_multiset(expected_rows)
    assert to_multiset(loaded.read(SALES, [MONDAY])) == to_multiset(expected_rows[:1])
    loaded.fold(SALES)
    assert to_multiset(loaded.read(SALES)) == to_multiset(expected_rows)
    assert len({Path(file).parents[1] for file in loaded.read(SALES).inputFiles()}) == 1


def test_merge_runs_data_quality_checks(loaded, sales):
    with pytest.raises(DataQualityError, match="repeated or null keys"):
        loaded.merge(
            SALES, sales(), sales((MONDAY, 7, None), (TUESDAY, 7, None)), step="bad"
        )
    assert to_multiset(loaded.read(SALES)) == to_multiset(FIRST_LOAD)


def test_direct_parquet_read_fails_instead_of_mixing_table_versions(
    spark, loaded, sales
):
    loaded.overwrite(SALES, sales(*FIRST_LOAD), step="again")
    with pytest.raises(PySparkException):
        spark.read.parquet(f"{loaded.root}/{SALES.name}").count()


def test_partition_lookup_with_10k_commits_takes_under_half_a_second(loaded):
    (commit_file,) = Path(loaded.root, SALES.name, "_receipts").glob("*.json")
    for version in range(2, 10_001):
        commit_file.with_name(f"{version:010d}-old, step.json").write_bytes(
            commit_file.read_bytes()
        )

    def time_partition_lookup():
        start_time = time.perf_counter()
        assert loaded.has_partition(SALES, MONDAY)
        return time.perf_counter() - start_time

    assert min(time_partition_lookup() for _ in range(5)) < 0.5


def test_staged_job_preserves_result_and_deletes_scratch_files(sales):
    scratch_files = []

    @staged
    def job(df):
        materialized_df = materialize(df)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df.filter("shop > 1")

    assert to_multiset(job(sales(*FIRST_LOAD))) == to_multiset(FIRST_LOAD[1:])
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, sales):
    files = materialize(sales(*FIRST_LOAD)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_partitions_returns_values_usable_as_read_filter(loaded, sales):
    _, days = materialize_partitions(
        sales((MONDAY, 5, None), (None, 6, None)), col("day")
    )
    assert to_multiset(loaded.read(SALES, days)) == to_multiset(
        [FIRST_LOAD[0], FIRST_LOAD[2]]
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "rows")
