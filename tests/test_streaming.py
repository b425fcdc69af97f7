"""Test that a stream restarted after failing during a micro-batch matches an uninterrupted run."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grainhouse.plans.games.sql import GAME_FACTS
from grainhouse.streaming import sql
from grainhouse.streaming.jobs import STREAMS, follow_folder
from grainhouse.streaming.runner import replay_table, start_stream
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    count_rows_on_disk,
    run_sql,
    stop_after_publishing,
)


@pytest.mark.parametrize(
    "name, loads_per_batch, expected",
    [
        ("date_lists", 1, sql.DATE_LISTS),
        ("hit_arrays", 1, sql.HIT_ARRAYS),
        ("host_days", 2, sql.HOST_DAYS),
        ("game_facts", 4, sql.HEADLINE_FACTS),
        ("profile_history", 2, sql.PROFILE_VERSIONS),
        ("costar_edges", 2, sql.COSTAR_COUNTS),
    ],
    ids=list(STREAMS),
)
def test_batch_replay_is_idempotent(
    warehouse, awkward_dir, tmp_path, name, loads_per_batch, expected
):
    stream = STREAMS[name]
    rows = pq.read_table(f"{awkward_dir}/{stream.source.name}.parquet")
    landing_dir = tmp_path / f"{stream.source.name}.parquet"
    landing_dir.mkdir()
    for table in stream.lookups:
        shutil.copy(f"{awkward_dir}/{table.name}.parquet", tmp_path)

    def write_input_file(file_index):
        pq.write_table(
            rows.take(list(range(file_index, len(rows), 3))),
            landing_dir / f"{file_index}.parquet",
        )

    def run_stream():
        follow_folder(
            warehouse, str(tmp_path), name, files_per_batch=1
        ).awaitTermination()

    write_input_file(2)
    write_input_file(0)
    # Fail after the second batch publishes its first table, but before Spark commits the batch.
    with stop_after_publishing(loads_per_batch + 1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    write_input_file(1)
    os.utime(landing_dir / "1.parquet", (1_000_000, 1_000_000))
    run_stream()

    target_df = warehouse.read(stream.target).select(
        run_sql(awkward_dir, expected).column_names
    )
    assert_matches_sql(target_df, awkward_dir, expected)


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_batch_has_bounded_write_amplification(
    warehouse, small_dir, tmp_path, name
):
    stream = STREAMS[name]
    rows = pq.read_table(f"{small_dir}/{stream.source.name}.parquet")
    landing_dir = tmp_path / f"{stream.source.name}.parquet"
    landing_dir.mkdir()
    for table in stream.lookups:
        shutil.copy(f"{small_dir}/{table.name}.parquet", tmp_path)

    def ingest_and_count_written_rows(batch, file_index):
        rows_before = count_rows_on_disk(warehouse.root)
        pq.write_table(batch, landing_dir / f"{file_index}.parquet")
        follow_folder(warehouse, str(tmp_path), name).awaitTermination()
        return count_rows_on_disk(warehouse.root) - rows_before

    assert ingest_and_count_written_rows(rows[1:], 0) >= 50
    assert ingest_and_count_written_rows(rows[:1], 1) <= 12


def test_pending_box_scores_join_late_arriving_games_after_restart(
    warehouse, awkward_dir, tmp_path
):
    box_scores, games = (
        pq.read_table(f"{awkward_dir}/{name}.parquet")
        for name in ("game_details", "games")
    )
    (tmp_path / "game_details.parquet").mkdir()

    def run_stream():
        follow_folder(
            warehouse, str(tmp_path), "game_facts", fold_every=2
        ).awaitTermination()

    pq.write_table(games.filter(pc.field("game_id") < 11), tmp_path / "games.parquet")
    pq.write_table(box_scores[:-2], tmp_path / "game_details.parquet" / "0.parquet")
    run_stream()
    pq.write_table(games, tmp_path / "games.parquet")
    pq.write_table(box_scores[-2:], tmp_path / "game_details.parquet" / "1.parquet")
    with stop_after_publishing(2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    run_stream()

    facts_df = warehouse.read(STREAMS["game_facts"].target)
    assert_matches_sql(facts_df, awkward_dir, GAME_FACTS)
    assert "Join" not in get_final_plan(facts_df)


def test_replay_table_splits_single_file_into_batches_without_losing_rows(
    spark, warehouse, awkward_dir
):
    table = STREAMS["date_lists"].source
    batch_sizes = []
    stream_df = replay_table(spark, awkward_dir, table, batches=4)
    start_stream(
        warehouse,
        "sizes",
        stream_df,
        lambda _, batch_df, batch_id: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert len(batch_sizes) == 4
    assert (
        sum(batch_sizes)
        == pq.read_metadata(f"{awkward_dir}/{table.name}.parquet").num_rows
    )
