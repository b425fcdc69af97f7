"""Test that incremental loads and repairs match a full rebuild regardless of order, interruptions or reruns."""

from datetime import date

import pytest

from grainhouse.operators.quality import DataQualityError
from grainhouse.plans.actors import jobs as actors
from grainhouse.plans.actors import sql as actors_sql
from grainhouse.plans.actors.model import ACTORS, ACTORS_HISTORY, IS_LATE_CREDIT
from grainhouse.plans.games import jobs as games
from grainhouse.plans.games.model import FCT_GAME_DETAILS, GAME_DETAILS_REJECTS
from grainhouse.plans.games.sql import GAME_FACTS, LAST_LOAD, as_of_load_date
from grainhouse.plans.graph.increments import run_graph_increment
from grainhouse.plans.graph.jobs import run_game_graph
from grainhouse.plans.graph.model import EDGES, VERTICES
from grainhouse.sources.raw import ACTOR_FILMS_FEED, read_table
from tests.support import (
    Stopped,
    assert_graph_matches_sql,
    assert_matches_sql,
    to_multiset,
    count_rows_on_disk,
    stop_after_publishing,
)

EARLY = (date.min, date(2023, 1, 31))
LATE = (date(2023, 2, 1), date.max)


def all_landed(sql):
    return f"FROM {as_of_load_date(sql, LAST_LOAD)}"


def test_out_of_order_fact_increments_match_rebuild_after_interruption(
    warehouse, awkward_dir
):
    games.run_fact_increment(warehouse, awkward_dir, *LATE)
    with stop_after_publishing(2), pytest.raises(Stopped):
        games.run_fact_increment(warehouse, awkward_dir, *EARLY)
    games.run_fact_increment(warehouse, awkward_dir, *EARLY)
    assert_matches_sql(
        warehouse.read(FCT_GAME_DETAILS), awkward_dir, all_landed(GAME_FACTS)
    )
    rejects_sql = (
        "SELECT DISTINCT * FROM game_details WHERE team_id IS NULL OR player_id IS NULL"
    )
    assert_matches_sql(
        warehouse.read(GAME_DETAILS_REJECTS).distinct(),
        awkward_dir,
        all_landed(rejects_sql),
    )

    rows_written = count_rows_on_disk(warehouse.root)
    rerun_changes = games.run_fact_increment(warehouse, awkward_dir, *LATE)
    assert {row.change for row in rerun_changes.collect()} == {"kept", "waiting"}
    assert count_rows_on_disk(warehouse.root) == rows_written
    with pytest.raises(ValueError, match="loaded by increments"):
        games.run_game_facts(warehouse, awkward_dir)


def test_per_type_graph_increments_match_rebuild_after_interruption(
    warehouse, awkward_dir
):
    def snapshot_other_types():
        return to_multiset(warehouse.read(VERTICES)), to_multiset(
            warehouse.read(EDGES).filter("edge_type <> 'shares_team'")
        )

    run_graph_increment(warehouse, awkward_dir, *EARLY)
    before = snapshot_other_types()
    changes = run_graph_increment(
        warehouse, awkward_dir, date(2023, 2, 1), date(2023, 2, 1), ["shares_team"]
    )
    assert {row.edge_type for row in changes.collect()} == {"shares_team"}
    assert snapshot_other_types() == before

    with stop_after_publishing(6), pytest.raises(Stopped):
        run_graph_increment(warehouse, awkward_dir, *LATE)
    run_graph_increment(warehouse, awkward_dir, *LATE)
    assert_graph_matches_sql(warehouse, awkward_dir, all_landed)

    rows_written = count_rows_on_disk(warehouse.root)
    assert run_graph_increment(warehouse, awkward_dir, *EARLY).isEmpty()
    assert count_rows_on_disk(warehouse.root) == rows_written
    with pytest.raises(ValueError, match="loaded by increments"):
        run_game_graph(warehouse, awkward_dir)


def test_inference_checks_for_dangling_edges_and_is_idempotent(warehouse, awkward_dir):
    with pytest.raises(ValueError, match="unknown vertex or edge types"):
        run_graph_increment(warehouse, awkward_dir, *EARLY, ["coach"])
    with pytest.raises(DataQualityError, match="missing vertices"):
        run_graph_increment(warehouse, awkward_dir, *EARLY, ["plays_in"], infer=True)
    run_graph_increment(warehouse, awkward_dir, *EARLY, ["player", "game"], infer=True)
    rows_written = count_rows_on_disk(warehouse.root)
    run_graph_increment(
        warehouse, awkward_dir, *EARLY, ["player", "game", "plays_in"], infer=True
    )
    assert count_rows_on_disk(warehouse.root) == rows_written


def test_actor_repair_matches_rebuild_and_is_idempotent(spark, warehouse, awkward_dir):
    feed = read_table(spark, awkward_dir, ACTOR_FILMS_FEED)
    actors.backfill_model(warehouse, feed.filter(f"NOT ({IS_LATE_CREDIT})"), 2021)
    actors.advance_model(warehouse, feed.filter(f"NOT ({IS_LATE_CREDIT})"), 2022)
    with pytest.raises(DataQualityError, match="films would be lost"):
        actors.repair_actors(
            warehouse, feed.filter(IS_LATE_CREDIT), feed.filter(IS_LATE_CREDIT), 2022
        )
    with stop_after_publishing(1), pytest.raises(Stopped):
        actors.run_credit_repair(warehouse, awkward_dir, date.min, 2022)
    actors.run_credit_repair(warehouse, awkward_dir, date.min, 2022)
    for table, sql in (
        (ACTORS, actors_sql.ALL_SNAPSHOTS),
        (ACTORS_HISTORY, actors_sql.BOTH_HISTORIES),
    ):
        assert_matches_sql(
            warehouse.read(table),
            awkward_dir,
            f"WITH actor_films AS (FROM actor_films_feed) FROM ({sql})",
        )

    rows_written = count_rows_on_disk(warehouse.root)
    actors.run_credit_repair(warehouse, awkward_dir, date.min, 2022)
    assert count_rows_on_disk(warehouse.root) == rows_written
