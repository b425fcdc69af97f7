"""Test that a refresh is incremental and its output depends only on the run date and source data."""

from datetime import date

import pytest

from grainhouse.plans.activity import sql as activity_sql
from grainhouse.plans.activity.model import USERS_CUMULATED
from grainhouse.plans.actors import sql as actors_sql
from grainhouse.plans.actors.model import ACTORS, ACTORS_HISTORY
from grainhouse.plans.games import sql as games_sql
from grainhouse.plans.games.model import FCT_GAME_DETAILS
from grainhouse.plans.graph.model import LINEUPS
from grainhouse.plans.metrics import sql as metrics_sql
from grainhouse.plans.metrics.model import ARRAY_METRICS
from grainhouse.plans.refresh import refresh, warehouse_refresh
from tests import awkward
from tests.support import (
    Stopped,
    assert_graph_matches_sql,
    assert_matches_sql,
    to_multiset,
    fetch_sql_rows,
    stop_before_publishing,
    write_sources,
)

DAY = date(2023, 1, 2)


def played_by_then(sql):
    future_games_sql = f"SELECT game_id FROM main.games WHERE game_date_est > '{DAY}'"
    ctes = (
        f"{name} AS (FROM main.{name} WHERE game_id NOT IN ({future_games_sql}))"
        for name in ("games", "game_details")
    )
    return f"WITH {', '.join(ctes)} FROM ({sql})"


def test_refresh_matches_full_rebuild_after_year_boundary_date_gap_and_failure(
    spark, warehouse, awkward_dir, tmp_path
):
    refresh(warehouse, awkward_dir, date(2022, 12, 30))

    # Change the sources: add game 900, delete the box score of game 405, and correct a box score row of game 406.
    box_scores = [
        row
        for row in awkward.TABLES["game_details"]
        if row.get("player_id") not in (50, 52)
    ]
    box_scores += [
        {"game_id": game, "player_id": player, "team_id": 9, "pts": 4}
        for game, player in [(406, 52), (900, 9), (900, 10)]
    ]
    games = [
        *awkward.TABLES["games"],
        {"game_id": 900, "game_date_est": DAY, "season": 2022},
    ]
    source_dir = write_sources(
        tmp_path, {**awkward.TABLES, "game_details": box_scores, "games": games}
    )

    run_warehouse = warehouse.for_run("nightly")
    with stop_before_publishing(8), pytest.raises(Stopped):
        refresh(run_warehouse, source_dir, DAY)
    summary_df = refresh(run_warehouse, source_dir, DAY)
    row_counts = {row.table_name: row.row_count for row in summary_df.collect()}

    expected = [
        (
            ACTORS,
            [2022],
            f"FROM ({actors_sql.ALL_SNAPSHOTS}) WHERE current_year = 2022",
        ),
        (
            ACTORS_HISTORY,
            [2022],
            f"FROM ({actors_sql.BOTH_HISTORIES}) WHERE snapshot_year = 2022",
        ),
        (
            USERS_CUMULATED,
            [DAY],
            f"FROM ({activity_sql.ALL_SNAPSHOTS}) WHERE date = '{DAY}'",
        ),
        (ARRAY_METRICS, None, metrics_sql.ARRAYS_THROUGH_JANUARY_2),
        (FCT_GAME_DETAILS, None, played_by_then(games_sql.GAME_FACTS)),
    ]
    for table, partitions, sql in expected:
        assert_matches_sql(warehouse.read(table, partitions), source_dir, sql)
        assert row_counts[table.name] == len(fetch_sql_rows(source_dir, sql))
    assert_graph_matches_sql(warehouse, source_dir, played_by_then)
    assert {
        row.game_id for row in warehouse.read(LINEUPS).filter("revision > 1").collect()
    } == {405, 406, 900}
    assert to_multiset(summary_df) == to_multiset(
        warehouse_refresh(spark, source_dir, DAY)
    )

    with pytest.raises(ValueError, match="cannot go back"):
        refresh(warehouse, source_dir, date(2022, 12, 31))
