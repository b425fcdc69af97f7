"""Test that jobs are safe to rerun after a completed or interrupted run."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grainhouse.plans.activity import jobs as activity
from grainhouse.plans.activity import sql as activity_sql
from grainhouse.plans.activity.model import USERS_CUMULATED
from grainhouse.plans.actors import jobs as actors
from grainhouse.plans.actors import sql as actors_sql
from grainhouse.plans.actors.model import ACTORS, ACTORS_HISTORY
from grainhouse.plans.games import jobs as games
from grainhouse.plans.games import sql as games_sql
from grainhouse.plans.games.model import SEASON_HISTORY, GAME_DETAILS_REJECTS
from grainhouse.plans.graph import jobs as graph
from grainhouse.plans.graph import model as graph_model
from grainhouse.plans.graph import sql as graph_sql
from grainhouse.plans.graph.model import GRAPH_REJECTS, VERTICES
from grainhouse.plans.marts.analyses import player_history_breaks
from grainhouse.plans.metrics import jobs as metrics
from grainhouse.plans.metrics import sql as metrics_sql
from grainhouse.plans.metrics.model import ARRAY_METRICS
from grainhouse.plans.profiles import jobs as profiles
from grainhouse.plans.profiles.model import PROFILE_HISTORY
from grainhouse.plans.profiles.sql import OPEN_HISTORY
from grainhouse.plans.quality.jobs import load_feeds
from grainhouse.plans.quality.model import ENTITY_METRICS, FEEDS
from grainhouse.plans.refresh import repair_late_events
from grainhouse.plans.web import IS_LATE
from grainhouse.sources.raw import (
    ACTOR_FILMS,
    GAME_DETAILS,
    GAMES,
    TEAMS,
    USER_PROFILES,
    WEB_EVENTS,
    read_table,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    create_df,
    fetch_sql_rows,
    stop_before_publishing,
)

NEW_YEAR = date(2023, 1, 1)


@pytest.mark.parametrize(
    "job, arguments, loads, sql",
    [
        (actors.run_actor_history, (2021, 2022), 4, actors_sql.BOTH_HISTORIES),
        (
            activity.run_user_activity,
            (date(2023, 1, 31),),
            2,
            activity_sql.ACTIVITY_BITS,
        ),
        (
            metrics.run_site_metrics,
            (NEW_YEAR, date(2023, 1, 3)),
            4,
            metrics_sql.DAILY_TOTALS,
        ),
        (games.run_game_facts, (), 2, games_sql.GAME_FACTS),
        (graph.run_game_graph, (), 3, graph_sql.TYPE_COUNTS),
    ],
    ids=["actors", "activity", "metrics", "facts", "graph"],
)
def test_job_resumes_after_each_interruption_and_is_idempotent(
    warehouse, awkward_dir, job, arguments, loads, sql
):
    run = warehouse.for_run("nightly")
    for _ in range(loads - 1):
        with stop_before_publishing(2), pytest.raises(Stopped):
            job(run, awkward_dir, *arguments)
    assert_matches_sql(job(run, awkward_dir, *arguments), awkward_dir, sql)
    assert len(list(Path(warehouse.root).glob("*/_receipts/*.json"))) == loads

    assert_matches_sql(job(warehouse, awkward_dir, *arguments), awkward_dir, sql)


def test_missing_period_raises_instead_of_reading_as_empty(
    spark, warehouse, awkward_dir
):
    with pytest.raises(ValueError, match="backfill one first"):
        actors.load_year(warehouse, read_table(spark, awkward_dir, ACTOR_FILMS), 2020)
    with pytest.raises(ValueError, match="backfill one first"):
        activity.load_day(
            warehouse, read_table(spark, awkward_dir, WEB_EVENTS), NEW_YEAR
        )
    with pytest.raises(ValueError, match="has not been loaded"):
        actors.advance_history(warehouse, warehouse.read(ACTORS, [2020]), 2020)


def test_catches_up_missed_years_without_rereading_expired_credits(
    spark, warehouse, awkward_dir
):
    credits = read_table(spark, awkward_dir, ACTOR_FILMS)
    actors.backfill_model(warehouse, credits, 2019)
    # Alter the already-loaded source rows so that rereading them would change the result.
    altered_credits = credits.withColumn(
        "actorid", expr("IF(year > 2019, actorid, 'must not be read')")
    )
    actors.advance_model(warehouse, altered_credits, 2022)
    assert_matches_sql(warehouse.read(ACTORS), awkward_dir, actors_sql.ALL_SNAPSHOTS)
    assert_matches_sql(
        warehouse.read(ACTORS_HISTORY, [2021, 2022]),
        awkward_dir,
        actors_sql.BOTH_HISTORIES,
    )


def test_missed_day_preserves_users_and_monthly_metrics_without_rereading_expired_events(
    spark, warehouse, awkward_dir, tmp_path
):
    day = date(2023, 1, 3)
    altered_dir = str(tmp_path / "later")
    activity.run_user_activity(warehouse, awkward_dir, NEW_YEAR)
    metrics.run_site_metrics(warehouse, awkward_dir, NEW_YEAR, NEW_YEAR)
    # Alter the already-loaded source rows so that rereading them would change the result.
    altered_user_id = expr("IF(event_time >= '2023-01-02', user_id, 777)")
    read_table(spark, awkward_dir, WEB_EVENTS).withColumn(
        "user_id", altered_user_id
    ).write.parquet(f"{altered_dir}/web_events.parquet")

    activity.run_user_activity(warehouse, altered_dir, day)
    snapshot_sql = f"FROM ({activity_sql.ALL_SNAPSHOTS}) WHERE date = '{day}'"
    assert_matches_sql(
        warehouse.read(USERS_CUMULATED, [day]), awkward_dir, snapshot_sql
    )
    totals_sql = f"SELECT * REPLACE (if(adjusted_date = '2023-01-02', 0, value) AS value) FROM ({metrics_sql.DAILY_TOTALS})"
    assert_matches_sql(
        metrics.run_site_metrics(warehouse, altered_dir, day, day),
        awkward_dir,
        totals_sql,
    )


def test_jobs_log_their_reports(warehouse, small_dir, caplog):
    def parse_logged_report(title):
        (message,) = [
            message for message in caplog.messages if message.startswith(title)
        ]
        return [tuple(line.split("\t")) for line in message.split("\n")[2:]]

    def fetch_rows_as_strings(sql):
        return [tuple(map(str, row)) for row in fetch_sql_rows(small_dir, sql)]

    with caplog.at_level("INFO", "grainhouse"):
        games.run_game_facts(warehouse, small_dir)
        graph.run_game_graph(warehouse, small_dir)
        metrics.run_site_metrics(
            warehouse, small_dir, date(2023, 1, 3), date(2023, 1, 3)
        )
    assert len(parse_logged_report("Preview of fct_game_details")) == 100
    assert to_multiset(parse_logged_report("Most points in one game")) == to_multiset(
        fetch_rows_as_strings(graph_sql.TOP_SCORERS)
    )
    assert to_multiset(parse_logged_report("Stored arrays by length")) == to_multiset(
        fetch_rows_as_strings(metrics_sql.ARRAY_LENGTHS)
    )


def test_history_audit_detects_each_defect_type(spark, warehouse):
    history_rows = [
        (1, 9, True, 2018, 2020),
        (1, 8, True, 2020, 2020),
        (1, 8, True, 2021, 2021),
        (1, 8, True, 2023, 2023),
    ]
    history_rows += [
        (2, 9, False, 2019, 2018),
        (3, 9, False, 2018, 2018),
        (3, 9, True, 2019, 2019),
    ]
    warehouse.overwrite(
        SEASON_HISTORY,
        create_df(spark, SEASON_HISTORY.schema, history_rows),
        step="damaged",
    )
    defects = player_history_breaks(warehouse).select(
        "player_id", "start_season", "defect"
    )
    assert to_multiset(defects) == to_multiset(
        [
            (1, 2020, "overlap"),
            (1, 2021, "no_change"),
            (1, 2023, "gap"),
            (2, 2019, "inverted"),
        ]
    )


def test_rows_with_null_team_or_player_are_written_to_rejects(warehouse, awkward_dir):
    games.run_game_facts(warehouse, awkward_dir)
    sql = "FROM game_details WHERE team_id IS NULL OR player_id IS NULL"
    assert_matches_sql(warehouse.read(GAME_DETAILS_REJECTS), awkward_dir, sql)
    graph.run_game_graph(warehouse, awkward_dir)
    assert_matches_sql(
        warehouse.read(GRAPH_REJECTS),
        awkward_dir,
        "FROM game_details WHERE player_id IS NULL",
    )


def test_date_list_repair_matches_rebuild_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    events = read_table(spark, awkward_dir, WEB_EVENTS)
    end_date = date(2023, 1, 4)
    with pytest.raises(ValueError, match="has not been loaded"):
        activity.repair_days(warehouse, events, NEW_YEAR, end_date)
    activity.backfill_days(
        warehouse, events.filter(f"NOT ({IS_LATE})"), NEW_YEAR, end_date
    )
    assert not activity.repair_days(
        warehouse, events.filter(IS_LATE), NEW_YEAR, end_date
    ).isEmpty()
    assert activity.repair_days(
        warehouse, events.filter(IS_LATE), NEW_YEAR, end_date
    ).isEmpty()
    rebuild_sql = f"FROM ({activity_sql.ALL_SNAPSHOTS}) WHERE date BETWEEN '{NEW_YEAR}' AND '{end_date}'"
    assert_matches_sql(warehouse.read(USERS_CUMULATED), awkward_dir, rebuild_sql)


def test_metric_repair_and_reload_do_not_double_count_or_affect_other_metrics(
    spark, warehouse, awkward_dir
):
    events = read_table(spark, awkward_dir, WEB_EVENTS)
    metrics.backfill_arrays(warehouse, events, ["referred_hits"])
    metrics.backfill_arrays(warehouse, events.filter(f"NOT ({IS_LATE})"))
    for _ in range(2):
        metrics.repair_arrays(warehouse, events, events.filter(IS_LATE))
    metrics.upsert_day(warehouse, events, NEW_YEAR)
    assert_matches_sql(
        warehouse.read(ARRAY_METRICS), awkward_dir, metrics_sql.ALL_ARRAYS
    )


def test_rerunning_earlier_day_preserves_later_days(warehouse, awkward_dir):
    metrics.run_site_metrics(warehouse, awkward_dir, date(2023, 1, 3), date(2023, 1, 3))
    totals = metrics.run_site_metrics(
        warehouse, awkward_dir, date(2023, 1, 2), date(2023, 1, 2)
    )
    assert_matches_sql(totals, awkward_dir, metrics_sql.DAILY_TOTALS)


def test_late_event_repair_is_limited_to_loaded_date_range(
    spark, warehouse, awkward_dir
):
    on_time_events = read_table(spark, awkward_dir, WEB_EVENTS).filter(
        f"NOT ({IS_LATE})"
    )
    end_date = date(2023, 1, 2)
    activity.backfill_days(warehouse, on_time_events, NEW_YEAR, end_date)
    metrics.backfill_arrays(warehouse, on_time_events, through=end_date)
    changes_sql = f"FROM ({activity_sql.REPAIRED_SNAPSHOT_ROWS}) WHERE date BETWEEN '{NEW_YEAR}' AND '{end_date}'"
    before_first_load = date(2020, 1, 1)
    repaired = repair_late_events(
        warehouse, awkward_dir, before_first_load, NEW_YEAR, end_date
    )
    assert_matches_sql(repaired, awkward_dir, changes_sql)
    assert_matches_sql(
        warehouse.read(ARRAY_METRICS), awkward_dir, metrics_sql.ARRAYS_THROUGH_JANUARY_2
    )


def test_reloading_one_vertex_type_preserves_other_types(spark, warehouse, awkward_dir):
    teams = graph_model.team_vertices(read_table(spark, awkward_dir, TEAMS))
    all_games = graph_model.game_vertices(read_table(spark, awkward_dir, GAMES))
    graph.load_vertices(warehouse, teams, graph_model.TEAM)
    graph.load_vertices(warehouse, all_games, graph_model.GAME)
    graph.load_vertices(
        warehouse, all_games.filter("identifier = '9'"), graph_model.GAME
    )
    assert to_multiset(warehouse.read(VERTICES)) == to_multiset(teams) + to_multiset(
        all_games.filter("identifier = '9'")
    )


def test_replacing_one_source_preserves_other_sources(
    warehouse, awkward_dir, empty_dir
):
    load_feeds(warehouse, awkward_dir)
    other_source_rows = to_multiset(
        warehouse.read(ENTITY_METRICS).filter("source <> 'film'")
    )
    load_feeds(warehouse, empty_dir, FEEDS[:1])
    assert to_multiset(warehouse.read(ENTITY_METRICS)) == other_source_rows


def test_backdated_version_is_closed_by_previously_no_op_update(spark, warehouse):
    def create_updates_df(*rows):
        records = [
            (day, 1, datetime(2023, 1, day), None, Decimal(weight), None, NEW_YEAR)
            for day, weight in rows
        ]
        return create_df(spark, USER_PROFILES.schema, records)

    loaded_through = date(2023, 1, 25)
    end_date = date(2023, 1, 31)
    profiles.load_history(
        warehouse, create_updates_df((1, 70), (20, 70)), loaded_through
    )
    for _ in range(2):
        profiles.merge_history(
            warehouse,
            create_updates_df((10, 80), (26, 60)),
            step="late",
            covered=loaded_through,
            through=end_date,
        )
        versions = warehouse.read(PROFILE_HISTORY).select(
            "weight_kg", F.day("start_date"), F.day("end_date")
        )
        assert to_multiset(versions) == to_multiset(
            [(70, 1, 9), (80, 10, 19), (70, 20, 25), (60, 26, 31)]
        )


def test_overlapping_out_of_order_profile_merges_match_rebuild(warehouse, awkward_dir):
    profiles.run_profiles(warehouse, awkward_dir, date(2023, 1, 31), date(2023, 2, 1))
    history = profiles.run_profiles(warehouse, awkward_dir, NEW_YEAR, date(2023, 1, 31))
    assert_matches_sql(history, awkward_dir, OPEN_HISTORY)
