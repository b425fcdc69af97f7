import shutil
from datetime import date

import pytest

from grainhouse.cli import main
from grainhouse.plans.activity.model import USERS_CUMULATED
from grainhouse.plans.activity.sql import MONTH_END_SNAPSHOT
from grainhouse.plans.graph.model import EDGES, VERTICES
from grainhouse.plans.quality.sql import CHECK_FAILURES
from grainhouse.streaming.loads import USER_DATE_LISTS
from grainhouse.streaming.sql import DATE_LISTS
from tests.support import assert_matches_sql, to_multiset


def test_job_loads_warehouse_and_prints_result(warehouse, awkward_dir, capsys):
    path_args = ["--sources", awkward_dir, "--warehouse", warehouse.root]
    main(["activity", *path_args, "--day", "2023-01-31"])
    assert "dim_is_weekly_active" in capsys.readouterr().out
    main(
        [
            "repair",
            *path_args,
            "--landed-since",
            "2023-01-25",
            "--first",
            "2023-01-30",
            "--last",
            "2023-01-31",
        ]
    )
    assert "added_dates" in capsys.readouterr().out
    assert_matches_sql(
        warehouse.read(USERS_CUMULATED, [date(2023, 1, 31)]),
        awkward_dir,
        MONTH_END_SNAPSHOT,
    )


def test_sql_reads_latest_load_and_unused_lists_superseded_load(
    warehouse, awkward_dir, capsys
):
    path_args = ["--sources", awkward_dir, "--warehouse", warehouse.root]
    for _ in range(2):
        main(["facts", *path_args])
    statement = """SELECT concat('lines=', count(*)) FROM fct_game_details JOIN games ON game_id = dim_game_id
                   WHERE dim_player_id = 53"""
    main(["sql", statement, *path_args])
    assert "lines=1|" in capsys.readouterr().out
    main(["unused", "--warehouse", warehouse.root])
    assert capsys.readouterr().out.count("/fct_game_details/_loads/") == 1


def test_stream_ingests_landed_files(warehouse, awkward_dir, tmp_path):
    (tmp_path / "web_events.parquet").mkdir()
    shutil.copy(
        f"{awkward_dir}/web_events.parquet",
        tmp_path / "web_events.parquet" / "first.parquet",
    )
    main(
        [
            "stream",
            "date_lists",
            "--sources",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert_matches_sql(warehouse.read(USER_DATE_LISTS), awkward_dir, DATE_LISTS)


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "source_quality_report",
            "--sources",
            awkward_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")), awkward_dir, CHECK_FAILURES
    )


def test_query_accepts_date_range_and_runs_on_warehouse_without_sources(
    spark, warehouse, awkward_dir, tmp_path
):
    main(
        [
            "activity",
            "--sources",
            awkward_dir,
            "--warehouse",
            warehouse.root,
            "--day",
            "2023-01-04",
        ]
    )
    query_args = [
        "query",
        "retention_cohorts",
        "--first",
        "2023-01-01",
        "--last",
        "2023-01-04",
        "--output",
    ]
    main([*query_args, str(tmp_path / "raw"), "--sources", awkward_dir])
    main([*query_args, str(tmp_path / "stored"), "--warehouse", warehouse.root])
    source_result, warehouse_result = (
        to_multiset(spark.read.parquet(str(tmp_path / name)))
        for name in ("raw", "stored")
    )
    assert source_result == warehouse_result
    assert 0 < len(warehouse_result) <= 10
    with pytest.raises(SystemExit, match="--first and --last"):
        main(["query", "retention_cohorts", "--warehouse", warehouse.root])


def test_selected_graph_types_are_loaded_and_reported(warehouse, awkward_dir, capsys):
    source_args = [
        "--sources",
        awkward_dir,
        "--first",
        "2000-01-01",
        "--last",
        "2030-01-01",
    ]
    main(
        [
            "add-graph",
            "--warehouse",
            warehouse.root,
            *source_args,
            "--types",
            "team",
            "plays_on",
        ]
    )
    assert (warehouse.partitions(VERTICES), warehouse.partitions(EDGES)) == (
        ["team"],
        ["plays_on"],
    )
    main(["fold", "--warehouse", warehouse.root])
    main(
        [
            "reports",
            "--warehouse",
            warehouse.root,
            "--day",
            "2023-01-31",
            "--reports",
            "vertices",
        ]
    )
    assert "|vertices|team|3|" in capsys.readouterr().out.replace(" ", "")


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        "costar_edges The co-occurrence graph of actors who share films." in help_text
    )
