"""Tests against hand-computed results for two games. IDs 9 and 10 sort differently as strings, and 10 is both a player ID and a team ID."""

import json
from datetime import date

import pytest

from grainhouse.operators.graph.model import (
    dangling_edges,
    top_by_edge_property,
    typed_edges,
)
from grainhouse.plans.games.model import build_fact_lines, game_facts
from grainhouse.plans.graph import model
from grainhouse.sources.raw import GAME_DETAILS, GAMES, TEAMS
from tests.support import to_multiset, create_df

BOX_SCORE_COLUMNS = (
    "game_id",
    "team_id",
    "team_abbreviation",
    "player_id",
    "player_name",
    "comment",
    "min",
    "pts",
)
# The players are fictional.
BOX_SCORE_ROWS = [
    (1, 10, "AAA", 9, "Pat", None, "30:30", 20),
    (1, 10, "AAA", 9, "Pat", None, "30:30", 20),
    (1, 10, "AAA", 10, "Quinn", None, "12:15", 5),
    (1, 20, "BBB", 11, "Ray", "DNP - rest", None, None),
    (2, 10, "AAA", 9, "Pat", None, "40:00", 30),
    (2, 20, "BBB", 10, "Quinn", None, "7", 8),
]


@pytest.fixture
def details(spark):
    return create_df(
        spark,
        GAME_DETAILS.schema,
        [dict(zip(BOX_SCORE_COLUMNS, row)) for row in BOX_SCORE_ROWS],
    )


@pytest.fixture
def games(spark):
    rows = [
        (1, date(2023, 1, 1), 2022, 10, 20, 25, 0, 1),
        (2, date(2023, 1, 3), 2022, 20, 10, None, None, None),
    ]
    return create_df(spark, GAMES.schema, rows)


@pytest.fixture
def vertices(spark, details, games):
    teams = create_df(spark, TEAMS.schema, [(10, "AAA"), (10, "AAA"), (20, "BBB")])
    return model.all_vertices(model.appearances(details), games, teams)


def test_facts_have_minutes_and_flags(details, games):
    facts = game_facts(build_fact_lines(details, games))
    assert to_multiset(
        facts.select(
            "dim_player_name", "m_minutes", "dim_is_playing_at_home", "dim_did_not_play"
        )
    ) == to_multiset(
        [
            ("Pat", 30.5, True, False),
            ("Quinn", 12.25, True, False),
            ("Ray", None, False, True),
            ("Pat", 40.0, False, False),
            ("Quinn", 7.0, True, False),
        ]
    )


def test_vertex_json_properties_preserve_nulls_and_count_duplicate_rows_once(vertices):
    properties = {
        (row.type, row.identifier): json.loads(row.properties)
        for row in vertices.collect()
    }
    assert len(properties) == vertices.count() == 7
    assert properties["game", "2"] == {
        "pts_home": None,
        "pts_away": None,
        "winning_team": 10,
    }
    assert [
        list(properties["player", player_id].values())
        for player_id in ("9", "10", "11")
    ] == [
        ["Pat", 2, 50, [10]],
        ["Quinn", 2, 13, [10, 20]],
        ["Ray", 1, None, [20]],
    ]


def test_player_pair_can_be_both_teammates_and_opponents(details):
    edges = typed_edges(
        model.player_pair_edges(model.appearances(details)), model.PLAYER_PAIR
    )
    assert to_multiset(edges.drop("subject_type", "object_type")) == to_multiset(
        [
            ("10", "9", "shares_team", 1, 5, 20),
            ("10", "9", "plays_against", 1, 8, 30),
            ("11", "9", "plays_against", 1, None, 20),
            ("11", "10", "plays_against", 1, None, 5),
        ]
    )


def test_null_points_rank_last_unless_nulls_first_is_set(details, vertices):
    edges = model.plays_in_edges(model.appearances(details))
    assert to_multiset(model.top_scorers(vertices, edges)) == to_multiset(
        [(1, "Pat", 30), (2, "Quinn", 8), (3, "Ray", None)]
    )
    nulls_first = top_by_edge_property(
        vertices, edges, model.PLAYS_IN, "player_name", "pts", 2, nulls_first=True
    )
    assert to_multiset(nulls_first) == to_multiset([(1, "Ray", None), (2, "Pat", 30)])


def test_dangling_edge_check_distinguishes_player_and_team_with_same_id(
    details, vertices
):
    edges = model.plays_on_edges(model.appearances(details))
    assert dangling_edges(edges, vertices, "subject").isEmpty()
    assert dangling_edges(edges, vertices).isEmpty()
    assert (
        dangling_edges(edges, vertices.filter("type <> 'team'")).count()
        == edges.count()
        == 4
    )
