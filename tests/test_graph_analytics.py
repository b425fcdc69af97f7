"""Compare graph analytics with brute-force results on graphs with hubs, chains, large groups and isolated vertices."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from grainhouse.operators.graph.communities import detect_communities
from grainhouse.operators.graph.components import connected_components
from grainhouse.operators.graph.embeddings import embed_members, find_nearest_neighbours
from grainhouse.operators.graph.hops import shortest_path_lengths
from grainhouse.operators.graph.links import build_links
from grainhouse.operators.graph.pagerank import pagerank
from grainhouse.operators.graph.similarity import find_similar_members
from grainhouse.operators.graph.suggestions import suggest_links
from grainhouse.operators.graph.triangles import triangle_counts
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.plans.graph.sql import LINES_AND_PAIRS_CTE
from grainhouse.plans.networks import queries
from grainhouse.plans.networks.sql import TEAMMATE_COMPONENTS
from grainhouse.sources.scratch import new_scratch_path, scratch_scope
from tests.support import to_multiset, create_df, count_rows_on_disk, fetch_sql_rows

_random = random.Random(3)
# Small random groups, three hubs, one large group, a two-vertex component and an isolated vertex.
GROUPS = [
    *(_random.sample(range(70), 3) for _ in range(25)),
    *(
        [hub, member]
        for hub in (100, 101, -102)
        for member in _random.sample(range(80), 45)
    ),
    list(range(60, 75)),
    [100, 101],
    [200, 201],
    [300],
]
ROSTERS_SQL = "SELECT list(DISTINCT player_id) FROM game_details WHERE player_id IS NOT NULL GROUP BY game_id"


def create_memberships_df(spark, groups):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    return create_df(spark, "`group` int, member bigint", rows)


def weights(groups):
    return Counter(pair for group in groups for pair in permutations(group, 2))


def build_adjacency(groups):
    adjacency = defaultdict(set)
    for a, b in weights(groups):
        adjacency[a].add(b)
    return dict(adjacency)


def compute_modularity(groups, labels):
    edge_weights = weights(groups)
    total_weight = sum(edge_weights.values())
    volumes = Counter()
    for (a, _), weight in edge_weights.items():
        volumes[labels[a]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edge_weights.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def assert_exact_pagerank(result, groups):
    indices = {
        member: i
        for i, member in enumerate({member for group in groups for member in group})
    }
    matrix = np.zeros((len(indices), len(indices)))
    for (a, b), weight in weights(groups).items():
        matrix[indices[a], indices[b]] = weight
    strength = matrix.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(indices)) - 0.85 * matrix / np.maximum(strength, 1),
        np.full(len(indices), 0.15),
    )
    expected = [
        (member, strength[i], pytest.approx(exact[i], rel=1e-3))
        for member, i in sorted(indices.items())
    ]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("block_size", [1, 4, 100])
@pytest.mark.parametrize("involving", [None, "is_odd"])
def test_generate_group_pairs_yields_each_pair_once(spark, block_size, involving):
    members = create_memberships_df(spark, GROUPS).selectExpr(
        "*", "member % 2 <> 0 AS is_odd"
    )
    pairs = generate_group_pairs(members, "group", "member", involving, block_size)
    expected = [
        (
            group_id,
            *sorted(
                pair,
                key=lambda member: (member % 2 if involving else 0, member),
                reverse=True,
            ),
        )
        for group_id, group in enumerate(GROUPS)
        for pair in combinations(group, 2)
        if involving is None or any(member % 2 for member in pair)
    ]
    assert to_multiset(pairs.select("group", "a_member", "b_member")) == to_multiset(
        expected
    )


def test_connected_components_handles_long_chain(spark):
    chain = [[n, n + 1] for n in range(300)]
    actual = connected_components(
        create_memberships_df(spark, [*chain, [-7, 500, 501], [501, 502], [900]])
    )
    expected = [
        *((n, 0, 301) for n in range(301)),
        *((n, -7, 4) for n in (-7, 500, 501, 502)),
        (900, 900, 1),
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_shortest_path_lengths_on_ring_graph(spark, monkeypatch):
    monkeypatch.setattr("grainhouse.operators.graph.hops._LEVELS_PER_UNION", 3)
    ring = [[n, (n + 1) % 13] for n in range(13)]
    actual = shortest_path_lengths(
        create_memberships_df(spark, [*ring, [50, 51]]),
        create_df(spark, "member bigint", [(0,)]),
    )
    assert to_multiset(actual) == to_multiset([(n, min(n, 13 - n)) for n in range(13)])


def test_triangle_counts_match_brute_force(spark):
    adjacency = build_adjacency(GROUPS)
    expected = []
    for member, neighbours in adjacency.items():
        is_closed = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
        expected.append(
            (
                member,
                len(neighbours),
                sum(is_closed),
                sum(is_closed) / max(len(is_closed), 1),
            )
        )
    assert to_multiset(
        triangle_counts(build_links(create_memberships_df(spark, GROUPS)))
    ) == to_multiset(expected)


@pytest.mark.parametrize("hub_degree", [3, 20, 1000])
def test_suggestions_are_exact_for_any_hub_threshold(spark, hub_degree):
    adjacency = build_adjacency(GROUPS)
    expected = []
    for a, neighbours in adjacency.items():
        ranked = sorted(
            (-len(neighbours & adjacency[b]), b)
            for b in adjacency
            if b != a and b not in neighbours and neighbours & adjacency[b]
        )
        expected += [
            (a, b, -neg_count, rank)
            for rank, (neg_count, b) in enumerate(ranked[:5], start=1)
        ]
    assert to_multiset(
        suggest_links(build_links(create_memberships_df(spark, GROUPS)), 5, hub_degree)
    ) == to_multiset(expected)


def test_overlapping_hubs_give_exact_suggestions_without_materializing_all_pairs(spark):
    def verify_and_count_scratch_rows(num_members):
        rng = random.Random(num_members)
        groups = [
            [hub, member]
            for member in range(100, 100 + num_members)
            for hub in rng.sample(range(24), 6)
        ]
        adjacency, expected = build_adjacency(groups), []
        for a, neighbours in adjacency.items():
            ranked = sorted(
                (-len(neighbours & adjacency[b]), b)
                for b in adjacency
                if b != a and b not in neighbours and neighbours & adjacency[b]
            )
            expected += [
                (a, b, -neg_count, rank)
                for rank, (neg_count, b) in enumerate(ranked[:5], start=1)
            ]
        with scratch_scope(spark):
            assert to_multiset(
                suggest_links(
                    create_df(spark, "a bigint, b bigint", groups), 5, hub_degree=20
                )
            ) == to_multiset(expected)
            return count_rows_on_disk(Path(new_scratch_path(spark, "rows")).parent)

    assert (
        0
        < verify_and_count_scratch_rows(600)
        <= 3.2 * verify_and_count_scratch_rows(200)
    )


@pytest.mark.parametrize(
    "groups", [GROUPS, [[1, 2], [3]], [[1], [2]]], ids=["hubs", "pair", "loners"]
)
def test_pagerank_is_within_tolerance(spark, groups):
    assert_exact_pagerank(pagerank(create_memberships_df(spark, groups)), groups)


def test_player_pagerank(spark, source_dir):
    assert_exact_pagerank(
        queries.player_pagerank(spark, source_dir),
        [row[0] for row in fetch_sql_rows(source_dir, ROSTERS_SQL)],
    )


def test_similar_players_have_exact_scores_and_high_recall(spark, source_dir):
    games = defaultdict(set)
    for game, (roster,) in enumerate(fetch_sql_rows(source_dir, ROSTERS_SQL)):
        for player in roster:
            games[player].add(game)
    pairs = (
        (a, b, len(games[a] & games[b]), len(games[a] | games[b]))
        for b, a in combinations(sorted(games), 2)
    )
    expected = to_multiset(
        [
            (a, b, overlap, overlap / union_size)
            for a, b, overlap, union_size in pairs
            if overlap / union_size >= 0.75
        ]
    )
    actual = to_multiset(queries.approx_similar_players(spark, source_dir))
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected) > 0


def test_finds_pairs_exactly_at_low_similarity_threshold(spark):
    rows = [
        (10 * pair + side + offset, 2 * pair + side)
        for pair in range(300)
        for side in (0, 1)
        for offset in range(3)
    ]
    assert (
        find_similar_members(
            create_df(spark, "group bigint, member bigint", rows), 0.5
        ).count()
        >= 297
    )


def test_recovers_planted_communities_despite_shared_hub(spark):
    rng = random.Random(5)
    communities = [range(start, start + 12) for start in range(0, 72, 12)]
    groups = [
        rng.sample(community, 6) + [999] * (n % 2)
        for community in communities
        for n in range(20)
    ] + [[500]]
    labels = {
        row.member: row.part
        for row in detect_communities(create_memberships_df(spark, groups)).collect()
    }
    assert [{labels[member] for member in community} for community in communities] == [
        {community[0]} for community in communities
    ]
    assert labels[500] == 500


@pytest.mark.parametrize("inputs", ["small_dir", "medium_dir", "awkward_dir"])
def test_player_community_modularity_is_comparable_to_team_baseline(
    spark, request, inputs
):
    source_dir = request.getfixturevalue(inputs)
    box_scores_sql = f"WITH {LINES_AND_PAIRS_CTE} FROM lines"
    lineups_sql = f"{box_scores_sql} SELECT list(player_id) WHERE team_abbreviation NOT NULL GROUP BY game_id, team_abbreviation"
    groups = [lineup for (lineup,) in fetch_sql_rows(source_dir, lineups_sql)]
    team_by_player = dict(
        fetch_sql_rows(
            source_dir,
            f"{box_scores_sql} SELECT player_id, min(team_id) GROUP BY player_id",
        )
    )
    component_by_player = {
        player: component_id
        for player, component_id, _ in fetch_sql_rows(source_dir, TEAMMATE_COMPONENTS)
    }

    rows = queries.player_communities(spark, source_dir).collect()
    labels = {row.player_id: row.community_id for row in rows}
    assert sorted(row.player_id for row in rows) == sorted(team_by_player)
    assert (
        compute_modularity(groups, labels)
        >= compute_modularity(groups, team_by_player) - 0.05
    )
    for row in rows:
        members = [player for player in labels if labels[player] == row.community_id]
        assert (row.community_id, row.community_size) == (min(members), len(members))
        assert (
            component_by_player[row.player_id] == component_by_player[row.community_id]
        )


def test_embeddings_rank_held_out_links_above_unrelated_pairs(spark):
    rng = random.Random(9)
    related = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if a // 20 == b // 20 and rng.random() < 0.4
    ]
    held_out = set(rng.sample(related, 100))
    unrelated = rng.sample(
        [(a, b) for a, b in combinations(range(200), 2) if a // 20 != b // 20], 160
    )
    links = create_df(
        spark,
        "a bigint, b bigint",
        [*(pair for pair in related if pair not in held_out), *unrelated[100:]],
    )
    embeddings = embed_members(spark.range(201).toDF("member"), links)
    vectors = {row.member: np.array(row.embedding) for row in embeddings.collect()}

    assert [np.linalg.norm(vectors[member]) for member in range(201)] == pytest.approx(
        [1] * 201, abs=1e-5
    )
    correctly_ranked = [
        vectors[a] @ vectors[b] > vectors[c] @ vectors[d]
        for a, b in held_out
        for c, d in unrelated[:100]
    ]
    assert np.mean(correctly_ranked) > 0.95
    expected_neighbours = sorted(
        range(1, 201), key=lambda member: -vectors[0] @ vectors[member]
    )[:5]
    assert [
        row.member
        for row in find_nearest_neighbours(embeddings, col("member") == 0, 5).collect()
    ] == expected_neighbours


def test_every_vertex_has_an_embedding(spark, awkward_dir):
    vertices_sql = """SELECT game_id::VARCHAR, 'game' FROM games UNION SELECT team_id::VARCHAR, 'team' FROM teams
                  UNION SELECT player_id::VARCHAR, 'player' FROM game_details WHERE player_id IS NOT NULL"""
    embeddings = queries.graph_vertex_embeddings(spark, awkward_dir).filter(
        "size(array_compact(embedding)) = 32"
    )
    assert to_multiset(embeddings.select("identifier", "type")) == to_multiset(
        fetch_sql_rows(awkward_dir, vertices_sql)
    )


def test_nearest_team_is_one_the_player_played_for(spark, medium_dir):
    rows = queries.graph_vertex_embeddings(spark, medium_dir).collect()
    player_vectors, team_vectors = (
        {
            int(row.identifier): np.array(row.embedding)
            for row in rows
            if row.type == vertex_type
        }
        for vertex_type in ("player", "team")
    )
    player_teams_sql = (
        "SELECT player_id, team_id FROM game_details SEMI JOIN teams USING (team_id)"
    )
    player_team_pairs = set(fetch_sql_rows(medium_dir, player_teams_sql))
    players_with_team = {
        player for player, _ in player_team_pairs if player is not None
    }
    matches = [
        (
            player,
            max(
                team_vectors,
                key=lambda team: team_vectors[team] @ player_vectors[player],
            ),
        )
        for player in players_with_team
    ]
    assert np.mean([pair in player_team_pairs for pair in matches]) > 0.9


@pytest.mark.parametrize(
    "query",
    [
        queries.player_pagerank,
        queries.player_communities,
        queries.approx_similar_players,
        queries.graph_vertex_embeddings,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
