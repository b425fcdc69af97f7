from grainhouse.plans.graph.queries import graph_edges_season_merge
from grainhouse.plans.graph.sql import MERGED_PAIR_EDGES
from tests.support import assert_matches_sql, write_sources
from tests.volume import PADDING_LENGTH, shuffled, make_padded_box_scores


def test_season_merge_does_not_shuffle_box_scores_from_other_seasons(spark, tmp_path):
    games = [
        {"game_id": game_id, "season": 2022 if game_id < 5 else 2021}
        for game_id in range(99)
    ]
    source_dir = write_sources(
        tmp_path, {"game_details": make_padded_box_scores(range(100)), "games": games}
    )
    with shuffled(spark) as shuffle_metrics:
        assert_matches_sql(
            graph_edges_season_merge(spark, source_dir), source_dir, MERGED_PAIR_EDGES
        )
    assert shuffle_metrics.bytes < 500 * PADDING_LENGTH / 2
