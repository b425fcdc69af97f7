from datetime import date

from grainhouse.plans.refresh import warehouse_refresh
from tests.support import write_sources
from tests.volume import PADDING_LENGTH, shuffled, make_padded_box_scores


def test_initial_refresh_shuffles_full_box_score_rows_only_for_games_join(
    spark, tmp_path
):
    games = [
        {"game_id": game_id, "game_date_est": date(2023, 1 if game_id else 2, 5)}
        for game_id in range(100)
    ]
    source_dir = write_sources(
        tmp_path, {"game_details": make_padded_box_scores(range(100)), "games": games}
    )
    with shuffled(spark) as shuffle_metrics:
        row_counts = {
            row.table_name: row.row_count
            for row in warehouse_refresh(spark, source_dir).collect()
        }
    assert row_counts["fct_game_details"] == 495
    assert shuffle_metrics.bytes < 500 * PADDING_LENGTH * 1.5
