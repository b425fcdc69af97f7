from collections import Counter
from datetime import date

from grainhouse.plans.games.queries import game_fact_increment
from tests.support import write_sources
from tests.volume import PADDING_LENGTH, shuffled, make_padded_box_scores

EARLY, LATE = date(2023, 1, 1), date(2023, 2, 1)


def test_classifies_changes_without_shuffling_unchanged_rows(spark, tmp_path):
    box_scores = make_padded_box_scores(
        range(100), loaded_on=EARLY
    ) + make_padded_box_scores([0, 7], [4, 5], pts=9, loaded_on=LATE)
    games = [
        {"game_id": game_id, "season": 2022, "loaded_on": EARLY if game_id else LATE}
        for game_id in range(99)
    ]
    result = game_fact_increment(
        spark,
        write_sources(tmp_path, {"game_details_feed": box_scores, "games_feed": games}),
    )
    with shuffled(spark) as shuffle_metrics:
        change_counts = Counter(row.change for row in result.collect())
    assert change_counts == {
        "kept": 489,
        "updated": 1,
        "inserted": 2,
        "released": 5,
        "waiting": 5,
    }
    assert shuffle_metrics.bytes < 500 * PADDING_LENGTH / 2
