from grainhouse.plans.games.model import FCT_GAME_DETAILS
from grainhouse.sources.raw import GAME_DETAILS, GAMES
from grainhouse.streaming.loads import load_game_facts
from tests.support import create_df
from tests.volume import PADDING_LENGTH, shuffled, make_padded_box_scores


def test_batch_touching_every_game_does_not_shuffle_existing_rows(spark, warehouse):
    games = create_df(
        spark,
        GAMES.schema,
        [{"game_id": game_id, "season": 2022} for game_id in range(10)],
    )
    load_game_facts(
        warehouse,
        create_df(
            spark, GAME_DETAILS.schema, make_padded_box_scores(range(10), range(50))
        ),
        games,
    )
    with shuffled(spark) as shuffle_metrics:
        load_game_facts(
            warehouse,
            create_df(
                spark, GAME_DETAILS.schema, make_padded_box_scores(range(10), [50])
            ),
            games,
        )
    assert warehouse.read(FCT_GAME_DETAILS).count() == 510
    assert shuffle_metrics.bytes < 500 * PADDING_LENGTH / 2
