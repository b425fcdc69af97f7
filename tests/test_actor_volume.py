from grainhouse.operators.cumulative import cumulate_backfill
from grainhouse.plans.actors.jobs import backfill_actors
from grainhouse.plans.actors.model import ACTORS, CAREERS
from grainhouse.plans.actors.sql import ALL_SNAPSHOTS
from grainhouse.sources.raw import ACTOR_FILMS, read_table
from tests.support import assert_matches_sql, create_df
from tests.volume import PADDING_LENGTH, generate_padding, shuffled


def test_film_is_shuffled_once_regardless_of_snapshot_count(spark, warehouse):
    credits = [
        {
            "actorid": str(actor),
            "film": generate_padding(actor),
            "year": 2003,
            "filmid": 1,
        }
        for actor in range(200)
    ]
    with shuffled(spark) as shuffle_metrics:
        backfill_actors(warehouse, create_df(spark, ACTOR_FILMS.schema, credits), 2022)
    assert warehouse.read(ACTORS).count() == 200 * 20
    assert shuffle_metrics.bytes < 200 * PADDING_LENGTH * 1.5


def test_skew_handling_does_not_change_snapshots(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("grainhouse.operators.cumulative._BUSY_FACTS", 2)
    snapshots = cumulate_backfill(
        read_table(spark, awkward_dir, ACTOR_FILMS), CAREERS, 2022
    )
    assert_matches_sql(snapshots, awkward_dir, ALL_SNAPSHOTS)
