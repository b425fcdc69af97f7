"""Test that incremental graph loads shuffle only affected rows and that their optimizations preserve correctness."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from grainhouse.operators import quality
from grainhouse.operators.merge import upsert_sums
from grainhouse.plans.graph import model
from grainhouse.plans.graph.increments import apply_pending_revisions
from grainhouse.plans.graph.lineups import append_revision
from grainhouse.sources.raw import GAME_DETAILS
from grainhouse.sources.table import Table
from tests.support import to_multiset, create_df
from tests.volume import PADDING_LENGTH, shuffled, make_padded_box_scores


def test_unchanged_lineups_are_not_shuffled(spark, warehouse):
    with shuffled(spark) as shuffle_metrics:
        for step, box_scores in (
            ("first", make_padded_box_scores(range(100))),
            ("corrected", make_padded_box_scores([7], [3], pts=9)),
        ):
            append_revision(
                warehouse, create_df(spark, GAME_DETAILS.schema, box_scores), step=step
            )
            changes = apply_pending_revisions(warehouse, ["shares_team"])
    assert [row.change for row in changes.collect()] == ["updated"] * 4
    assert shuffle_metrics.bytes < 500 * PADDING_LENGTH / 2


def test_corrected_row_changes_only_its_own_pairs_among_high_frequency_players(
    spark, monkeypatch
):
    monkeypatch.setattr(model, "_BUSY_GAMES", 0)
    schema = "game_id bigint, player_id bigint, team_abbreviation string, pts int"
    unchanged_rows = [(1, 1, "A", 5), (1, 2, "A", None), (1, 3, None, 1)]
    before, after = (
        create_df(spark, schema, [*unchanged_rows, box_score])
        for box_score in [(1, 4, "A", 2), (1, 4, "B", 7)]
    )
    deltas = model.pair_gains(before, after).drop("withdrawn")
    assert {row.subject_id for row in deltas.collect()} == {4}
    totals = upsert_sums(model.player_pairs(before), deltas, model.PAIR_KEY).filter(
        "num_games > 0"
    )
    assert to_multiset(totals) == to_multiset(
        model.player_pairs(after).select(*totals.columns)
    )


def test_merge_is_correct_when_key_bitmap_is_saturated(spark, warehouse, monkeypatch):
    monkeypatch.setattr("grainhouse.operators.sieve._WORD_NUMBER_BITS", 1)
    table = Table("numbers", {"id": "bigint", "value": "int"}, key=("id",))
    warehouse.overwrite(
        table, spark.range(3000).withColumn("value", lit(0)), step="first"
    )
    for value in (2, 3):
        existing = warehouse.read(table).filter(f"id % {value} = 0")
        warehouse.merge(
            table,
            existing,
            existing.withColumn("value", lit(value)),
            step=f"set {value}",
        )
    assert to_multiset(warehouse.read(table)) == to_multiset(
        [(n, 3 if n % 3 == 0 else 2 - 2 * (n % 2)) for n in range(3000)]
    )


def test_key_uniqueness_check_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(quality, "digest", lambda key: [col("id") % 3])
    quality.require_constraints(spark.range(10), "numbers", ["id"], {})
    with pytest.raises(quality.DataQualityError, match="repeated or null keys"):
        quality.require_constraints(
            spark.range(10).union(spark.range(1)), "numbers", ["id"], {}
        )


def test_merge_rejects_changes_outside_target_partition(spark, warehouse):
    changes = create_df(
        spark,
        f"{model.VERTICES.schema}, change string",
        [("1", "coach", "{}", "inserted")],
    )
    with pytest.raises(PySparkException, match="outside partition player"):
        warehouse.merge_changes(model.VERTICES, changes, step="bad", partition="player")
    assert not warehouse.is_loaded(model.VERTICES)
