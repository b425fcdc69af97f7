"""Test that pair edge merges avoid redundant scans and computation, even with null or duplicate input rows."""

from unittest.mock import patch

import pytest

from grainhouse.operators.quality import DataQualityError
from grainhouse.plans.graph import model
from grainhouse.plans.graph.queries import graph_edges_season_merge
from grainhouse.plans.graph.sql import MERGED_PAIR_EDGES
from grainhouse.session import configured
from grainhouse.sources.raw import GAME_DETAILS, read_table
from tests.support import assert_matches_sql, get_final_plan, create_df


def get_outermost_joins(plan):
    """Return the subtree of each outermost join in the plan as a string."""
    if plan.nodeName() == "Join":
        return [plan.toString()]
    return [
        join
        for i in range(plan.children().size())
        for join in get_outermost_joins(plan.children().apply(i))
    ]


def test_season_merge_avoids_materializing_and_reparsing_with_nulls_and_duplicates(
    spark, awkward_dir
):
    with patch(
        "grainhouse.plans.graph.increments.materialize_measured",
        side_effect=AssertionError("totals copied"),
    ):
        merged_df = graph_edges_season_merge(spark, awkward_dir)
    assert_matches_sql(merged_df, awkward_dir, MERGED_PAIR_EDGES)
    joins = get_outermost_joins(merged_df._jdf.queryExecution().optimizedPlan())
    assert joins and not any("from_json" in join for join in joins)


def test_player_pairs_scans_source_once(spark, awkward_dir):
    box_scores_df = read_table(spark, awkward_dir, GAME_DETAILS).filter(
        "player_id IS NOT NULL"
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_final_plan(model.player_pairs(box_scores_df))
    assert sum("FileScan" in node and "pts#" in node for node in plan.splitlines()) == 1


def test_merge_into_explicit_partition_validates_keys_without_extra_count(
    spark, warehouse
):
    def merge_players(*identifiers):
        rows = [(identifier, "player", "{}", "inserted") for identifier in identifiers]
        changes_df = create_df(spark, f"{model.VERTICES.schema}, change string", rows)
        warehouse.merge_changes(
            model.VERTICES, changes_df, step="players", partition="player"
        )

    merge_players()
    for identifiers in (["1", "1"], [None]):
        with pytest.raises(DataQualityError, match="repeated or null keys"):
            merge_players(*identifiers)
    assert not warehouse.is_loaded(model.VERTICES)

    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as mock_count:
        merge_players("1", "2")
    assert not any(
        "identifier" in call.args[0].columns for call in mock_count.call_args_list
    )
    assert warehouse.read(model.VERTICES).count() == 2
