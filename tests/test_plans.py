"""Test the physical plan properties that keep jobs fast on large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, shiftright, size, spark_partition_id

from grainhouse.operators.cumulative import cumulate_backfill
from grainhouse.operators.datelist import datelist_step
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.quality import summarize_duplicates
from grainhouse.operators.runs import collapse_runs
from grainhouse.operators.scd import SCD2Spec, scd2_backfill, scd2_lookup
from grainhouse.operators.skew import join_summary, with_offsets
from grainhouse.plans.activity.model import (
    USERS_CUMULATED,
    activity_bits,
    build_user_snapshot,
    user_activity,
    cast_ids_to_string,
)
from grainhouse.plans.actors.model import CAREERS
from grainhouse.plans.actors.queries import actor_career_summary
from grainhouse.plans.games.queries import box_score_reconciliation
from grainhouse.plans.networks.queries import graph_top_partners
from grainhouse.session import configured
from grainhouse.sources.raw import WEB_EVENTS, read_table
from grainhouse.sources.scratch import materialize
from tests.support import get_final_plan, create_df

SCD_SPEC = SCD2Spec(keys=["key"], tracked=["state"], start="first", end="last")
DAY = date(2023, 1, 31)


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and lower AQE thresholds so Spark plans small inputs like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def test_join_summary_uses_skew_join(hot_rows, as_if_large):
    assert "skew=true" in get_final_plan(
        join_summary(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    )


def test_skew_join_applies_before_aggregation_on_join_key(hot_rows, as_if_large):
    assert "skew=true" in get_final_plan(summarize_duplicates(hot_rows, ["key"]))


def test_scd2_lookup_uses_skew_join(spark, hot_rows, as_if_large):
    history_df = create_df(
        spark, "key bigint, state string, first int, last int", [(0, "a", 1, 5)]
    )
    assert "skew=true" in get_final_plan(
        scd2_lookup(hot_rows, history_df, SCD_SPEC, expr("int(sign(abs(payload)))"))
    )


def test_large_group_pairs_are_distributed_across_partitions(spark, as_if_large):
    members_df = materialize(spark.range(600).selectExpr("1 AS team", "id"))
    partition_counts = (
        generate_group_pairs(members_df, "team", "id", block_size=40)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 600 * 599 / 2
    assert max(row["count"] for row in partition_counts) < 600 * 599 / 2 / 4


def test_collapse_runs_sorts_facts_only_within_blocks(hot_rows):
    facts_df = hot_rows.filter("key < 30").selectExpr(
        "key", "payload AS time", "payload > 0 AS state"
    )
    plan = get_final_plan(
        collapse_runs(facts_df, SCD_SPEC, ["time"], shiftright("time", 58))
    )
    fact_sorts = re.findall(r"Sort \[[^\]]*time#[^\]]*\]", plan)
    assert fact_sorts and all("_block" in sort for sort in fact_sorts)


def test_scd2_backfill_shuffles_once(spark):
    snapshots_df = spark.range(100).selectExpr(
        "id % 5 AS key", "int(id / 5) AS period", "id > 50 AS state"
    )
    assert (
        get_final_plan(scd2_backfill(snapshots_df, SCD_SPEC, "period")).count(
            "Exchange"
        )
        == 1
    )


def test_activity_bits_does_not_shuffle(spark, small_dir):
    snapshot_df = materialize(
        build_user_snapshot(read_table(spark, small_dir, WEB_EVENTS), DAY)
    )
    assert "Exchange" not in get_final_plan(activity_bits(snapshot_df))


def test_daily_load_pushes_down_date_filter_and_prunes_columns(spark, small_dir):
    activity_df = cast_ids_to_string(
        user_activity(read_table(spark, small_dir, WEB_EVENTS))
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            datelist_step(USERS_CUMULATED.empty(spark), activity_df, "user_id", DAY)
        )
    assert (
        "GreaterThanOrEqual(event_time,2023-01-31T00:00), LessThan(event_time,2023-02-01T00:00)"
        in plan
    )
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan


def test_cumulative_backfill_distributes_hot_key_across_tasks(hot_rows, as_if_large):
    credits_df = hot_rows.filter("key < 3000").selectExpr(
        "string(key) AS actorid",
        "'' AS actor",
        "'' AS film",
        "int(2003 + pmod(payload, 20)) AS year",
        "1 AS votes",
        "7.0 AS rating",
        "payload AS filmid",
    )
    snapshots_df = cumulate_backfill(credits_df, CAREERS, 2022)
    film_counts_df = snapshots_df.select(
        "actorid", size("films").alias("films"), spark_partition_id().alias("task")
    )
    films_per_task = [
        row[1]
        for row in film_counts_df.filter("actorid = '0'")
        .groupBy("task")
        .sum("films")
        .collect()
    ]
    assert max(films_per_task) < sum(films_per_task) / 2
    assert "Window" not in get_final_plan(
        cumulate_backfill(credits_df.filter("key > 0"), CAREERS, 2022, first=2022)
    )


def test_offsets_are_contiguous_when_hot_key_spans_partitions(hot_rows, as_if_large):
    offsets_df = with_offsets(
        hot_rows.withColumn("size", lit(2)), ["key"], ["payload"], "size"
    )
    rows = (
        offsets_df.select("key", "offset", spark_partition_id().alias("task"))
        .filter("key = 0")
        .collect()
    )
    assert sorted(row.offset for row in rows) == list(range(0, 60_000, 2))
    assert len({row.task for row in rows}) > 1


def test_actor_career_summary_does_not_build_film_arrays(spark, small_dir):
    plan = get_final_plan(actor_career_summary(spark, small_dir))
    assert "collect_list" not in plan
    assert "ReadSchema: struct<actorid:string,year:int,rating:decimal(3,1)>" in plan


def test_deduplication_prunes_columns_and_uses_partial_aggregation(spark, small_dir):
    plan = get_final_plan(box_score_reconciliation(spark, small_dir))
    assert (
        "ReadSchema: struct<game_id:bigint,team_id:bigint,player_id:bigint,pts:int>"
        in plan
    )
    assert "partial_max" in plan


def test_top_partners_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        get_final_plan(graph_top_partners(spark, small_dir)),
    )
