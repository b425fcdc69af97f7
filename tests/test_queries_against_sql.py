"""Every exact query must agree with its independent statement in SQL, in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grainhouse.plans.activity import queries as activity
from grainhouse.plans.activity import sql as activity_sql
from grainhouse.plans.actors import queries as actors
from grainhouse.plans.actors import sql as actors_sql
from grainhouse.plans.games import queries as games
from grainhouse.plans.games import sql as games_sql
from grainhouse.plans.graph import queries as graph
from grainhouse.plans.graph import sql as graph_sql
from grainhouse.plans.marts import queries as marts
from grainhouse.plans.marts import sql as marts_sql
from grainhouse.plans.metrics import queries as metrics
from grainhouse.plans.metrics import sql as metrics_sql
from grainhouse.plans.networks import queries as networks
from grainhouse.plans.networks import sql as networks_sql
from grainhouse.plans.profiles import queries as profiles
from grainhouse.plans.profiles import sql as profiles_sql
from grainhouse.plans.quality import queries as quality
from grainhouse.plans.quality import sql as quality_sql
from grainhouse.streaming import queries as streaming
from grainhouse.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    actors.actor_history_job: actors_sql.BOTH_HISTORIES,
    actors.actors_year_load: actors_sql.SNAPSHOT_OF_2020,
    actors.actors_backfill: actors_sql.ALL_SNAPSHOTS,
    actors.actors_history_backfill: actors_sql.HISTORY_AS_OF_2021,
    actors.actors_history_increment: actors_sql.INCREMENTAL_HISTORY,
    actors.actors_late_credit_repair: actors_sql.REPAIRED_ACTORS,
    actors.actors_films_unnested: actors_sql.FILM_POSITIONS,
    actors.credits_with_prior_version: actors_sql.CREDITS_WITH_PRIOR_RUN,
    actors.actor_class_transitions: actors_sql.CLASS_TRANSITIONS,
    actors.actor_career_summary: actors_sql.CAREER_SUMMARY,
    activity.user_activity_job: activity_sql.ACTIVITY_BITS,
    activity.users_cumulated_day_load: activity_sql.MONTH_END_SNAPSHOT,
    activity.users_cumulated_backfill: activity_sql.ALL_SNAPSHOTS,
    activity.users_cumulated_late_repair: activity_sql.REPAIRED_SNAPSHOT_ROWS,
    activity.activity_bitmap_completed_days: activity_sql.COMPLETED_DAY_BITS,
    activity.user_devices_cumulated: activity_sql.DEVICE_SNAPSHOT,
    activity.activity_days_histogram: activity_sql.ACTIVE_DAYS_HISTOGRAM,
    activity.activity_streaks: activity_sql.STREAKS,
    activity.active_users_daily: activity_sql.ACTIVE_USERS,
    activity.user_growth_accounting: activity_sql.GROWTH_ACCOUNTING,
    activity.retention_cohorts: activity_sql.RETENTION,
    metrics.site_metrics_job: metrics_sql.DAILY_TOTALS,
    metrics.array_metrics_day_upsert: metrics_sql.ARRAYS_THROUGH_JANUARY_2,
    metrics.array_metrics_backfill: metrics_sql.ALL_ARRAYS,
    metrics.array_metrics_late_repair: metrics_sql.REPAIRED_ARRAYS,
    metrics.array_length_histogram: metrics_sql.ARRAY_LENGTHS,
    metrics.array_metrics_month_sums: metrics_sql.MONTH_SUMS,
    metrics.array_metrics_user_days: metrics_sql.USER_DAYS,
    metrics.host_month_arrays: metrics_sql.HOST_ARRAYS,
    metrics.daily_hits_period_overwrite: metrics_sql.DAILY_HITS_AFTER_RERUN,
    metrics.event_properties_map: metrics_sql.PROPERTY_ENTRIES,
    metrics.additivity_check: metrics_sql.ADDITIVITY,
    games.game_fact_job: games_sql.GAME_FACTS,
    games.game_fact_increment: games_sql.INCREMENTAL_FACTS,
    games.player_seasons_nested: games_sql.NESTED_SEASONS,
    games.player_team_stints: games_sql.TEAM_STINTS,
    games.player_season_history: games_sql.SEASON_HISTORY,
    games.player_history_breaks: games_sql.HISTORY_DEFECTS,
    games.player_availability: games_sql.AVAILABILITY,
    games.fact_metric_rollups: games_sql.METRIC_ROLLUPS,
    games.box_score_reconciliation: games_sql.SCORE_RECONCILIATION,
    graph.game_graph_job: graph_sql.TYPE_COUNTS,
    graph.graph_game_vertices: graph_sql.GAME_VERTICES,
    graph.graph_team_vertices: graph_sql.TEAM_VERTICES,
    graph.graph_player_vertices: graph_sql.PLAYER_VERTICES,
    graph.graph_plays_in_edges: graph_sql.PLAYS_IN_EDGES,
    graph.graph_plays_on_edges: graph_sql.PLAYS_ON_EDGES,
    graph.graph_player_pair_edges: graph_sql.PLAYER_PAIR_EDGES,
    graph.graph_edges_season_merge: graph_sql.MERGED_PAIR_EDGES,
    graph.game_graph_increment: graph_sql.CHANGED_EDGES,
    graph.graph_inferred_vertices: graph_sql.INFERRED_VERTICES,
    graph.graph_vertex_counts: graph_sql.VERTEX_COUNTS,
    graph.graph_top_scorers: graph_sql.TOP_SCORERS,
    graph.graph_player_wins: graph_sql.WIN_RECORDS,
    graph.graph_dangling_edges: graph_sql.DANGLING_EDGES,
    networks.graph_top_partners: networks_sql.TOP_PARTNERS,
    networks.graph_degree_distribution: networks_sql.DEGREE_DISTRIBUTION,
    networks.teammate_components: networks_sql.TEAMMATE_COMPONENTS,
    networks.teammate_triangles: networks_sql.TEAMMATE_TRIANGLES,
    networks.teammate_suggestions: networks_sql.TEAMMATE_SUGGESTIONS,
    networks.costar_edges: networks_sql.COSTAR_EDGES,
    networks.costar_hops: networks_sql.COSTAR_HOPS,
    profiles.profile_scd0_birth_date: profiles_sql.FIRST_BIRTH_DATES,
    profiles.profile_scd1_merge: profiles_sql.MERGED_CURRENT_PROFILES,
    profiles.profile_scd2_history: profiles_sql.HISTORY_THROUGH_FEBRUARY,
    profiles.profile_history_late_merge: profiles_sql.MERGED_HISTORY,
    profiles.profile_scd3_channel: profiles_sql.ORIGINAL_AND_CURRENT,
    profiles.channel_users_daily: profiles_sql.CHANNEL_USERS,
    profiles.hits_with_profile_version: profiles_sql.HITS_WITH_VERSION,
    quality.check_primary_keys: quality_sql.KEY_VIOLATIONS,
    quality.check_enum_values: quality_sql.ENUM_VIOLATIONS,
    quality.game_details_repeat_report: quality_sql.DUPLICATE_LINES,
    quality.source_quality_report: quality_sql.CHECK_FAILURES,
    quality.late_arrival_profile: quality_sql.ARRIVAL_DELAYS,
    quality.conform_sources: quality_sql.CONFORMED_ROWS,
    marts.warehouse_reports: marts_sql.HEADLINE_FIGURES,
    marts.user_month_mart: marts_sql.USER_MONTHS,
    streaming.stream_users_cumulated: streaming_sql.DATE_LISTS,
    streaming.stream_array_metrics: streaming_sql.HIT_ARRAYS,
    streaming.stream_host_daily_users: streaming_sql.HOST_DAYS,
    streaming.stream_game_fact: streaming_sql.HEADLINE_FACTS,
    streaming.stream_profile_history: streaming_sql.PROFILE_VERSIONS,
    streaming.stream_costar_edges: streaming_sql.COSTAR_COUNTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, small_dir, awkward_dir, empty_dir, query):
    def compare(source_dir):
        assert_matches_sql(query(spark, source_dir), source_dir, EXPECTED_SQL[query])

    # Each input keeps only one core busy, so the three run side by side.
    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, [small_dir, awkward_dir, empty_dir]))
