"""Incrementally merge new, late-arriving and corrected rows into the stored graph so that it matches a full rebuild.

Player pairs are generated only for changed games, only potentially affected edges are parsed, and only changed
edges are written. Each type is updated independently, and every step is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from grainhouse.operators.graph.model import (
    dangling_edges,
    to_edges,
    typed_edges,
    typed_vertices,
)
from grainhouse.operators.merge import compute_row_changes, union_all
from grainhouse.operators.quality import require_constraints, require_no_violations
from grainhouse.operators.sieve import filter_candidates
from grainhouse.operators.skew import skew_safe_semi_join
from grainhouse.plans.graph import model
from grainhouse.plans.graph.lineups import (
    Revisions,
    get_latest_revision,
    append_revision,
)
from grainhouse.plans.graph.model import (
    EDGE_TYPES,
    EDGES,
    INFERRED_PROPERTIES,
    LINEUPS,
    PAIR_KEY,
    PLAYER_PAIR,
    VERTICES,
)
from grainhouse.sources.raw import (
    GAME_DETAILS_FEED,
    GAMES_FEED,
    TEAMS,
    TEAMS_FEED,
    read_feed_between,
)
from grainhouse.sources.scratch import materialize, materialize_measured
from grainhouse.sources.warehouse import Warehouse

ALL_TYPES = (*model.VERTEX_TYPES, *EDGE_TYPES)


def run_graph_increment(
    warehouse: Warehouse,
    source_dir: str,
    first: date,
    last: date,
    types: Sequence[str] = ALL_TYPES,
    infer: bool = False,
) -> DataFrame:
    """Merge the rows that landed from ``first`` through ``last`` into the given vertex and edge types.

    With ``infer``, games and teams that have not arrived get placeholder vertices. Returns the changed edges.
    """
    if unknown_types := set(types) - set(ALL_TYPES):
        raise ValueError(f"unknown vertex or edge types: {sorted(unknown_types)}")
    feeds = (GAME_DETAILS_FEED, GAMES_FEED, TEAMS_FEED)
    details, games, teams = (
        read_feed_between(warehouse.spark, source_dir, feed, first, last)
        for feed in feeds
    )
    step = f"landed {first} to {last}"

    append_revision(warehouse, details, step=step)
    if model.GAME.type in types:
        replace_game_vertices(warehouse, games, games, step=step)
    if model.TEAM.type in types:
        _upsert_teams(warehouse, teams, step)
    changed_edges = apply_pending_revisions(warehouse, types)
    if infer:
        infer_vertices(warehouse, step=step)
    return changed_edges


def apply_pending_revisions(
    warehouse: Warehouse, types: Sequence[str] = ALL_TYPES
) -> DataFrame:
    """Update the lineup-derived types to the latest revision and return the changed edges with a ``change`` column.

    Each step name checkpoints the revision its type has reached and is published together with the rows.
    No revision is therefore applied twice, even across runs, and a skipped type catches up in a later run.
    """
    lineup_warehouse = warehouse.for_run(LINEUPS.name)
    latest_revision = get_latest_revision(warehouse)
    revisions_since = cache(
        partial(Revisions, warehouse.read(LINEUPS), newest=latest_revision)
    )
    changed_edges = [
        EDGES.empty(warehouse.spark).withColumn("change", lit(None).cast("string"))
    ]
    for type_name in (
        type_name for type_name in _CHANGE_HANDLERS if type_name in types
    ):
        table, compute_changes = _CHANGE_HANDLERS[type_name]
        steps = {
            f"{type_name} through revision {revision}": revision
            for revision in range(latest_revision + 1)
        }
        applied_revision = max(
            (
                steps[step]
                for step in lineup_warehouse.published_steps(table, list(steps))
            ),
            default=0,
        )
        if applied_revision < latest_revision:
            changes = compute_changes(
                type_name,
                warehouse.read(table, [type_name]),
                revisions_since(applied_revision),
            )
            changes = lineup_warehouse.merge_changes(
                table, changes, step=list(steps)[-1], partition=type_name
            )
            changed_edges += [changes] if table is EDGES else []
    return union_all(changed_edges)


def replace_game_vertices(
    warehouse: Warehouse, game_ids: DataFrame, games: DataFrame, *, step: str
) -> None:
    """Replace the vertices for ``game_ids`` with those built from ``games``."""
    stored = _filter_by_ids(
        warehouse.read(VERTICES, [model.GAME.type]),
        "identifier",
        game_ids.select("game_id"),
    )
    warehouse.merge(VERTICES, stored, model.game_vertices(games), step=f"games, {step}")


def infer_vertices(warehouse: Warehouse, *, step: str) -> None:
    """Maintain placeholders for exactly those games and teams that an edge references but that have no real vertex.

    Then validate that the stored graph has no dangling edges or duplicate vertex keys.
    """
    endpoints = warehouse.read(EDGES).selectExpr(
        "stack(2, subject_identifier, subject_type, false, object_identifier, object_type, true)"
        " AS (object_identifier, object_type, is_object)"
    )
    vertices = warehouse.read(VERTICES)
    endpoints = materialize(endpoints.distinct())
    is_inferred = col("properties") == INFERRED_PROPERTIES
    targets = endpoints.filter("is_object").filter(
        col("object_type") != model.PLAYER.type
    )
    unmatched = dangling_edges(targets, vertices.filter(~is_inferred))
    placeholders = unmatched.select(
        "object_identifier", "object_type", lit(INFERRED_PROPERTIES)
    ).toDF(*VERTICES.columns)
    warehouse.merge(
        VERTICES,
        vertices.filter(is_inferred),
        placeholders,
        step=f"placeholders, {step}",
    )

    vertices = warehouse.read(VERTICES)
    missing_vertices = dangling_edges(endpoints.drop("is_object"), vertices).toDF(
        *VERTICES.key
    )
    require_no_violations(missing_vertices, "edges point to missing vertices")
    require_constraints(vertices, VERTICES.name, VERTICES.key, VERTICES.enums)


def _upsert_teams(warehouse: Warehouse, teams: DataFrame, step: str) -> None:
    """Upsert team vertices by deduplicating stored and incoming rows together. All-null placeholders rank last."""
    stored = _filter_by_ids(
        warehouse.read(VERTICES, [model.TEAM.type]),
        "identifier",
        teams.select("team_id"),
    )
    column_mapping = {"identifier": "team_id", "year_founded": "yearfounded"}
    candidates = TEAMS.bind(
        typed_vertices(stored, model.TEAM).withColumnsRenamed(column_mapping)
    ).unionByName(teams)
    warehouse.merge(
        VERTICES, stored, model.team_vertices(candidates), step=f"teams, {step}"
    )


def _player_vertex_changes(
    _: str, stored: DataFrame, revisions: Revisions
) -> DataFrame:
    return _career_changes(
        stored, model.player_vertices(revisions.careers), VERTICES.key, revisions
    )


def _plays_in_edge_changes(
    _: str, stored: DataFrame, revisions: Revisions
) -> DataFrame:
    return compute_row_changes(
        model.plays_in_edges(revisions.before),
        model.plays_in_edges(revisions.after),
        EDGES.key,
    )


def _plays_on_edge_changes(
    _: str, stored: DataFrame, revisions: Revisions
) -> DataFrame:
    return _career_changes(
        stored, model.plays_on_edges(revisions.careers), EDGES.key, revisions
    )


def _career_changes(
    stored: DataFrame, rebuilt: DataFrame, key: Sequence[str], revisions: Revisions
) -> DataFrame:
    """Compute row changes for the players in revised games. The first column of ``key`` must identify the player."""
    if revisions.since:
        rebuilt = _filter_by_ids(rebuilt, key[0], revisions.players)
    return compute_row_changes(
        _filter_by_ids(stored, key[0], revisions.players), rebuilt, key
    )


def _pair_edge_changes(
    edge_type: str, stored: DataFrame, revisions: Revisions
) -> DataFrame:
    deltas = revisions.pair_gains.filter(col("edge_type") == edge_type)
    if revisions.since:
        endpoints = deltas.selectExpr(
            "string(subject_id) AS subject_identifier",
            "string(object_id) AS object_identifier",
        )
        totals = _apply_pair_deltas(
            filter_candidates(stored, endpoints, endpoints.columns), deltas, revisions
        )
        totals = totals.withColumn(
            "new", when(col("num_games") > 0, struct(*PLAYER_PAIR.properties))
        )
        change_type = (
            when(isnull("old"), "inserted")
            .when(isnull("new"), "deleted")
            .otherwise("updated")
        )
        changed_pairs = totals.filter("NOT old <=> new").withColumn(
            "shown", coalesce("new", "old")
        )
        changes = changed_pairs.select(
            *PAIR_KEY, "shown.*", change_type.alias("change")
        )
    else:
        changes = deltas.withColumn("change", lit("inserted"))
    return to_edges(changes, PLAYER_PAIR, "subject_id", "object_id", keep=["change"])


def _apply_pair_deltas(
    stored: DataFrame, deltas: DataFrame, revisions: Revisions
) -> DataFrame:
    """Return updated totals for each pair in ``deltas``, with previous totals in ``old``. Deleted pairs have 0 games."""
    join_keys = list(PAIR_KEY)
    metrics = PLAYER_PAIR.properties
    id_exprs = (
        f"bigint({endpoint}_identifier) AS {endpoint}_id"
        for endpoint in ("subject", "object")
    )
    old_totals = typed_edges(stored, PLAYER_PAIR).selectExpr(
        *id_exprs, "edge_type", f"struct({', '.join(metrics)}) AS old"
    )
    sum_exprs = (
        f"coalesce(old.{metric} + {metric}, old.{metric}, {metric}) AS {metric}"
        for metric in metrics
    )
    totals = deltas.join(old_totals, join_keys, "left").selectExpr(
        *join_keys, *sum_exprs, "withdrawn", "old"
    )
    if revisions.only_adds:
        return totals

    # After a retraction, a points total of 0 may really be NULL. Recompute those few pairs from scratch.
    is_ambiguous = expr(
        "(num_games > 0 AND withdrawn > 0 AND 0 IN (subject_points, object_points)) IS TRUE"
    )
    totals, counts = materialize_measured(totals, in_doubt=count_if(is_ambiguous))
    if not counts["in_doubt"]:
        return totals
    players = totals.filter(is_ambiguous).selectExpr(
        "explode(array(subject_id, object_id)) AS player_id"
    )
    recomputed = model.player_pairs(materialize(revisions.lines_of(players)))
    return totals.filter(~is_ambiguous).unionByName(
        recomputed.join(totals.filter(is_ambiguous).drop(*metrics), join_keys)
    )


def _filter_by_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose string ``id_column`` matches a numeric ID in the single-column DataFrame ``ids``."""
    return skew_safe_semi_join(
        df, ids.select(ids[0].cast("string").alias(id_column)), [id_column]
    )


# Maps each type to its table and the function that computes the changes to its stored rows.
_CHANGE_HANDLERS = {
    "player": (VERTICES, _player_vertex_changes),
    "plays_in": (EDGES, _plays_in_edge_changes),
    "plays_on": (EDGES, _plays_on_edge_changes),
    **dict.fromkeys(PLAYER_PAIR.types, (EDGES, _pair_edge_changes)),
}
