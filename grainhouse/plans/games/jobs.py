"""Full and incremental load jobs for the ``fct_game_details`` table.

Incremental loads merge into the stored games and deduplicated box-score lines, and each step is idempotent.
The two load modes cannot be mixed, because a full load does not maintain that state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from grainhouse.operators.merge import compute_row_changes, upsert, upsert_greatest
from grainhouse.operators.sieve import (
    filter_candidates,
    mark_candidates,
    prefiltered_semi_join,
    split_candidates,
)
from grainhouse.operators.skew import skew_safe_semi_join
from grainhouse.plans.games import model, reports
from grainhouse.plans.games.model import (
    FCT_GAME_DETAILS,
    HAS_REQUIRED_IDS,
    DEDUPLICATED_LINES,
    KNOWN_GAMES,
    SEASON_HISTORY,
    GAME_DETAILS_REJECTS,
)
from grainhouse.plans.reporting import log_preview
from grainhouse.sources.raw import (
    GAME_DETAILS,
    GAME_DETAILS_FEED,
    GAMES,
    GAMES_FEED,
    read_feed_between,
    read_table,
)
from grainhouse.sources.scratch import materialize
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse

_GAME_KEY = ["game_id"]


def load_game_facts(warehouse: Warehouse, details: DataFrame, games: DataFrame) -> None:
    """Overwrite the fact table and quarantine lines with a null team or player ID."""
    if warehouse.is_loaded(DEDUPLICATED_LINES):
        raise ValueError(
            f"{FCT_GAME_DETAILS.name} is loaded by increments here, and cannot be replaced whole"
        )
    warehouse.overwrite(
        GAME_DETAILS_REJECTS,
        details.filter(f"NOT ({HAS_REQUIRED_IDS})"),
        step="set aside",
    )
    warehouse.overwrite(
        FCT_GAME_DETAILS,
        model.game_facts(model.build_fact_lines(details, games)),
        step="load",
    )


def merge_game_facts(
    warehouse: Warehouse, details: DataFrame, games: DataFrame, *, step: str
) -> DataFrame:
    """Merge new box-score lines and games into the fact table, regardless of arrival order.

    An incoming line replaces the stored line with the same key only if it ranks higher. Lines for unknown games
    remain pending in ``DEDUPLICATED_LINES`` and are released to the fact table when the game arrives.

    Returns:
        The fact key and ``change`` type of each line inserted, released or updated by this call.
    """
    _begin_increment(warehouse, details, step)
    incoming_lines = materialize(model.deduplicate_lines(details))
    stored_lines = _materialize_subset(
        warehouse,
        DEDUPLICATED_LINES,
        prefiltered_semi_join(
            warehouse.read(DEDUPLICATED_LINES), incoming_lines, DEDUPLICATED_LINES.key
        ),
    )
    update_candidates, new_lines = split_candidates(
        incoming_lines, stored_lines, DEDUPLICATED_LINES.key
    )
    merged_lines = upsert_greatest(
        stored_lines, update_candidates, DEDUPLICATED_LINES.key, model.DEDUP_ORDER
    )
    line_changes = _merge(
        warehouse, DEDUPLICATED_LINES, stored_lines, merged_lines, new_lines, step
    )

    # Write the games last, so a retry after an interruption still treats them as new and releases their pending lines.
    known_games = warehouse.read(KNOWN_GAMES)
    new_games = materialize(KNOWN_GAMES.bind(games).subtract(known_games))

    def filter_affected(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        # The prefilter passes the same few false positives for lines and facts, so those facts are rebuilt unchanged.
        df = mark_candidates(
            df,
            incoming_lines.select(*DEDUPLICATED_LINES.key).toDF(*key_cols),
            key_cols,
            "has_new_line",
        )
        df = mark_candidates(
            df,
            new_games.select(*_GAME_KEY).toDF(key_cols[0]),
            key_cols[:1],
            "has_new_game",
        )
        return df.filter("has_new_line OR has_new_game").drop(
            "has_new_line", "has_new_game"
        )

    facts, lines = (
        filter_affected(warehouse.read(table), table.key)
        for table in (FCT_GAME_DETAILS, DEDUPLICATED_LINES)
    )
    fact_changes = _rebuild_facts(
        warehouse, facts, lines, upsert(known_games, new_games, _GAME_KEY), step
    )
    warehouse.merge(
        KNOWN_GAMES,
        skew_safe_semi_join(known_games, new_games, _GAME_KEY),
        new_games,
        step=step,
    )
    return _classify_changes(line_changes, fact_changes)


def replace_games(
    warehouse: Warehouse,
    ids: DataFrame,
    details: DataFrame,
    games: DataFrame,
    *,
    step: str,
) -> None:
    """Replace the stored lines, games and facts for each ``game_id`` in ``ids`` using ``details`` and ``games``."""
    _begin_increment(warehouse, details, step)
    for table, df in (
        (DEDUPLICATED_LINES, model.deduplicate_lines(details)),
        (KNOWN_GAMES, games),
    ):
        warehouse.merge(
            table,
            prefiltered_semi_join(warehouse.read(table), ids, _GAME_KEY),
            df,
            step=step,
        )
    facts = prefiltered_semi_join(
        warehouse.read(FCT_GAME_DETAILS),
        ids.selectExpr("game_id AS dim_game_id"),
        ["dim_game_id"],
    )
    lines = filter_candidates(warehouse.read(DEDUPLICATED_LINES), ids, _GAME_KEY)
    _rebuild_facts(
        warehouse, facts, lines, skew_safe_semi_join(games, ids, _GAME_KEY), step
    )


def quarantine_rows(
    warehouse: Warehouse, table: Table, invalid_rows: DataFrame, *, step: str
) -> None:
    """Append invalid rows to a quarantine table, skipping as many copies of each row as it already contains."""
    warehouse.append(
        table, table.bind(invalid_rows).exceptAll(warehouse.read(table)), step=step
    )


def run_game_facts(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Load the fact table from the raw inputs, log a preview and return the stored rows."""
    details, games = (
        read_table(warehouse.spark, source_dir, table)
        for table in (GAME_DETAILS, GAMES)
    )
    load_game_facts(warehouse, details, games)
    facts = warehouse.read(FCT_GAME_DETAILS)
    log_preview(f"Preview of {FCT_GAME_DETAILS.name}", facts)
    return facts


def run_fact_increment(
    warehouse: Warehouse, source_dir: str, first: date, last: date
) -> DataFrame:
    """Merge the lines and games that landed from ``first`` through ``last`` into the fact table.

    Returns:
        The stored facts and pending lines, each with its ``change``: waiting (unknown game), inserted (new key),
        released (previously waiting), updated (replaced by a higher-ranked line) or kept.
    """
    key_cols = list(FCT_GAME_DETAILS.key)
    feeds = (
        read_feed_between(warehouse.spark, source_dir, feed, first, last)
        for feed in (GAME_DETAILS_FEED, GAMES_FEED)
    )
    changes = merge_game_facts(warehouse, *feeds, step=f"landed {first} to {last}")

    candidates, unchanged = split_candidates(
        warehouse.read(FCT_GAME_DETAILS), changes, key_cols
    )
    facts = unchanged.unionByName(
        candidates.join(changes, key_cols, "left"), allowMissingColumns=True
    ).fillna({"change": "kept"})
    lines = warehouse.read(DEDUPLICATED_LINES)
    missing_game_ids = (
        lines.select(*_GAME_KEY)
        .distinct()
        .join(warehouse.read(KNOWN_GAMES), _GAME_KEY, "left_anti")
    )
    pending = prefiltered_semi_join(lines, missing_game_ids, _GAME_KEY)
    null_game_cols = {
        name: lit(None) for name in KNOWN_GAMES.columns if name not in _GAME_KEY
    }
    pending = FCT_GAME_DETAILS.bind(
        model.game_facts(pending.withColumns(null_game_cols))
    )
    return facts.union(pending.withColumn("change", lit("waiting")))


def run_season_history(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Overwrite and return the SCD2 history of each player's primary team and starter status by season."""
    details, games = (
        read_table(warehouse.spark, source_dir, table)
        for table in (GAME_DETAILS, GAMES)
    )
    warehouse.overwrite(
        SEASON_HISTORY, reports.season_history(details, games), step="load"
    )
    return warehouse.read(SEASON_HISTORY)


def _begin_increment(warehouse: Warehouse, details: DataFrame, step: str) -> None:
    if warehouse.is_loaded(FCT_GAME_DETAILS) and not warehouse.is_loaded(
        DEDUPLICATED_LINES
    ):
        raise ValueError(
            f"{FCT_GAME_DETAILS.name} was loaded whole here, and cannot take increments"
        )
    quarantine_rows(
        warehouse,
        GAME_DETAILS_REJECTS,
        details.filter(f"NOT ({HAS_REQUIRED_IDS})"),
        step=step,
    )


def _rebuild_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    lines: DataFrame,
    games: DataFrame,
    step: str,
) -> DataFrame:
    """Replace the stored ``facts`` with facts built from ``lines`` joined to ``games``, and return the changes."""
    facts = _materialize_subset(warehouse, FCT_GAME_DETAILS, facts)
    update_candidates, new_facts = split_candidates(
        model.game_facts(lines.join(games, _GAME_KEY)), facts, FCT_GAME_DETAILS.key
    )
    return _merge(
        warehouse, FCT_GAME_DETAILS, facts, update_candidates, new_facts, step
    )


def _classify_changes(line_changes: DataFrame, fact_changes: DataFrame) -> DataFrame:
    key_cols = list(FCT_GAME_DETAILS.key)
    lines = line_changes.select(*DEDUPLICATED_LINES.key, "change").toDF(
        *key_cols, "change"
    )
    # A fact that moves between season partitions has both an insert and a delete, so it does not count as new.
    new_facts = (
        fact_changes.groupBy(*key_cols)
        .agg(expr("bool_and(change = 'inserted') AS is_new"))
        .filter("is_new")
    )
    change_expr = "CASE WHEN change = 'inserted' THEN change WHEN is_new THEN 'released' ELSE change END AS change"
    return lines.join(new_facts, key_cols, "full").selectExpr(*key_cols, change_expr)


def _materialize_subset(
    warehouse: Warehouse, table: Table, subset: DataFrame
) -> DataFrame:
    """Materialize a subset of a table's rows to avoid rescanning the table."""
    return (
        materialize(subset)
        if warehouse.is_loaded(table)
        else table.empty(warehouse.spark)
    )


def _merge(
    warehouse: Warehouse,
    table: Table,
    before: DataFrame,
    after: DataFrame,
    new_rows: DataFrame,
    step: str,
) -> DataFrame:
    """Replace ``before`` with ``after`` and insert ``new_rows``, which have new keys and need no comparison."""
    changes = compute_row_changes(
        table.bind(before), table.bind(after), table.placed_key
    )
    inserted = table.bind(new_rows).withColumn("change", lit("inserted"))
    return warehouse.merge_changes(table, changes.unionByName(inserted), step=step)
