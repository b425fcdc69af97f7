"""Append-only history of each game's lineup, used to update the graph incrementally.

Player-pair totals can only be corrected by retracting a game's previous contribution. Every load that changes
a game therefore appends its full new lineup under the next revision number and retains earlier revisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lead, lit

from grainhouse.operators.merge import compute_row_changes, upsert_greatest
from grainhouse.operators.sieve import (
    filter_candidates,
    prefiltered_anti_join,
    prefiltered_semi_join,
    split_candidates,
)
from grainhouse.operators.skew import skew_safe_semi_join, join_summary
from grainhouse.plans.games.jobs import quarantine_rows
from grainhouse.plans.games.model import DEDUP_ORDER
from grainhouse.plans.graph import model
from grainhouse.plans.graph.model import (
    APPEARANCE_COLUMNS,
    APPEARANCE_KEY,
    EDGES,
    GRAPH_REJECTS,
    LINEUPS,
)
from grainhouse.sources.scratch import materialize, materialize_measured
from grainhouse.sources.warehouse import Warehouse

_GAME_KEY = ["game_id"]
_REVISION_KEY = [*_GAME_KEY, "revision"]
_GRAPH_COLUMNS = (*APPEARANCE_KEY, *APPEARANCE_COLUMNS)


def get_latest_revision(warehouse: Warehouse) -> int:
    """Return the latest revision number, or 0 if there are no revisions."""
    return max(map(int, warehouse.partitions(LINEUPS)), default=0)


def append_revision(
    warehouse: Warehouse,
    details: DataFrame,
    *,
    step: str,
    replacing: DataFrame | None = None,
) -> None:
    """Append a revision for any games changed by the box-score lines in ``details``.

    An incoming line replaces a player's stored line only if it ranks higher in ``DEDUP_ORDER``. If ``replacing``
    is given, the incoming lines are instead treated as the full lineup of each ``game_id`` in it.
    """
    if warehouse.is_loaded(EDGES) and not warehouse.is_loaded(LINEUPS):
        raise ValueError(
            f"{EDGES.name} was loaded whole here, and cannot take increments"
        )
    quarantine_rows(
        warehouse, GRAPH_REJECTS, details.filter(isnull("player_id")), step=step
    )

    lines = model.appearances(details, columns=None)
    latest_revision = get_latest_revision(warehouse)
    if warehouse.is_loaded(LINEUPS):
        lines = _get_changed_lineups(
            warehouse.read(LINEUPS), latest_revision, materialize(lines), replacing
        )
    warehouse.append(
        LINEUPS, lines.withColumn("revision", lit(latest_revision + 1)), step=step
    )


@dataclass(frozen=True)
class Revisions:
    """Changes in the lineup history ``record`` after revision ``since``, through its latest revision ``newest``.

    Box-score lines include only the columns needed to build the graph.
    """

    record: DataFrame
    since: int
    newest: int | None = None

    @cached_property
    def before(self) -> DataFrame:
        """The box-score lines of the changed games as of revision ``since``."""
        if not self.since:
            return self.after.limit(0)
        is_applied = col("revision") <= self.since
        applied_lines = self.record.filter(is_applied & isnotnull("player_id"))
        newly_superseded = self._superseded.filter(
            is_applied & (col("successor") > self.since)
        )
        return materialize(
            prefiltered_semi_join(
                applied_lines, newly_superseded, _REVISION_KEY
            ).select(*_GRAPH_COLUMNS)
        )

    @cached_property
    def after(self) -> DataFrame:
        """The current box-score lines of the changed games."""
        if self.newest == self.since + 1:
            return self._later.filter(isnotnull("player_id")).select(*_GRAPH_COLUMNS)
        return materialize(
            _filter_latest_revision(self._later, self._superseded).select(
                *_GRAPH_COLUMNS
            )
        )

    @cached_property
    def only_adds(self) -> bool:
        """Whether the changes are insert-only, meaning no changed game has previous lines to retract."""
        return self.before.isEmpty()

    @property
    def players(self) -> DataFrame:
        """The IDs of the players in :attr:`before` or :attr:`after`."""
        return self.before.select("player_id").union(self.after.select("player_id"))

    @cached_property
    def careers(self) -> DataFrame:
        """All current lines for :attr:`players`. May include a few other players (prefilter false positives)."""
        if not self.since:
            return self.after
        current_lines = _filter_latest_revision(self.record, self._superseded).select(
            *_GRAPH_COLUMNS
        )
        return materialize(
            filter_candidates(current_lines, self.players, ["player_id"])
        )

    @cached_property
    def pair_gains(self) -> DataFrame:
        """Game and point deltas per player pair. After the initial load, ``withdrawn`` counts the retracted games."""
        return materialize(
            model.pair_gains(self.before, self.after)
            if self.since
            else model.player_pairs(self.after)
        )

    def lines_of(self, players: DataFrame) -> DataFrame:
        """Return current lines across all games for a subset of :attr:`players`, possibly with a few false positives."""
        return filter_candidates(self.careers, players, ["player_id"])

    @property
    def _later(self) -> DataFrame:
        return self.record.filter(col("revision") > self.since)

    @cached_property
    def _superseded(self) -> DataFrame:
        """The superseded revisions of each game, with the ``successor`` revision that replaced each one."""
        successor = lead("revision").over(
            Window.partitionBy(_GAME_KEY).orderBy("revision")
        )
        game_revisions = (
            self.record.select(*_REVISION_KEY)
            .distinct()
            .withColumn("successor", successor)
        )
        superseded, counts = materialize_measured(
            game_revisions.filter(isnotnull("successor")), found=count("*")
        )
        # If games were only inserted, limit(0) lets the optimizer prune the scans for their previous lines.
        return superseded if counts["found"] else superseded.limit(0)


def _get_changed_lineups(
    history: DataFrame, newest: int, lines: DataFrame, replacing: DataFrame | None
) -> DataFrame:
    """Return the full new lineup of each game changed by ``lines``."""
    stored = materialize(
        _get_stored_lines(history, newest, lines if replacing is None else replacing)
    )
    revised_lines, new_lines = split_candidates(lines, stored, _GAME_KEY)
    if replacing is None:
        revised_lines = materialize(
            upsert_greatest(stored, revised_lines, APPEARANCE_KEY, DEDUP_ORDER)
        )
    changed_games = (
        compute_row_changes(stored, revised_lines, APPEARANCE_KEY)
        .select(*_GAME_KEY)
        .distinct()
    )
    return new_lines.unionByName(
        join_summary(revised_lines, changed_games, _GAME_KEY, "right")
    )


def _get_stored_lines(history: DataFrame, newest: int, games: DataFrame) -> DataFrame:
    """Return the lines of each given game's latest revision, skipping the revision lookup if only one exists."""
    if newest > 1:
        latest_revisions = (
            filter_candidates(history, games, _GAME_KEY)
            .groupBy(*_GAME_KEY)
            .agg(F.max("revision").alias("revision"))
        )
        lines = prefiltered_semi_join(
            history,
            materialize(skew_safe_semi_join(latest_revisions, games, _GAME_KEY)),
            _REVISION_KEY,
        )
    else:
        lines = prefiltered_semi_join(history, games, _GAME_KEY)
    return lines.filter(isnotnull("player_id")).drop("revision")


def _filter_latest_revision(lines: DataFrame, superseded: DataFrame) -> DataFrame:
    """Keep the lines from each game's latest revision. Only lines from superseded revisions are shuffled."""
    return (
        prefiltered_anti_join(lines, superseded, _REVISION_KEY)
        .filter(isnotnull("player_id"))
        .drop("revision")
    )
