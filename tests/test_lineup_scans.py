"""Test that incremental loads resolve each game's correct revision with few scans of the lineups table."""

from grainhouse.plans.graph.lineups import Revisions, append_revision
from grainhouse.plans.graph.model import LINEUPS
from grainhouse.sources.raw import GAME_DETAILS
from tests.support import to_multiset, create_df
from tests.volume import scanned, get_scan_paths

BOX_SCORE_COLUMNS = ("game_id", "player_id", "pts")
# Game 1 is revised twice, 2 is cleared and repopulated, 3 is unchanged, 4 skips a revision and 5 is new.
LINEUP_HISTORY = {
    1: [(1, 1, 1), (1, 2, None), (2, 1, 2), (3, 1, 3), (4, 2, 4), (None, 1, 5)],
    2: [(1, 1, 6), (1, 2, None), (2, None, None), (None, 1, 7)],
    3: [(1, 1, 8), (1, 2, None), (2, 2, 9), (4, 2, 10), (5, 1, 11)],
}


def write_lineup_history(warehouse):
    rows = [
        dict(zip(BOX_SCORE_COLUMNS, record), revision=revision)
        for revision, records in LINEUP_HISTORY.items()
        for record in records
    ]
    warehouse.append(
        LINEUPS, create_df(warehouse.spark, LINEUPS.schema, rows), step="all"
    )


def test_superseded_lineup_lookup_is_reused_by_derived_dataframes(warehouse):
    write_lineup_history(warehouse)
    revisions = Revisions(warehouse.read(LINEUPS), since=2, newest=3)
    with scanned() as paths:
        before_df = revisions.before
        careers_df = revisions.careers
        recomputed_df = revisions.lines_of(revisions.before)
    assert to_multiset(before_df.select(*BOX_SCORE_COLUMNS)) == to_multiset(
        [(1, 1, 6), (1, 2, None), (4, 2, 4)]
    )
    current_rows = to_multiset(
        [*LINEUP_HISTORY[3], (3, 1, 3), (None, 1, 5), (None, 1, 7)]
    )
    assert (
        to_multiset(careers_df.select(*BOX_SCORE_COLUMNS))
        == to_multiset(recomputed_df.select(*BOX_SCORE_COLUMNS))
        == current_rows
    )
    assert (
        sum("/lineups/" in path for path in paths + get_scan_paths(recomputed_df)) <= 5
    )


def test_multi_revision_catch_up_retracts_previously_applied_rows(warehouse):
    write_lineup_history(warehouse)
    revisions = Revisions(warehouse.read(LINEUPS), since=1, newest=3)
    assert to_multiset(revisions.before.select(*BOX_SCORE_COLUMNS)) == to_multiset(
        [(1, 1, 1), (1, 2, None), (2, 1, 2), (4, 2, 4)]
    )
    assert to_multiset(revisions.after.select(*BOX_SCORE_COLUMNS)) == to_multiset(
        [*LINEUP_HISTORY[3], (None, 1, 7)]
    )


def test_duplicate_and_null_rows_are_ranked_against_latest_revision_in_two_scans(
    spark, warehouse
):
    write_lineup_history(warehouse)
    incoming_rows = [
        (1, 2, 0),
        (1, 2, 0),
        (1, None, 1),
        (3, 1, None),
        (4, 2, 7),
        (None, 2, 1),
    ]
    with scanned() as paths:
        append_revision(
            warehouse,
            create_df(
                spark,
                GAME_DETAILS.schema,
                [dict(zip(BOX_SCORE_COLUMNS, row)) for row in incoming_rows],
            ),
            step="late",
        )
    assert to_multiset(
        warehouse.read(LINEUPS, [4]).select(*BOX_SCORE_COLUMNS)
    ) == to_multiset([(1, 1, 8), (1, 2, 0), (None, 2, 1)])
    assert sum("/lineups/" in path for path in paths) <= 2
