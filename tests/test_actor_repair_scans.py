"""Check that a repair scans the large tables once and returns the rows stored after the repair."""

from datetime import date

import pytest

from grainhouse.operators.quality import DataQualityError
from grainhouse.plans.actors.jobs import (
    backfill_actors,
    backfill_model,
    repair_actors,
    run_credit_repair,
)
from grainhouse.plans.actors.model import ACTORS, IS_LATE_CREDIT
from grainhouse.plans.actors.sql import ALL_SNAPSHOTS, REPAIRED_ACTORS
from grainhouse.sources.raw import ACTOR_FILMS_FEED, read_table
from tests.support import assert_matches_sql, to_multiset, create_df, write_sources
from tests.volume import scanned, get_scan_paths


def make_credit(actorid, year, load_year, **extra_fields):
    """Build a synthetic film credit record."""
    return {
        "actorid": actorid,
        "year": year,
        "loaded_on": date(load_year, 6, 1),
        **extra_fields,
    }


def test_repair_handles_null_and_duplicate_credits_in_one_snapshot_scan(
    spark, warehouse, tmp_path, monkeypatch
):
    # Shrink the bitmap to force false positives: actors without late credits also pass the filter.
    monkeypatch.setattr("grainhouse.operators.sieve._WORD_NUMBER_BITS", 1)
    on_time_credits = [
        make_credit(str(actor), 2021, 2021, filmid=actor) for actor in range(80)
    ]
    late_credits = [
        make_credit(str(actor), 2020 + actor % 3, 2023) for actor in range(40, 90)
    ]
    source_dir = write_sources(
        tmp_path,
        {
            "actor_films_feed": [
                *on_time_credits,
                *late_credits,
                late_credits[0],
                make_credit("1", None, 2023),
            ]
        },
    )
    backfill_model(
        warehouse,
        read_table(spark, source_dir, ACTOR_FILMS_FEED).filter(
            f"NOT ({IS_LATE_CREDIT})"
        ),
        2022,
    )

    with scanned() as scan_paths:
        repaired = run_credit_repair(warehouse, source_dir, date.min, 2022)
    scan_paths += get_scan_paths(repaired)
    assert_matches_sql(repaired, source_dir, REPAIRED_ACTORS)
    full_rebuild_sql = (
        f"WITH actor_films AS (FROM actor_films_feed) FROM ({ALL_SNAPSHOTS})"
    )
    assert_matches_sql(warehouse.read(ACTORS), source_dir, full_rebuild_sql)
    assert sum("/actors/" in path for path in scan_paths) == 1
    assert sum("actor_films_feed" in path for path in scan_paths) == 2


def test_repair_rejects_null_actor_id_and_returns_published_rows_on_resume(
    spark, warehouse
):
    def run_repair(*late_credits):
        feed = create_df(
            spark, ACTOR_FILMS_FEED.schema, [existing_credit, *late_credits]
        )
        return repair_actors(
            warehouse.for_run("repair"), feed, feed.filter(IS_LATE_CREDIT), 2022
        )

    existing_credit = make_credit("a", 2022, 2022)
    backfill_actors(
        warehouse, create_df(spark, ACTOR_FILMS_FEED.schema, [existing_credit]), 2022
    )
    with pytest.raises(DataQualityError, match="repeated or null keys"):
        run_repair(make_credit(None, 2022, 2023))
    published_rows = to_multiset(run_repair(make_credit("a", 2022, 2023)))
    assert (
        to_multiset(
            run_repair(make_credit("a", 2022, 2023), make_credit("a", 2021, 2024))
        )
        == published_rows
        == to_multiset(warehouse.read(ACTORS))
    )
