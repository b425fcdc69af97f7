"""Tests for cumulative and slowly changing dimensions."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, trunc

from grainhouse.operators.cumulative import (
    cumulate_backfill,
    cumulate_step,
    nest_history,
    unnest_history,
)
from grainhouse.operators.runs import collapse_runs
from grainhouse.operators.scd import (
    SCD2Spec,
    scd2_backfill,
    check_scd2_history,
    scd2_from_changes,
    scd2_lookup,
    scd2_step,
)
from grainhouse.plans.actors.model import CAREERS, build_actor_history
from grainhouse.sources.raw import ACTOR_FILMS
from tests.support import to_multiset, create_df

SCD_SPEC = SCD2Spec(keys=["key"], tracked=["state"], start="first", end="last")

RATINGS = [
    ("a1", 2019, "8.5"),
    ("a1", 2019, "7.5"),
    ("a1", 2021, "9.0"),
    ("a1", 2022, "8.1"),
    ("a2", 2020, "6.0"),
    ("a2", 2021, None),
    ("a3", 2022, "7.0"),
    ("a4", 2021, None),
    ("a4", 2022, None),
]
CREDITS = [
    {
        "actorid": actor,
        "year": year,
        "rating": rating and Decimal(rating),
        "filmid": filmid,
    }
    for filmid, (actor, year, rating) in enumerate(RATINGS, start=1)
]

states_by_key_and_period = st.dictionaries(
    st.tuples(st.integers(0, 7), st.integers(1, 6)),
    st.sampled_from([None, "x", "y"]),
    min_size=25,
)


def test_snapshots_carry_forward_films_and_quality_class(spark):
    snapshots = cumulate_backfill(
        create_df(spark, ACTOR_FILMS.schema, CREDITS), CAREERS, 2022
    )
    assert to_multiset(
        snapshots.select(
            "actorid", "current_year", "films.filmid", "quality_class", "is_active"
        )
    ) == to_multiset(
        [
            ("a1", 2019, [1, 2], "good", True),
            ("a1", 2020, [1, 2], "good", False),
            ("a1", 2021, [1, 2, 3], "star", True),
            ("a1", 2022, [1, 2, 3, 4], "star", True),
            ("a2", 2020, [5], "bad", True),
            ("a2", 2021, [5, 6], "bad", True),
            ("a2", 2022, [5, 6], "bad", False),
            ("a3", 2022, [7], "average", True),
            ("a4", 2021, [8], None, True),
            ("a4", 2022, [8, 9], None, True),
        ]
    )
    assert to_multiset(build_actor_history(snapshots)) == to_multiset(
        [
            ("a1", True, "good", 2019, 2019),
            ("a1", False, "good", 2020, 2020),
            ("a1", True, "star", 2021, 2022),
            ("a2", True, "bad", 2020, 2021),
            ("a2", False, "bad", 2022, 2022),
            ("a3", True, "average", 2022, 2022),
            ("a4", True, None, 2021, 2022),
        ]
    )


@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "actorid": st.sampled_from("abcdefgh"),
                "actor": st.sampled_from([None, "Al", "Bo"]),
                "year": st.none() | st.integers(2019, 2023),
                "rating": st.none() | st.decimals(5, 9, places=1),
                "filmid": st.none() | st.integers(0, 3),
            }
        ),
        min_size=15,
    )
)
def test_incremental_cumulative_load_matches_backfill(spark, rows):
    credits = create_df(spark, ACTOR_FILMS.schema, rows)
    incremental_result = cumulate_step(
        cumulate_backfill(credits, CAREERS, 2021, first=2021), credits, CAREERS, 2022
    )
    assert to_multiset(incremental_result) == to_multiset(
        cumulate_backfill(credits, CAREERS, 2022).filter("current_year = 2022")
    )


@given(states_by_key_and_period)
def test_scd2_versions_reproduce_snapshots_and_are_fully_merged(spark, states):
    snapshots = [(key, period, state) for (key, period), state in states.items()]
    versions = scd2_backfill(
        create_df(spark, "key int, period int, state string", snapshots),
        SCD_SPEC,
        "period",
    ).collect()
    expanded = [
        (version.key, period, version.state)
        for version in versions
        for period in range(version.first, version.last + 1)
    ]
    assert Counter(expanded) == Counter(snapshots)
    assert all(
        states.get((version.key, version.last + 1), "absent") != version.state
        for version in versions
    )


@given(states_by_key_and_period)
def test_incremental_scd2_load_matches_backfill_with_gaps_and_nulls(spark, states):
    snapshots = create_df(
        spark,
        "key int, period int, state string",
        [(*key_and_period, state) for key_and_period, state in states.items()],
    )
    history = scd2_backfill(snapshots.filter("period < 6"), SCD_SPEC, "period")
    incremental_result = scd2_step(history, snapshots.filter("period = 6"), SCD_SPEC, 6)
    assert to_multiset(incremental_result.drop("change")) == to_multiset(
        scd2_backfill(snapshots, SCD_SPEC, "period")
    )


def test_scd2_skips_no_op_updates_and_lookup_preserves_all_facts(spark):
    dates = {day: date(2023, 1, day) for day in range(1, 10)}
    updates = [
        (1, dates[2], "a"),
        (1, dates[3], "a"),
        (1, dates[5], None),
        (1, dates[6], None),
        (1, dates[7], "a"),
    ]
    versions = scd2_from_changes(
        create_df(spark, "key int, day date, state string", updates), SCD_SPEC, "day"
    )
    assert to_multiset(versions) == to_multiset(
        [
            (1, "a", dates[2], dates[4]),
            (1, None, dates[5], dates[6]),
            (1, "a", dates[7], None),
        ]
    )

    facts = [
        (1, dates[1]),
        (1, dates[4]),
        (1, dates[4]),
        (1, dates[9]),
        (1, None),
        (2, dates[4]),
        (None, dates[4]),
    ]
    enriched_facts = scd2_lookup(
        create_df(spark, "key int, day date", facts), versions, SCD_SPEC, col("day")
    )
    expected_starts = [None, dates[2], dates[2], dates[7], None, None, None]
    assert to_multiset(enriched_facts.select("key", "day", "first")) == to_multiset(
        [(*fact, start) for fact, start in zip(facts, expected_starts)]
    )


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(0, 150)),
        st.sampled_from([None, "x", "x", "x"]),
        min_size=30,
    )
)
def test_runs_are_merged_across_block_boundaries(spark, states):
    facts = sorted(
        (key, date(2023, 1, 1) + timedelta(offset), state)
        for (key, offset), state in states.items()
    )
    expected, run_counts = [], Counter()
    for (key, state), run in groupby(facts, lambda fact: (fact[0], fact[2])):
        days = [fact[1] for fact in run]
        run_counts[key] += 1
        expected.append((key, run_counts[key], state, days[0], days[-1], len(days)))
    facts_df = create_df(spark, "key int, day date, state string", facts)
    assert to_multiset(
        collapse_runs(facts_df, SCD_SPEC, ["day"], trunc("day", "month"))
    ) == to_multiset(expected)


def test_scd2_history_check_flags_only_invalid_versions(spark):
    expected = [
        (1, "a", 1, 2, None),
        (1, None, 3, 3, None),
        (1, None, 4, 5, "no_change"),
        (1, "b", 5, 6, "overlap"),
        (1, "a", 8, None, "gap"),
        (1, "b", 9, 9, "overlap"),
        (2, "a", 3, 2, "inverted"),
    ]
    history = create_df(
        spark,
        "key int, state string, first int, last int",
        [row[:4] for row in expected],
    )
    assert to_multiset(check_scd2_history(history, SCD_SPEC)) == to_multiset(expected)


def test_history_unnests_in_chronological_order(spark):
    flat = create_df(
        spark,
        "key int, season int, pts int",
        [(1, 2021, None), (1, 2019, 5), (2, 2020, 1)],
    )
    nested = nest_history(flat, ["key"], "season", ["pts"], into="seasons")
    assert to_multiset(unnest_history(nested, "seasons")) == to_multiset(
        [(1, 1, 2019, 5), (1, 2, 2021, None), (2, 1, 2020, 1)]
    )
