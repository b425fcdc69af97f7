"""Micro-batch loaders for the streaming tables. Each loader writes only the rows that change.

When running totals are deduplicated against a table of seen rows, the totals are committed first. If the
stream stops between the two writes, the replayed batch still treats its rows as new and completes the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from grainhouse.functions.dates import month_start
from grainhouse.functions.digests import digest
from grainhouse.operators.datelist import datelist_merge
from grainhouse.operators.merge import upsert_sums
from grainhouse.operators.metric_arrays import add_daily_values
from grainhouse.operators.pairs import generate_group_pairs
from grainhouse.operators.skew import skew_safe_semi_join
from grainhouse.plans.activity.model import user_activity, cast_ids_to_string
from grainhouse.plans.games.jobs import merge_game_facts
from grainhouse.plans.metrics.model import ARRAY_METRICS, SITE_HITS, daily_counts
from grainhouse.plans.profiles.jobs import merge_history
from grainhouse.plans.web import with_event_date
from grainhouse.sources.raw import WEB_EVENTS
from grainhouse.sources.scratch import (
    materialize,
    materialize_measured,
    materialize_partitions,
)
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse

_STEP = "micro-batch"

USER_DATE_LISTS = Table(
    "user_date_lists",
    {
        "user_id": "string",
        "dates_active": "array<date>",
        "first_active": "date",
        "last_active": "date",
    },
    key=("user_id",),
)

# Deduplication key: rows that match on these columns are repeated deliveries of the same hit.
_HIT_COLUMNS = [name for name in WEB_EVENTS.columns if name != "loaded_on"]

SEEN_HITS = Table(
    "seen_hits",
    {
        "date": "date",
        "host": "string",
        "user_id": "bigint",
        "digest_0": "bigint",
        "digest_1": "bigint",
    },
    partition_by="date",
)

HOST_DAILY_USERS = Table(
    "host_daily_users",
    {"date": "date", "host": "string", "hits": "bigint", "users": "bigint"},
    key=("date", "host"),
    sort_by=("date",),
)

SEEN_CREDITS = Table(
    "seen_credits", {"filmid": "bigint", "actorid": "string"}, sort_by=("filmid",)
)

COSTAR_EDGES = Table(
    "costar_edges",
    {
        "subject_identifier": "string",
        "object_identifier": "string",
        "num_films": "bigint",
    },
    key=("subject_identifier", "object_identifier"),
)


def load_date_lists(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge the batch's activity dates into each user's sorted date list."""
    activity = materialize(cast_ids_to_string(user_activity(events).distinct()))
    existing = skew_safe_semi_join(
        warehouse.read(USER_DATE_LISTS), activity, USER_DATE_LISTS.key
    )
    merged = datelist_merge(existing, activity, "user_id").selectExpr(
        "user_id",
        "dates_active",
        "array_min(dates_active) AS first_active",
        "array_max(dates_active) AS last_active",
    )
    warehouse.merge(USER_DATE_LISTS, existing, merged, step=_STEP)


def load_hit_arrays(warehouse: Warehouse, events: DataFrame) -> None:
    """Add the batch's hit counts to each user's monthly arrays, reading only the affected partitions."""
    daily_hits, months = materialize_partitions(
        daily_counts(events, SITE_HITS), month_start("date")
    )
    affected_keys = daily_hits.select("user_id", month_start("date"))
    existing = skew_safe_semi_join(
        warehouse.read(ARRAY_METRICS, months), affected_keys, affected_keys.columns
    )
    warehouse.merge(
        ARRAY_METRICS,
        existing,
        add_daily_values(existing, daily_hits, ["user_id"], SITE_HITS),
        step=_STEP,
    )


def load_host_days(warehouse: Warehouse, events: DataFrame) -> None:
    """Increment each host's daily counts with the hits and users not already seen for that host and date."""
    hashed_events = (
        with_event_date(events)
        .filter(isnotnull("host"))
        .select("*", *digest(_HIT_COLUMNS))
    )
    incoming, dates = materialize_partitions(SEEN_HITS.bind(hashed_events), "date")

    # Join on a hash so that null user IDs match too. Collisions only read extra seen hits, which are not counted.
    visitor_key = xxhash64("date", "host", "user_id").alias("visitor")
    seen = skew_safe_semi_join(
        warehouse.read(SEEN_HITS, dates).select("*", visitor_key),
        incoming.select(visitor_key),
        ["visitor"],
    )
    hits = materialize(_flag_new_rows(incoming, seen.drop("visitor")))

    key_columns = HOST_DAILY_USERS.key
    visitors = hits.groupBy(*key_columns, "user_id").agg(
        count_if("is_new").alias("hits"),
        when(bool_and("is_new"), col("user_id")).alias("new_user"),
    )
    increments = visitors.groupBy(*key_columns).agg(
        F.sum("hits").alias("hits"), count("new_user").alias("users")
    )
    existing = warehouse.read(HOST_DAILY_USERS).filter(col("date").isin(dates))
    warehouse.merge(
        HOST_DAILY_USERS,
        existing,
        upsert_sums(existing, increments, key_columns),
        step=_STEP,
    )
    warehouse.append(
        SEEN_HITS, hits.filter("is_new").hint("rebalance", "date"), step=_STEP
    )


def load_game_facts(warehouse: Warehouse, details: DataFrame, games: DataFrame) -> None:
    """Upsert box-score rows into the fact table, deferring unmatched rows until a batch finds their game."""
    merge_game_facts(warehouse, details, games, step=_STEP)


def load_profile_history(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Merge the batch's records into the SCD Type 2 history, leaving the latest versions open-ended."""
    merge_history(warehouse, profiles, step=_STEP)


def load_costar_edges(warehouse: Warehouse, credits: DataFrame) -> None:
    """Pair each new credit with the rest of its film's known cast and increment the co-star edge counts."""
    valid_credits = credits.filter(isnotnull("filmid")).select(*SEEN_CREDITS.columns)
    incoming, id_bounds = materialize_measured(
        valid_credits, least=F.min("filmid"), greatest=F.max("filmid")
    )
    # Files are sorted by filmid, so the range filter lets the scan skip much older and newer films.
    seen_in_range = warehouse.read(SEEN_CREDITS).filter(
        col("filmid").between(id_bounds["least"], id_bounds["greatest"])
    )
    seen = skew_safe_semi_join(seen_in_range, incoming, ["filmid"])
    film_credits = materialize(_flag_new_rows(incoming, seen))

    pairs = generate_group_pairs(film_credits, "filmid", "actorid", involving="is_new")
    edge_key = greatest("a_actorid", "b_actorid"), least("a_actorid", "b_actorid")
    increments = materialize(
        pairs.groupBy(*edge_key).count().toDF(*COSTAR_EDGES.columns)
    )
    existing = warehouse.read(COSTAR_EDGES).join(
        increments, list(COSTAR_EDGES.key), "left_semi"
    )
    warehouse.merge(
        COSTAR_EDGES,
        existing,
        upsert_sums(existing, increments, COSTAR_EDGES.key),
        step=_STEP,
    )
    warehouse.append(SEEN_CREDITS, film_credits.filter("is_new"), step=_STEP)


def _flag_new_rows(incoming: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the deduplicated union of both inputs, with ``is_new`` true for rows that are not in ``seen``."""
    combined = incoming.withColumn("is_new", lit(True)).unionByName(
        seen.withColumn("is_new", lit(False))
    )
    return combined.groupBy(*incoming.columns).agg(bool_and("is_new").alias("is_new"))
