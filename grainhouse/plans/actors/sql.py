"""Independent DuckDB SQL reference implementations of the actor queries, using their default arguments."""


def _states_cte(as_of_year: int) -> str:
    return f"""
    rated AS (
        SELECT actorid, year,
               CASE WHEN sum(rating - 8) > 0 THEN 'star'
                    WHEN sum(rating - 7) > 0 THEN 'good'
                    WHEN sum(rating - 6) > 0 THEN 'average'
                    WHEN count(rating) > 0 THEN 'bad' END AS class
        FROM actor_films WHERE year IS NOT NULL GROUP BY ALL),
    known AS (
        SELECT actorid, unnest(range(min(year), {as_of_year} + 1))::INT AS current_year FROM rated GROUP BY actorid),
    states AS (
        SELECT k.actorid, current_year, max(r.year) = current_year AS is_active,
               arg_max(class, r.year) FILTER (class IS NOT NULL) AS quality_class
        FROM known k JOIN rated r ON r.actorid = k.actorid AND r.year <= current_year
        GROUP BY k.actorid, current_year)"""


def _snapshots_sql(as_of_year: int) -> str:
    return f"""
    WITH {_states_cte(as_of_year)}
    SELECT s.actorid,
           first(actor ORDER BY year, actor DESC) FILTER (actor IS NOT NULL) AS actor,
           list(struct_pack(film, votes, rating, filmid)
                ORDER BY year, filmid NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST) AS films,
           quality_class, is_active, current_year
    FROM states s JOIN actor_films f ON f.actorid = s.actorid AND f.year <= current_year
    GROUP BY s.actorid, quality_class, is_active, current_year"""


def _history_sql(as_of_year: int) -> str:
    return f"""
    WITH {_states_cte(as_of_year)}
    SELECT actorid, is_active, quality_class, {as_of_year} AS snapshot_year, current_year AS start_year,
           coalesce(lead(current_year) OVER (PARTITION BY actorid ORDER BY current_year) - 1, {as_of_year}) AS end_year
    FROM states s
    WHERE NOT EXISTS (
        SELECT 1 FROM states p
        WHERE p.actorid = s.actorid AND p.current_year = s.current_year - 1
          AND p.is_active = s.is_active AND p.quality_class IS NOT DISTINCT FROM s.quality_class)"""


ALL_SNAPSHOTS = _snapshots_sql(2022)

SNAPSHOT_OF_2020 = f"SELECT * FROM ({_snapshots_sql(2020)}) WHERE current_year = 2020"

HISTORY_AS_OF_2021 = _history_sql(2021)

BOTH_HISTORIES = f"({_history_sql(2021)}) UNION ALL ({_history_sql(2022)})"

INCREMENTAL_HISTORY = f"""
    SELECT *, CASE WHEN end_year < 2022 THEN 'closed'
                   WHEN start_year < 2022 THEN 'unchanged'
                   WHEN count(*) OVER (PARTITION BY actorid) = 1 THEN 'new'
                   ELSE 'changed' END AS change
    FROM ({_history_sql(2022)})"""

FILM_POSITIONS = """
    SELECT actorid,
           row_number() OVER (PARTITION BY actorid ORDER BY year, filmid NULLS FIRST, film NULLS FIRST,
                              votes NULLS FIRST, rating NULLS FIRST)::INT AS position,
           count(*) OVER (PARTITION BY actorid)::INT AS film_count,
           film, votes, rating, filmid
    FROM actor_films WHERE year <= 2022"""

CREDITS_WITH_PRIOR_RUN = f"""
    SELECT f.actorid, filmid, year, rating, is_active, quality_class, start_year, end_year
    FROM actor_films f
    LEFT JOIN ({_history_sql(2022)}) h ON h.actorid = f.actorid AND year - 1 BETWEEN start_year AND end_year"""

CLASS_TRANSITIONS = f"""
    WITH {_states_cte(2022)}
    SELECT s.current_year AS year,
           CASE WHEN p.actorid IS NULL THEN 'new' ELSE coalesce(p.quality_class, 'unrated') END AS from_class,
           coalesce(s.quality_class, 'unrated') AS to_class,
           count(*) AS actors, count(*) FILTER (s.is_active) AS active_actors
    FROM states s LEFT JOIN states p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
    GROUP BY ALL"""

CAREER_SUMMARY = f"""
    WITH {_states_cte(2022)}
    SELECT s.actorid, min(s.current_year) AS first_year,
           max(s.current_year) FILTER (s.is_active) AS last_active_year,
           count(*) FILTER (s.is_active)::INT AS active_years,
           count(*) FILTER (s.is_active AND NOT p.is_active)::INT AS comebacks,
           count(*) FILTER (s.quality_class = 'star')::INT AS star_years,
           max(s.quality_class) FILTER (s.current_year = 2022) AS current_class
    FROM states s LEFT JOIN states p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
    GROUP BY s.actorid"""

REPAIRED_ACTORS = f"""
    WITH actor_films AS (FROM actor_films_feed),
    late AS (FROM actor_films_feed WHERE year <= 2022 AND year(loaded_on) > year)
    SELECT s.*, (SELECT count(*)::INT FROM late l WHERE l.actorid = s.actorid AND year <= current_year) AS added_films,
           start_year, end_year
    FROM ({_snapshots_sql(2022)}) s
    JOIN ({_history_sql(2022)}) h ON h.actorid = s.actorid AND current_year BETWEEN start_year AND end_year
    WHERE s.actorid IN (SELECT actorid FROM late)"""
