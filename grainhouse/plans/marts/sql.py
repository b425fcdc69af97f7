"""Independent DuckDB SQL reference implementations of the marts over the raw tables, using their default arguments."""

from grainhouse.plans.graph.sql import TOP_SCORERS

_HITS_CTE = """
    hits AS (
        SELECT user_id, event_time::DATE AS day FROM web_events
        WHERE user_id IS NOT NULL AND event_time < '2023-03-01')"""

HEADLINE_FIGURES = f"""
    WITH {_HITS_CTE}
    SELECT 'active_users' AS report, item,
           (SELECT count(DISTINCT user_id) FROM hits WHERE DATE '2023-01-31' - day BETWEEN 0 AND days - 1) AS value
    FROM (VALUES ('daily', 1), ('weekly', 7), ('monthly', 31)) windows(item, days)
    UNION ALL
    SELECT 'site_hits', date::VARCHAR, (SELECT count(*) FROM hits WHERE day = date)
    FROM (SELECT DATE '2023-01-01' + n::INT AS date FROM range(31) offsets(n))
    UNION ALL
    SELECT 'array_lengths', dayofmonth(last_day(day))::VARCHAR, count(DISTINCT (user_id, last_day(day)))
    FROM hits GROUP BY 2
    UNION ALL SELECT 'vertices', 'game', count(DISTINCT game_id) FROM games
    UNION ALL SELECT 'vertices', 'team', count(DISTINCT team_id) FROM teams
    UNION ALL SELECT 'vertices', 'player', count(DISTINCT player_id) FROM game_details
    UNION ALL SELECT 'top_scorers', player_name, max_points_in_game FROM ({TOP_SCORERS})"""

USER_MONTHS = f"""
    WITH {_HITS_CTE},
    months AS (
        SELECT user_id, unnest(generate_series(date_trunc('month', min(day)), DATE '2023-02-01', INTERVAL 1 MONTH))::DATE
                   AS month_start
        FROM hits GROUP BY user_id),
    activity AS (
        SELECT user_id, month_start, count(DISTINCT day) FILTER (day >= month_start)::INT AS days_active,
               count(*) FILTER (day >= month_start) AS hits, count(*) AS lifetime_hits,
               min(day) AS first_active, max(day) AS last_active
        FROM months JOIN hits USING (user_id) WHERE day <= last_day(month_start) GROUP BY user_id, month_start)
    SELECT DISTINCT ON (a.user_id, month_start) a.*, record_id IS NOT NULL AS has_profile,
           weight_kg, notification_channel
    FROM activity a LEFT JOIN user_profiles p ON p.user_id = a.user_id AND changed_at::DATE <= last_day(month_start)
    ORDER BY a.user_id, month_start, changed_at DESC, record_id DESC"""
