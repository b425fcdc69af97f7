"""DuckDB SQL reference implementations of the data quality queries."""

from grainhouse.sources.raw import GAME_DETAILS

KEY_VIOLATIONS = """
    WITH keys AS (
        SELECT 'actor_films' AS table_name, [actorid, filmid::VARCHAR] AS parts FROM actor_films
        UNION ALL SELECT 'teams', [team_id]::VARCHAR[] FROM teams
        UNION ALL SELECT 'games', [game_id]::VARCHAR[] FROM games
        UNION ALL SELECT 'game_details', [game_id, team_id, player_id]::VARCHAR[] FROM game_details
        UNION ALL
        SELECT 'fct_game_details', [game_date_est::VARCHAR, team_id::VARCHAR, player_id::VARCHAR]
        FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details) JOIN games USING (game_id)
        WHERE team_id IS NOT NULL AND player_id IS NOT NULL)
    SELECT table_name, array_to_string([coalesce(part, 'NULL') FOR part IN parts], '|') AS key_text,
           count(*) AS row_count, list_count(parts) < len(parts) AS has_null
    FROM keys GROUP BY table_name, parts HAVING row_count > 1 OR has_null"""

ENUM_VIOLATIONS = """
    SELECT table_name, column_name, value, count(*) AS row_count
    FROM (SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS value
          FROM game_details WHERE start_position NOT IN ('F', 'C', 'G')
          UNION ALL
          SELECT 'user_profiles', 'notification_channel', notification_channel
          FROM user_profiles WHERE notification_channel NOT IN ('SMS', 'Email', 'Push')
          UNION ALL
          SELECT 'web_events', 'device_type', device_type
          FROM web_events WHERE device_type NOT IN ('phone', 'desktop', 'tablet', 'bot'))
    GROUP BY ALL"""

_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"""CASE WHEN count(DISTINCT ["{name}"]) > 1 THEN '{name}' END"""
    for name in GAME_DETAILS.columns
)

DUPLICATE_LINES = f"""
    SELECT game_id, team_id, player_id, count(*) AS row_count, count(DISTINCT line) AS versions,
           [name FOR name IN [{_DIFFERING_COLUMN_EXPRS}] IF name IS NOT NULL] AS differing_columns
    FROM game_details line WHERE team_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY game_id, team_id, player_id HAVING count(*) > 1"""

CHECK_FAILURES = """
    SELECT source, check_name, (CASE source WHEN 'film' THEN (SELECT count(*) FROM actor_films)
                                            WHEN 'game' THEN (SELECT count(*) FROM game_details)
                                            ELSE (SELECT count(*) FROM web_events) END) AS rows_checked, rows_failed
    FROM (VALUES
        ('film', 'year_missing', (SELECT count(*) - count(year) FROM actor_films)),
        ('film', 'rating_range', (SELECT count(*) FROM actor_films WHERE rating NOT BETWEEN 1 AND 10)),
        ('film', 'votes_negative', (SELECT count(*) FROM actor_films WHERE votes < 0)),
        ('game', 'points_sum', (SELECT count(*) FROM game_details WHERE pts <> 2 * fgm::BIGINT + fg3m + ftm)),
        ('game', 'rebounds_sum', (SELECT count(*) FROM game_details WHERE reb <> oreb::BIGINT + dreb)),
        ('game', 'shots_made', (SELECT count(*) FROM game_details WHERE fgm > fga)),
        ('web', 'user_missing', (SELECT count(*) - count(user_id) FROM web_events)),
        ('web', 'time_missing', (SELECT count(*) - count(event_time) FROM web_events)),
        ('web', 'late', (SELECT count(*) FROM web_events WHERE loaded_on > event_time::DATE))
    ) checks(source, check_name, rows_failed)"""

ARRIVAL_DELAYS = """
    SELECT DISTINCT table_name, days_late, count(*) OVER (PARTITION BY table_name, days_late) AS row_count,
           cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS share_arrived
    FROM (SELECT 'web_events' AS table_name, (loaded_on - event_time::DATE)::INT AS days_late FROM web_events
          UNION ALL SELECT 'user_profiles', (loaded_on - changed_at::DATE)::INT FROM user_profiles)
    WHERE days_late IS NOT NULL"""

CONFORMED_ROWS = """
    SELECT 'film' AS source, 'actor' AS entity_type, actorid AS entity_id, year, 'votes' AS metric_name,
           votes::BIGINT AS value,
           CASE WHEN year IS NULL THEN 'no_year' WHEN coalesce(votes, -1) < 0 THEN 'bad_value' END AS problem
    FROM actor_films
    UNION ALL
    SELECT 'game', 'player', player_id::VARCHAR, year(game_date_est)::INT, 'pts', pts,
           CASE WHEN player_id IS NULL THEN 'no_entity' WHEN game_date_est IS NULL THEN 'no_year' END
    FROM game_details LEFT JOIN games USING (game_id)
    UNION ALL
    SELECT 'web', 'user', user_id::VARCHAR, year(event_time)::INT, 'site_hits', 1,
           CASE WHEN event_time IS NULL THEN 'no_year' END
    FROM web_events"""
