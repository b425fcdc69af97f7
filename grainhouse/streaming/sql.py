"""DuckDB batch queries that define the expected final output of each stream."""

from grainhouse.plans.games.sql import GAME_FACTS
from grainhouse.plans.metrics.sql import SITE_HIT_ARRAYS
from grainhouse.plans.networks.sql import COSTAR_EDGES
from grainhouse.plans.profiles.sql import OPEN_HISTORY

DATE_LISTS = """
    SELECT user_id::VARCHAR AS user_id, list_sort(list(DISTINCT event_time::DATE), 'DESC') AS dates_active,
           min(event_time)::DATE AS first_active, max(event_time)::DATE AS last_active
    FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id"""

HIT_ARRAYS = SITE_HIT_ARRAYS

HOST_DAYS = """
    SELECT event_time::DATE AS date, host, count(*) AS hits, count(DISTINCT user_id) AS users
    FROM (SELECT DISTINCT * EXCLUDE (loaded_on) FROM web_events)
    WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

HEADLINE_FACTS = f"""
    SELECT dim_game_id, dim_game_date, dim_season, dim_team_id, dim_player_id, dim_is_playing_at_home,
           m_pts, m_reb, m_ast
    FROM ({GAME_FACTS})"""

PROFILE_VERSIONS = OPEN_HISTORY

COSTAR_COUNTS = (
    f"SELECT subject_identifier, object_identifier, num_films FROM ({COSTAR_EDGES})"
)
