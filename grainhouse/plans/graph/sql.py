"""Independent DuckDB SQL reference implementations of the graph queries, using their default arguments."""

from grainhouse.plans.games.sql import (
    DEDUP_ORDER_BY,
    FIRST_LOAD,
    LAST_LOAD,
    as_of_load_date,
)

# Deduplicate to one row per game and player, then self-join to get every ordered player pair within a game.
LINES_AND_PAIRS_CTE = f"""
    lines AS (
        SELECT DISTINCT ON (game_id, player_id) * FROM game_details
        WHERE player_id IS NOT NULL ORDER BY game_id, player_id, {DEDUP_ORDER_BY}),
    meetings AS (
        SELECT game_id, own.player_id, other.player_id AS partner_id, own.pts, other.pts AS partner_pts,
               if(own.team_abbreviation = other.team_abbreviation, 'shares_team', 'plays_against') AS edge_type
        FROM lines own JOIN lines other USING (game_id) WHERE own.player_id <> other.player_id)"""

GAME_VERTICES = """
    SELECT game_id::VARCHAR AS identifier, 'game' AS type, pts_home, pts_away,
           if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team
    FROM games"""

TEAM_VERTICES = """
    SELECT DISTINCT ON (team_id) team_id::VARCHAR AS identifier, 'team' AS type,
           abbreviation, nickname, city, arena, yearfounded AS year_founded
    FROM teams
    ORDER BY team_id, abbreviation DESC NULLS LAST, nickname DESC NULLS LAST, city DESC NULLS LAST,
             arena DESC NULLS LAST, yearfounded DESC NULLS LAST"""

PLAYER_VERTICES = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id::VARCHAR AS identifier, 'player' AS type, max(player_name) AS player_name,
           count(*) AS number_of_games, sum(pts)::BIGINT AS total_points,
           list_sort(list(DISTINCT team_id), 'ASC', 'NULLS LAST') AS teams
    FROM lines GROUP BY player_id"""

PLAYS_IN_EDGES = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
           start_position, pts, team_id, team_abbreviation
    FROM lines"""

PLAYS_ON_EDGES = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type, count(*) AS num_games
    FROM lines WHERE team_id IS NOT NULL GROUP BY player_id, team_id"""

PLAYER_PAIR_EDGES = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           partner_id::VARCHAR AS object_identifier, 'player' AS object_type, edge_type,
           count(*) AS num_games, sum(pts)::BIGINT AS subject_points, sum(partner_pts)::BIGINT AS object_points
    FROM meetings WHERE player_id > partner_id GROUP BY player_id, partner_id, edge_type"""

MERGED_PAIR_EDGES = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, partner_id::VARCHAR AS object_identifier, edge_type,
           count(*) AS num_games, sum(pts)::BIGINT AS subject_points, sum(partner_pts)::BIGINT AS object_points,
           CASE count(*) FILTER (season = 2022) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
               AS change
    FROM meetings LEFT JOIN games USING (game_id)
    WHERE player_id > partner_id GROUP BY player_id, partner_id, edge_type"""

TYPE_COUNTS = f"""
    SELECT table_name, type, count(*) AS row_count
    FROM (SELECT 'vertices' AS table_name, type FROM ({GAME_VERTICES})
          UNION ALL SELECT 'vertices', type FROM ({TEAM_VERTICES})
          UNION ALL SELECT 'vertices', type FROM ({PLAYER_VERTICES})
          UNION ALL SELECT 'edges', edge_type FROM ({PLAYS_IN_EDGES})
          UNION ALL SELECT 'edges', edge_type FROM ({PLAYER_PAIR_EDGES}))
    GROUP BY ALL"""

VERTEX_COUNTS = (
    f"SELECT type, row_count FROM ({TYPE_COUNTS}) WHERE table_name = 'vertices'"
)

TOP_SCORERS = f"""
    WITH {LINES_AND_PAIRS_CTE},
    players AS (SELECT max(player_name) AS player_name, max(pts) AS best FROM lines GROUP BY player_id)
    SELECT row_number() OVER (ORDER BY max(best) DESC NULLS LAST, player_name NULLS LAST)::INT AS place,
           player_name, max(best) AS max_points_in_game
    FROM players GROUP BY player_name QUALIFY place <= 10"""

WIN_RECORDS = f"""
    WITH {LINES_AND_PAIRS_CTE},
    results AS (
        SELECT player_id, pts, team_id = if(home_team_wins = 1, home_team_id, visitor_team_id) AS won
        FROM lines JOIN games USING (game_id))
    SELECT player_id, count(*) AS games, count(*) FILTER (won) AS wins, count(*) FILTER (won) / count(*) AS win_share,
           sum(pts) FILTER (won)::BIGINT AS pts_in_wins
    FROM results GROUP BY player_id"""

DANGLING_EDGES = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, game_id::VARCHAR AS object_identifier,
           'game' AS object_type, 'plays_in' AS edge_type
    FROM lines ANTI JOIN games USING (game_id)
    UNION
    SELECT player_id::VARCHAR, team_id::VARCHAR, 'team', 'plays_on'
    FROM lines ANTI JOIN teams USING (team_id) WHERE team_id IS NOT NULL"""

_ALL_EDGES = f"""
    SELECT subject_identifier, object_identifier, edge_type, start_position, pts, team_id, team_abbreviation,
           num_games, subject_points, object_points
    FROM (FROM ({PLAYS_IN_EDGES}) UNION ALL BY NAME FROM ({PLAYS_ON_EDGES})
          UNION ALL BY NAME FROM ({PLAYER_PAIR_EDGES}))"""

CHANGED_EDGES = f"""
    WITH earlier AS {as_of_load_date(_ALL_EDGES, FIRST_LOAD)}, later AS {as_of_load_date(_ALL_EDGES, LAST_LOAD)}
    SELECT n.*, if(o.edge_type IS NULL, 'inserted', 'updated') AS change
    FROM (FROM later EXCEPT FROM earlier) n LEFT JOIN earlier o USING (subject_identifier, object_identifier, edge_type)
    UNION ALL
    SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (subject_identifier, object_identifier, edge_type)"""

_GAMES_AND_TEAMS = f"""
    WITH {LINES_AND_PAIRS_CTE},
    linked AS (
        SELECT game_id::VARCHAR AS identifier, 'game' AS type, count(*) AS players FROM lines GROUP BY game_id
        UNION ALL
        SELECT team_id::VARCHAR, 'team', count(DISTINCT player_id) FROM lines WHERE team_id NOTNULL GROUP BY team_id),
    arrived AS (FROM ({GAME_VERTICES}) UNION ALL BY NAME FROM ({TEAM_VERTICES}))
    SELECT identifier, type, if(arrived.type IS NULL, 'inferred', 'real') AS state,
           pts_home, pts_away, winning_team, abbreviation, coalesce(players, 0) AS players
    FROM arrived FULL JOIN linked USING (identifier, type)"""

INFERRED_VERTICES = f"""
    SELECT identifier, type, n.state, coalesce(o.state, 'absent') AS state_before,
           n.* EXCLUDE (identifier, type, state)
    FROM {as_of_load_date(_GAMES_AND_TEAMS, LAST_LOAD)} n
    LEFT JOIN {as_of_load_date(_GAMES_AND_TEAMS, FIRST_LOAD)} o USING (identifier, type)"""
