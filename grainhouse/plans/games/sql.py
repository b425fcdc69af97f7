"""Independent DuckDB SQL reference implementations of the exact (non-approximate) box-score queries."""

from grainhouse.sources.raw import BOX_SCORE_STATS, GAME_DETAILS

DEDUP_ORDER_BY = ", ".join(
    f'"{column}" DESC NULLS LAST' for column in ("pts", *GAME_DETAILS.columns)
)

FACT_LINES = f"""
    SELECT * FROM game_details JOIN games USING (game_id)
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {DEDUP_ORDER_BY}) = 1"""

_SEASON_LINES_CTE = f"lines AS (FROM ({FACT_LINES}) WHERE season IS NOT NULL)"
_NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"

GAME_FACTS = f"""
    WITH lines AS (
        SELECT *, regexp_extract(min, '(?s)^({_NUMBER_PATTERN})(?::({_NUMBER_PATTERN})?(?::.*)?)?$', ['minutes', 'seconds']) AS clock
        FROM ({FACT_LINES}))
    SELECT game_id AS dim_game_id, game_date_est AS dim_game_date,
           season AS dim_season, team_id AS dim_team_id, player_id AS dim_player_id,
           player_name AS dim_player_name, start_position AS dim_start_position,
           team_id = home_team_id AS dim_is_playing_at_home,
           (comment LIKE '%DNP%') IS TRUE AS dim_did_not_play,
           (comment LIKE '%DND%') IS TRUE AS dim_did_not_dress,
           (comment LIKE '%NWT%') IS TRUE AS dim_not_with_team,
           nullif(clock.minutes, '')::DOUBLE + coalesce(nullif(clock.seconds, '')::DOUBLE, 0) / 60 AS m_minutes,
           {", ".join(f"{stat} AS m_{stat}" for stat in BOX_SCORE_STATS)}
    FROM lines"""


def as_of_load_date(sql: str, load_date: str) -> str:
    """Wrap a query over the game tables so that it reads their feeds as of ``load_date`` instead."""
    snapshot_ctes = (
        f"{table} AS (SELECT * EXCLUDE (loaded_on) FROM {table}_feed WHERE loaded_on <= '{load_date}')"
        for table in ("game_details", "games", "teams")
    )
    return f"(WITH {', '.join(snapshot_ctes)} FROM ({sql}))"


FIRST_LOAD, LAST_LOAD = "2023-01-31", "infinity"

_DEDUPLICATED_LINES = f"""
    SELECT *, game_id IN (SELECT game_id FROM games) AS is_fact, game_details AS line
    FROM game_details LEFT JOIN games USING (game_id) WHERE team_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {DEDUP_ORDER_BY}) = 1"""

INCREMENTAL_FACTS = f"""
    SELECT game_id AS dim_game_id, n.game_date_est AS dim_game_date, n.season AS dim_season, team_id AS dim_team_id,
           player_id AS dim_player_id, n.player_name AS dim_player_name, n.start_position AS dim_start_position,
           team_id = n.home_team_id AS dim_is_playing_at_home,
           {", ".join(f"n.{stat} AS m_{stat}" for stat in BOX_SCORE_STATS)},
           CASE WHEN NOT n.is_fact THEN 'waiting' WHEN o.is_fact IS NULL THEN 'inserted'
                WHEN NOT o.is_fact THEN 'released' WHEN n.line IS DISTINCT FROM o.line THEN 'updated'
                ELSE 'kept' END AS change
    FROM {as_of_load_date(_DEDUPLICATED_LINES, LAST_LOAD)} n
    LEFT JOIN {as_of_load_date(_DEDUPLICATED_LINES, FIRST_LOAD)} o USING (game_id, team_id, player_id)"""

NESTED_SEASONS = f"""
    WITH {_SEASON_LINES_CTE},
    flat AS (
        SELECT player_id, season, count(DISTINCT game_id) AS games,
               sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
        FROM lines GROUP BY player_id, season)
    SELECT player_id, min(season) AS first_season, max(season) AS last_season,
           list(struct_pack(season, games, pts, reb, ast) ORDER BY season) AS seasons
    FROM flat GROUP BY player_id"""

TEAM_STINTS = f"""
    WITH placed AS (
        SELECT player_id, team_id, game_date_est,
               row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id) AS overall,
               row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date_est, game_id) AS with_team
        FROM ({FACT_LINES}) WHERE game_date_est IS NOT NULL)
    SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(overall))::INT AS stint, team_id,
           min(game_date_est) AS start_date, max(game_date_est) AS end_date, count(*) AS games
    FROM placed GROUP BY player_id, team_id, overall - with_team"""

SEASON_HISTORY = f"""
    WITH {_SEASON_LINES_CTE},
    weighed AS (SELECT *, count(*) OVER (PARTITION BY player_id, season, team_id) AS team_lines FROM lines),
    states AS (
        SELECT player_id, first(team_id ORDER BY team_lines DESC, team_id) AS team_id,
               count(start_position) > 0 AS is_starter, season
        FROM weighed GROUP BY player_id, season),
    starts AS (FROM states EXCEPT SELECT * REPLACE (season + 1 AS season) FROM states),
    ends AS (FROM states EXCEPT SELECT * REPLACE (season - 1 AS season) FROM states)
    SELECT s.player_id, s.team_id, s.is_starter, s.season AS start_season, min(e.season) AS end_season
    FROM starts s JOIN ends e ON e.player_id = s.player_id AND e.season >= s.season GROUP BY ALL"""

HISTORY_DEFECTS = f"""
    WITH runs AS ({SEASON_HISTORY})
    SELECT r.*, CASE WHEN r.start_season > r.end_season THEN 'inverted'
                     WHEN r.start_season <= p.end_season THEN 'overlap'
                     WHEN r.start_season - 1 > p.end_season THEN 'gap'
                     WHEN r.team_id = p.team_id AND r.is_starter = p.is_starter THEN 'no_change' END AS defect
    FROM runs r ASOF LEFT JOIN runs p ON p.player_id = r.player_id AND r.start_season > p.start_season
    WHERE defect IS NOT NULL"""

AVAILABILITY = f"""
    WITH {_SEASON_LINES_CTE}
    SELECT player_id, season, count(*) AS listed,
           count(*) FILTER (comment LIKE '%DNP%') AS did_not_play,
           count(*) FILTER (comment LIKE '%DND%') AS did_not_dress,
           count(*) FILTER (comment LIKE '%NWT%') AS not_with_team,
           count(*) FILTER (regexp_matches(comment, 'DNP|DND|NWT')) / count(*) AS missed_share
    FROM lines GROUP BY player_id, season"""

METRIC_ROLLUPS = f"""
    WITH {_SEASON_LINES_CTE},
    levels AS (
        SELECT 'player_season' AS level, * REPLACE (NULL::BIGINT AS team_id) FROM lines
        UNION ALL SELECT 'player_team', * REPLACE (NULL AS season) FROM lines
        UNION ALL SELECT 'team_season', * FROM lines
        UNION ALL SELECT 'season', * REPLACE (NULL AS team_id) FROM lines)
    SELECT level, CASE WHEN level LIKE 'player%' THEN l.player_id END AS player_id, team_id, season,
           count(DISTINCT game_id) AS games, count(DISTINCT l.player_id) AS players,
           sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast,
           sum(fgm) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fgm IS NOT NULL), 0) AS fg_share
    FROM levels l GROUP BY 1, 2, 3, 4"""

SCORE_RECONCILIATION = f"""
    WITH sides AS (
        SELECT game_id, 'home' AS side, home_team_id AS team_id, pts_home AS reported_pts FROM games
        UNION ALL SELECT game_id, 'visitor', visitor_team_id, pts_away FROM games)
    SELECT game_id, side, team_id, reported_pts, sum(pts)::BIGINT AS fact_pts, reported_pts - fact_pts AS difference,
           CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
    FROM sides LEFT JOIN ({FACT_LINES}) USING (game_id, team_id) GROUP BY game_id, side, team_id, reported_pts"""
