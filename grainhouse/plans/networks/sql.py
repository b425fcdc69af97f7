"""DuckDB SQL reference implementations of the exact network queries, using their default arguments."""

from grainhouse.plans.graph.sql import LINES_AND_PAIRS_CTE

_TEAMMATES_CTE = f"""{LINES_AND_PAIRS_CTE},
    players AS (SELECT DISTINCT player_id FROM lines),
    teammates AS (SELECT DISTINCT player_id, partner_id FROM meetings WHERE edge_type = 'shares_team')"""

_CASTS_CTE = "casts AS (SELECT DISTINCT filmid, actorid FROM actor_films WHERE filmid IS NOT NULL)"

TOP_PARTNERS = f"""
    WITH {LINES_AND_PAIRS_CTE}
    SELECT player_id, edge_type,
           row_number() OVER (PARTITION BY player_id, edge_type ORDER BY count(*) DESC, partner_id)::INT AS place,
           partner_id, count(*) AS num_games, sum(pts)::BIGINT AS points
    FROM meetings GROUP BY player_id, edge_type, partner_id QUALIFY place <= 3"""

DEGREE_DISTRIBUTION = f"""
    WITH {LINES_AND_PAIRS_CTE},
    degrees AS (
        SELECT count(DISTINCT game_id) AS plays_in,
               count(DISTINCT partner_id) FILTER (edge_type = 'shares_team') AS shares_team,
               count(DISTINCT partner_id) FILTER (edge_type = 'plays_against') AS plays_against
        FROM lines LEFT JOIN meetings USING (game_id, player_id) GROUP BY player_id)
    SELECT edge_type, degree, count(*) AS players
    FROM degrees UNPIVOT (degree FOR edge_type IN (plays_in, shares_team, plays_against)) GROUP BY ALL"""

TEAMMATE_COMPONENTS = f"""
    WITH RECURSIVE {_TEAMMATES_CTE},
    reached(player_id, origin) AS (
        SELECT player_id, player_id FROM players
        WHERE player_id NOT IN (SELECT player_id FROM teammates WHERE partner_id < player_id)
        UNION
        SELECT partner_id, origin FROM reached JOIN teammates USING (player_id))
    SELECT player_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY player_id"""

TEAMMATE_TRIANGLES = f"""
    WITH {_TEAMMATES_CTE},
    sizes AS (
        SELECT player_id, count(partner_id) AS size FROM players LEFT JOIN teammates USING (player_id) GROUP BY ALL),
    closed AS (
        SELECT x.player_id, count(*) AS pairs, count(z.player_id) AS linked
        FROM teammates x
        JOIN teammates y ON y.player_id = x.player_id AND y.partner_id > x.partner_id
        LEFT JOIN teammates z ON z.player_id = x.partner_id AND z.partner_id = y.partner_id
        GROUP BY x.player_id)
    SELECT player_id, size AS teammates, coalesce(linked, 0) AS triangles, coalesce(linked / pairs, 0) AS clustering
    FROM sizes LEFT JOIN closed USING (player_id)"""

TEAMMATE_SUGGESTIONS = f"""
    WITH {_TEAMMATES_CTE},
    candidates AS (
        SELECT x.player_id, y.partner_id, count(*) AS common
        FROM teammates x JOIN teammates y ON y.player_id = x.partner_id AND y.partner_id <> x.player_id
        GROUP BY ALL)
    SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY common DESC, partner_id)::INT AS place,
           partner_id AS candidate_id, common AS common_teammates
    FROM candidates ANTI JOIN teammates USING (player_id, partner_id) QUALIFY place <= 5"""

COSTAR_EDGES = f"""
    WITH {_CASTS_CTE},
    films AS (SELECT filmid, min(year) AS year FROM actor_films GROUP BY filmid)
    SELECT x.actorid AS subject_identifier, y.actorid AS object_identifier,
           count(*) AS num_films, min(year) AS first_year, max(year) AS last_year
    FROM casts x JOIN casts y USING (filmid) JOIN films USING (filmid) WHERE x.actorid > y.actorid GROUP BY ALL"""

COSTAR_HOPS = f"""
    WITH RECURSIVE {_CASTS_CTE},
    busiest AS (SELECT actorid FROM actor_films GROUP BY actorid ORDER BY count(DISTINCT filmid) DESC, actorid LIMIT 1),
    reached(actorid, hops) USING KEY (actorid) AS (
        SELECT actorid, 0 FROM busiest
        UNION ALL
        SELECT DISTINCT y.actorid, hops + 1
        FROM reached JOIN casts x USING (actorid) JOIN casts y USING (filmid)
        WHERE y.actorid NOT IN (SELECT actorid FROM recurring.reached))
    SELECT DISTINCT actorid, (FROM busiest) AS source_actorid, hops
    FROM actor_films LEFT JOIN reached USING (actorid)"""
