"""Reference SQL (DuckDB dialect) for the normalization plans, used by the tests.

The flat input is registered as ``csv_plays``; the database as ``db_*``.
"""


def _first_seen(cols: str, select: str) -> str:
    return f"""
WITH m AS (SELECT {cols}, min(row_id) AS f FROM csv_plays GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS id, {select} FROM m
"""


# Distinct years numbered by first appearance.
NORM_SEASON_SQL = _first_seen("year", "year")
# Distinct (game, quarter) numbered by first appearance.
NORM_QUARTER_SQL = _first_seen("game_id, quarter", "game_id, quarter AS number")
# Distinct (offense team spelling, score) numbered by first appearance.
NORM_OFFENSE_SQL = _first_seen("offense_team, offense_team_score", "offense_team_score AS score, offense_team AS team_name")
# Distinct (defense team spelling, score) numbered by first appearance.
NORM_DEFENSE_SQL = _first_seen("defense_team, defense_team_score", "defense_team_score AS score, defense_team AS team_name")
# Distinct play type spellings numbered by first appearance.
NORM_PLAY_TYPE_SQL = _first_seen("play_type", "play_type AS name")

# One row per game with its first row's teams and that row's season id.
NORM_GAME_SQL = f"""
WITH s AS ({NORM_SEASON_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY row_id) AS rn FROM csv_plays)
SELECT CAST(f.game_id AS BIGINT) AS id, s.id AS season_fk, f.home_team, f.away_team
FROM f LEFT JOIN s ON f.year IS NOT DISTINCT FROM s.year
WHERE f.rn = 1
"""

# Every flat row with its four looked-up ids and six attributes.
NORM_PLAYS_SQL = f"""
WITH pt AS ({NORM_PLAY_TYPE_SQL}), o AS ({NORM_OFFENSE_SQL}), d AS ({NORM_DEFENSE_SQL}), q AS ({NORM_QUARTER_SQL})
SELECT CAST(row_number() OVER (ORDER BY c.row_id) AS BIGINT) AS id,
       pt.id AS play_type_fk, o.id AS offense_fk, d.id AS defense_fk, q.id AS quarter_fk,
       c.down, c.yards_to_go, c.side_of_field, c.yard_line, c.time_under, c.yards_gained
FROM csv_plays c
LEFT JOIN pt ON c.play_type IS NOT DISTINCT FROM pt.name
LEFT JOIN o ON c.offense_team IS NOT DISTINCT FROM o.team_name AND c.offense_team_score IS NOT DISTINCT FROM o.score
LEFT JOIN d ON c.defense_team IS NOT DISTINCT FROM d.team_name AND c.defense_team_score IS NOT DISTINCT FROM d.score
LEFT JOIN q ON c.game_id IS NOT DISTINCT FROM q.game_id AND c.quarter IS NOT DISTINCT FROM q.number
"""

# Game ids whose rows carry more than one (year, home, away) tuple.
CONFLICTING_GAMES_SQL = """
SELECT game_id, CAST(count(DISTINCT (year, home_team, away_team)) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows, min(row_id) AS first_row_id
FROM csv_plays GROUP BY game_id
HAVING count(DISTINCT (year, home_team, away_team)) > 1
"""

# Findings of the normalize-and-rejoin round trip: a row of a game differs
# from the game's first row in year or teams, so its rebuilt value differs.
ROUNDTRIP_CHECK_SQL = """
WITH f AS (SELECT *, first_value(row_id) OVER (PARTITION BY game_id ORDER BY row_id) AS first_id FROM csv_plays),
j AS (SELECT f.row_id, f.year AS e_year, f.home_team AS e_home, f.away_team AS e_away,
             c.year AS a_year, c.home_team AS a_home, c.away_team AS a_away
      FROM f JOIN csv_plays c ON c.row_id = f.first_id)
SELECT row_id, 'year' AS column_name, CAST(e_year AS VARCHAR) AS expected, CAST(a_year AS VARCHAR) AS actual
FROM j WHERE e_year IS DISTINCT FROM a_year
UNION ALL
SELECT row_id, 'home_team', e_home, a_home FROM j WHERE e_home IS DISTINCT FROM a_home
UNION ALL
SELECT row_id, 'away_team', e_away, a_away FROM j WHERE e_away IS DISTINCT FROM a_away
"""
