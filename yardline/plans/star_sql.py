"""Reference SQL (DuckDB dialect) for the star plans, used by the tests.

Tables are registered under their source names (``db_*``, ``csv_plays``).
``canon(x)`` is upper(trim(x, ' ')): only U+0020 spaces are stripped.
"""


def canon(x: str) -> str:
    """SQL text for the canonical form of a column."""
    return f"upper(trim({x}, ' '))"


# File plays conformed to the staging shape with the default rules.
STAGE_CSV_SQL = f"""
SELECT row_id, quarter AS quarter_number, game_id,
       {canon('offense_team')} AS offense_team_name, CAST(trunc(offense_team_score) AS INT) AS offense_score,
       {canon('defense_team')} AS defense_team_name, CAST(trunc(defense_team_score) AS INT) AS defense_score,
       {canon('play_type')} AS play_type, yards_gained, down, yards_to_go,
       trim(side_of_field, ' ') AS side_of_field, CAST(trunc(yard_line) AS INT) AS yard_line, time_under
FROM csv_plays
"""

# Database plays flattened with left joins; broken links give nulls.
STAGE_DB_SQL = """
SELECT p.id AS play_id, q.number AS quarter_number, g.id AS game_id,
       o.team_name AS offense_team_name, o.score AS offense_score,
       d.team_name AS defense_team_name, d.score AS defense_score,
       pt.name AS play_type, p.yards_gained, p.down, p.yards_to_go, p.side_of_field, p.yard_line, p.time_under
FROM db_plays p
LEFT JOIN db_quarter q ON p.quarter_fk = q.id
LEFT JOIN db_game g ON q.game_id = g.id
LEFT JOIN db_offense o ON p.offense_fk = o.id
LEFT JOIN db_defense d ON p.defense_fk = d.id
LEFT JOIN db_play_type pt ON p.play_type_fk = pt.id
"""

_STAGE_COLS = """quarter_number, game_id, offense_team_name, CAST(offense_score AS DOUBLE) AS offense_score,
       defense_team_name, CAST(defense_score AS DOUBLE) AS defense_score, play_type, yards_gained, down,
       yards_to_go, side_of_field, CAST(yard_line AS DOUBLE) AS yard_line, time_under"""

# Both staged sources appended by name.
STAGED_UNION_SQL = f"""
SELECT 'db' AS source, play_id AS source_id, {_STAGE_COLS} FROM ({STAGE_DB_SQL}) a
UNION ALL
SELECT 'csv', row_id, {_STAGE_COLS} FROM ({STAGE_CSV_SQL}) b
"""

# Database games with their season year.
GAMES_WITH_SEASON_SQL = """
SELECT g.id AS game_id, s.year, g.home_team, g.away_team
FROM db_game g LEFT JOIN db_season s ON g.season_fk = s.id
"""

_GAME_CANDIDATES = f"""
SELECT 0 AS prio, CAST(game_id AS VARCHAR) AS game_id, year, {canon('home_team')} AS home_team, {canon('away_team')} AS away_team
FROM ({GAMES_WITH_SEASON_SQL}) g
UNION ALL
SELECT 1, CAST(game_id AS VARCHAR), year, {canon('home_team')}, {canon('away_team')} FROM csv_plays
"""

# One game per id (database first, then the smallest file tuple), keyed in text order of the id.
DIM_GAME_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY prio, year NULLS FIRST,
                  home_team NULLS FIRST, away_team NULLS FIRST) AS rn FROM ({_GAME_CANDIDATES}) c)
SELECT CAST(row_number() OVER (ORDER BY game_id) AS BIGINT) AS game_tk, home_team, away_team, game_id, year
FROM r WHERE rn = 1
"""


def _team_dim(side: str, repaired: bool) -> str:
    members = f"SELECT {canon(side + '_team')} AS team, CAST({side}_team_score AS DOUBLE) AS score FROM csv_plays"
    if repaired:
        members += f" UNION ALL SELECT {canon('team_name')}, CAST(score AS DOUBLE) FROM db_{side}"
        where = "WHERE team IS NOT NULL AND score IS NOT NULL"
    else:
        where = ""
    return f"""
WITH m AS (SELECT DISTINCT team, score FROM ({members}) x {where})
SELECT CAST(row_number() OVER (ORDER BY team NULLS FIRST, score NULLS FIRST) AS BIGINT) AS {side}_tk, team, score FROM m
"""


# Distinct canonical (team, score) pairs of the file, keyed by team then score.
DIM_OFFENSE_SQL = _team_dim("offense", False)
DIM_DEFENSE_SQL = _team_dim("defense", False)
# Pairs from both sources, canonical, nulls dropped.
DIM_OFFENSE_REPAIRED_SQL = _team_dim("offense", True)
DIM_DEFENSE_REPAIRED_SQL = _team_dim("defense", True)

# Distinct (side, yard line): database truncated and null-filtered, file as stored.
DIM_POSITION_SQL = """
WITH m AS (
  SELECT side_of_field, CAST(trunc(yard_line) AS DOUBLE) AS yard_line FROM db_plays
  WHERE side_of_field IS NOT NULL AND yard_line IS NOT NULL
  UNION
  SELECT side_of_field, yard_line FROM csv_plays)
SELECT CAST(row_number() OVER (ORDER BY side_of_field NULLS FIRST, yard_line NULLS FIRST) AS BIGINT) AS position_tk,
       side_of_field, yard_line FROM m
"""

# Distinct (yards to go, down): database down truncated and null-filtered, file as stored.
DIM_GOAL_SQL = """
WITH m AS (
  SELECT yards_to_go, CAST(trunc(down) AS DOUBLE) AS down FROM db_plays
  WHERE yards_to_go IS NOT NULL AND down IS NOT NULL
  UNION
  SELECT yards_to_go, down FROM csv_plays)
SELECT CAST(row_number() OVER (ORDER BY yards_to_go NULLS FIRST, down NULLS FIRST) AS BIGINT) AS goal_tk,
       yards_to_go, down FROM m
"""

# Canonical (side, yard line) of both sources, untruncated, nulls dropped.
DIM_POSITION_REPAIRED_SQL = f"""
WITH m AS (
  SELECT DISTINCT side_of_field, yard_line FROM (
    SELECT {canon('side_of_field')} AS side_of_field, CAST(yard_line AS DOUBLE) AS yard_line FROM db_plays
    UNION ALL
    SELECT {canon('side_of_field')}, yard_line FROM csv_plays) x
  WHERE side_of_field IS NOT NULL AND yard_line IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY side_of_field, yard_line) AS BIGINT) AS position_tk, side_of_field, yard_line FROM m
"""

# (yards to go, down) of both sources, untruncated, nulls dropped.
DIM_GOAL_REPAIRED_SQL = """
WITH m AS (
  SELECT DISTINCT yards_to_go, down FROM (
    SELECT yards_to_go, down FROM db_plays UNION ALL SELECT yards_to_go, down FROM csv_plays) x
  WHERE yards_to_go IS NOT NULL AND down IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY yards_to_go, down) AS BIGINT) AS goal_tk, yards_to_go, down FROM m
"""

# The quarter x minute grid up to the highest quarter seen (at least 4).
DIM_TIME_REPAIRED_SQL = """
WITH q AS (SELECT greatest(4, coalesce((SELECT max(number) FROM db_quarter), 4),
                              coalesce((SELECT max(quarter) FROM csv_plays), 4)) AS hi)
SELECT CAST(16 * (qq - 1) + t + 1 AS BIGINT) AS time_tk, CAST(qq AS INT) AS quarter, CAST(t AS INT) AS time_under
FROM q, range(1, 100) a(qq), range(0, 16) b(t)
WHERE qq <= q.hi
"""

DIM_TIME_SQL = """
SELECT CAST(16 * (qq - 1) + t + 1 AS BIGINT) AS time_tk, CAST(qq AS INT) AS quarter, CAST(t AS INT) AS time_under
FROM range(1, 5) a(qq), range(0, 16) b(t)
"""


def fact_sql(staged: str, game: str, offense: str, defense: str, time: str, position: str, goal: str) -> str:
    """Staged plays with the keys of the members they match in six dimensions."""
    return f"""
WITH s AS ({staged}), gd AS ({game}), od AS ({offense}), dd AS ({defense}), td AS ({time}),
pd AS ({position}), gl AS ({goal}),
k AS (
  SELECT gd.game_tk, dd.defense_tk, od.offense_tk, pd.position_tk, gl.goal_tk, td.time_tk, s.yards_gained, s.play_type
  FROM s
  LEFT JOIN dd ON s.defense_team_name = dd.team AND s.defense_score = dd.score
  LEFT JOIN od ON s.offense_team_name = od.team AND s.offense_score = od.score
  LEFT JOIN gd ON CAST(s.game_id AS VARCHAR) = gd.game_id
  LEFT JOIN td ON s.quarter_number = td.quarter AND s.time_under = td.time_under
  LEFT JOIN pd ON s.side_of_field = pd.side_of_field AND s.yard_line = pd.yard_line
  LEFT JOIN gl ON s.yards_to_go = gl.yards_to_go AND s.down = gl.down)
SELECT CAST(row_number() OVER (ORDER BY game_tk NULLS FIRST, time_tk NULLS FIRST, defense_tk NULLS FIRST,
         offense_tk NULLS FIRST, position_tk NULLS FIRST, goal_tk NULLS FIRST, yards_gained NULLS FIRST,
         play_type NULLS FIRST) AS BIGINT) AS fact_plays_tk,
       game_tk, defense_tk, offense_tk, position_tk, goal_tk, time_tk, yards_gained, play_type
FROM k
"""


# Every play of both sources with its six keys, under the default rules.
FACT_PLAYS_SQL = fact_sql(STAGED_UNION_SQL, DIM_GAME_SQL, DIM_OFFENSE_SQL, DIM_DEFENSE_SQL, DIM_TIME_SQL,
                       DIM_POSITION_SQL, DIM_GOAL_SQL)

STAGED_REPAIRED_SQL = f"""
SELECT {canon('o.team_name')} AS offense_team_name, o.score AS offense_score,
       {canon('d.team_name')} AS defense_team_name, d.score AS defense_score,
       {canon('pt.name')} AS play_type, q.number AS quarter_number, g.id AS game_id,
       p.yards_gained, p.down, p.yards_to_go, {canon('p.side_of_field')} AS side_of_field, p.yard_line, p.time_under
FROM db_plays p
LEFT JOIN db_quarter q ON p.quarter_fk = q.id
LEFT JOIN db_game g ON q.game_id = g.id
LEFT JOIN db_offense o ON p.offense_fk = o.id
LEFT JOIN db_defense d ON p.defense_fk = d.id
LEFT JOIN db_play_type pt ON p.play_type_fk = pt.id
UNION ALL
SELECT {canon('offense_team')}, offense_team_score, {canon('defense_team')}, defense_team_score,
       {canon('play_type')}, quarter, game_id, yards_gained, down, yards_to_go, {canon('side_of_field')}, yard_line, time_under
FROM csv_plays
"""

# Every play with all repairs, looked up in the repaired dimensions.
FACT_PLAYS_REPAIRED_SQL = fact_sql(STAGED_REPAIRED_SQL, DIM_GAME_SQL, DIM_OFFENSE_REPAIRED_SQL, DIM_DEFENSE_REPAIRED_SQL,
                                DIM_TIME_REPAIRED_SQL, DIM_POSITION_REPAIRED_SQL, DIM_GOAL_REPAIRED_SQL)

_STAGED_DB_ONLY = f"SELECT * FROM ({STAGED_UNION_SQL}) u WHERE source = 'db'"
DIM_GAME_DB_ONLY = f"""
SELECT CAST(row_number() OVER (ORDER BY game_id) AS BIGINT) AS game_tk, home_team, away_team, game_id, year FROM (
  SELECT CAST(g.id AS VARCHAR) AS game_id, {canon('g.home_team')} AS home_team, {canon('g.away_team')} AS away_team, s.year
  FROM db_game g LEFT JOIN db_season s ON g.season_fk = s.id) x
"""
EMPTY_TEAM = "SELECT CAST(NULL AS BIGINT) AS {0}_tk, CAST(NULL AS VARCHAR) AS team, CAST(NULL AS DOUBLE) AS score WHERE false"
DIM_POSITION_DB_ONLY = """
SELECT CAST(row_number() OVER (ORDER BY side_of_field, yard_line) AS BIGINT) AS position_tk, side_of_field, yard_line FROM (
  SELECT DISTINCT side_of_field, CAST(trunc(yard_line) AS DOUBLE) AS yard_line FROM db_plays
  WHERE side_of_field IS NOT NULL AND yard_line IS NOT NULL) x
"""
DIM_GOAL_DB_ONLY = """
SELECT CAST(row_number() OVER (ORDER BY yards_to_go, down) AS BIGINT) AS goal_tk, yards_to_go, down FROM (
  SELECT DISTINCT yards_to_go, CAST(trunc(down) AS DOUBLE) AS down FROM db_plays
  WHERE yards_to_go IS NOT NULL AND down IS NOT NULL) x
"""

# The fact built from the database alone (no play file).
STAR_WITHOUT_CSV_SQL = fact_sql(_STAGED_DB_ONLY, DIM_GAME_DB_ONLY, EMPTY_TEAM.format("offense"),
                             EMPTY_TEAM.format("defense"), DIM_TIME_SQL, DIM_POSITION_DB_ONLY, DIM_GOAL_DB_ONLY)
