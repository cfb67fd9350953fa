"""DuckDB reference SQL of the game analyses, over the table raw_plays."""

from yardline.functions.text import MISSING_TOKENS
from yardline.plans.schema import RAW_COLUMNS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _text(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ({_TOKENS}) THEN {column} END"


def _int(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+') THEN try_cast({column} AS INT) END"


def _long(column: str) -> str:
    return _int(column).replace("AS INT", "AS BIGINT")


def _double(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast({column} AS DOUBLE) END"


def _code(column: str) -> str:
    return f"upper(trim({_text(column)}, ' '))"


_FIELDS = ", ".join(c for c in RAW_COLUMNS if c != "line_no")

DISTINCT_LINES = f"distinct_lines AS (SELECT min(line_no) AS line_no, {_FIELDS} FROM raw_plays GROUP BY {_FIELDS})"

DRIVE_SUMMARY_SQL = f"""
WITH {DISTINCT_LINES},
lines AS (
  SELECT line_no, {_long('game_id')} AS game_id, {_int('drive')} AS drive, {_int('time_secs')} AS secs,
    {_code('posteam')} AS pos, {_code('defensive_team')} AS def, {_double('pos_team_score')} AS pos_score,
    {_double('def_team_score')} AS def_score, {_double('down')} AS down, {_int('yards_gained')} AS yards
  FROM distinct_lines),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY secs DESC, line_no) AS n
  FROM lines WHERE game_id IS NOT NULL AND drive IS NOT NULL AND secs IS NOT NULL),
drives AS (
  SELECT game_id, drive, arg_min(pos, n) FILTER (pos IS NOT NULL) AS team, max(secs) AS start_secs, min(secs) AS end_secs,
    max(n) AS last_n, count(down) AS plays, coalesce(sum(yards) FILTER (down IS NOT NULL), 0)::BIGINT AS yards
  FROM placed GROUP BY game_id, drive),
shown AS (
  SELECT game_id, drive, n, pos AS team, pos_score AS score FROM placed WHERE pos IS NOT NULL AND pos_score IS NOT NULL
  UNION ALL
  SELECT game_id, drive, n, def, def_score FROM placed
  WHERE def IS NOT NULL AND def_score IS NOT NULL AND NOT coalesce(pos = def AND pos_score IS NOT NULL, false)),
before AS (SELECT game_id, drive, team, arg_min(score, n) AS score FROM shown GROUP BY ALL),
after AS (
  SELECT d.game_id, d.drive, arg_min(s.score, s.n) AS score
  FROM drives d JOIN shown s ON s.game_id = d.game_id AND s.team = d.team AND s.n > d.last_n GROUP BY ALL)
SELECT d.game_id, d.drive, d.team, start_secs, end_secs, plays, yards, a.score - b.score AS points
FROM drives d LEFT JOIN before b USING (game_id, drive, team) LEFT JOIN after a USING (game_id, drive)
"""


def _player(column: str) -> str:
    return f"nullif(trim({_text(column)}, ' '), '')"


PLAYER_SEASONS_SQL = f"""
WITH {DISTINCT_LINES},
lines AS (
  SELECT {_int('season')} AS season, {_code('posteam')} AS team, {_player('passer')} AS passer, {_player('rusher')} AS rusher,
    coalesce({_int('yards_gained')}, 0) AS yards FROM distinct_lines),
named AS (
  SELECT season, team, passer AS player, 1 AS p, yards AS py, 0 AS r, 0 AS ry FROM lines WHERE passer IS NOT NULL
  UNION ALL SELECT season, team, rusher, 0, 0, 1, yards FROM lines WHERE rusher IS NOT NULL)
SELECT season, team, player, sum(p)::BIGINT, sum(py)::BIGINT, sum(r)::BIGINT, sum(ry)::BIGINT FROM named GROUP BY season, team, player
"""

SCORED_PLAYS = f"""
parsed AS (
  SELECT line_no AS row_id, {_long('game_id')} AS game_id, {_int('time_secs')} AS secs, {_double('down')} AS down,
    {_code('posteam')} AS offense, {_code('defensive_team')} AS defense, {_double('pos_team_score')} AS o, {_double('def_team_score')} AS d,
    {_code('side_of_field')} AS side, {_double('yrdln')} AS yard_line
  FROM raw_plays
  WHERE {_int('qtr')} IS NOT NULL AND {_int('time_under')} IS NOT NULL AND {_int('ydstogo')} IS NOT NULL AND {_text('play_type')} IS NOT NULL
    AND {_int('season')} IS NOT NULL AND {_int('yards_gained')} IS NOT NULL AND {_text('home_team')} IS NOT NULL AND {_text('away_team')} IS NOT NULL),
plays AS (
  SELECT *, least(offense, defense) AS t1, greatest(offense, defense) AS t2, CASE WHEN offense < defense THEN o ELSE d END AS s1,
    CASE WHEN offense < defense THEN d ELSE o END AS s2, CASE WHEN side = offense THEN 100 - yard_line ELSE yard_line END AS distance,
    row_number() OVER (PARTITION BY game_id, least(offense, defense), greatest(offense, defense) ORDER BY secs DESC, row_id) AS n
  FROM parsed WHERE offense != defense AND columns(*) IS NOT NULL)
"""

EXPECTED_POINTS_SQL = f"""
WITH {SCORED_PLAYS},
marked AS (
  SELECT *, coalesce((s1, s2) != lag((s1, s2)) OVER w, false)::INT AS fresh FROM plays WINDOW w AS (PARTITION BY game_id, t1, t2 ORDER BY n)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY game_id, t1, t2 ORDER BY n) AS run FROM marked),
values_of AS (
  SELECT r.down, (floor(r.distance / 10) * 10)::INT AS yards_to_goal,
    coalesce(((x.s1 - x.s2) - (r.s1 - r.s2)) * CASE WHEN r.offense = r.t1 THEN 1 ELSE -1 END, 0) AS value
  FROM runs r LEFT JOIN runs x ON x.game_id = r.game_id AND x.t1 = r.t1 AND x.t2 = r.t2 AND x.run = r.run + 1 AND x.fresh = 1)
SELECT down, yards_to_goal, count(*) AS plays, avg(value) AS expected_points FROM values_of GROUP BY down, yards_to_goal
"""
