"""Reference SQL (DuckDB dialect) for the cleaning plans, used by the tests.

Each constant states what its plan returns over the raw feed registered as
``raw_plays``; the Spark plans are built independently with the DataFrame API.
"""

from yardline.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _text(raw: str, name: str) -> str:
    return f"CASE WHEN {raw} IS NULL OR {raw} IN ({_TOKENS}) THEN NULL ELSE {raw} END AS {name}"


def _num(raw: str, name: str, kind: str) -> str:
    pattern = "-?[0-9]+" if kind in ("INT", "BIGINT") else "-?[0-9]+(\\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN TRY_CAST({raw} AS {kind}) END AS {name}"


# Raw lines parsed into the 16 kept, typed columns.
PARSED_RAW_PLAYS_SQL = f"""
SELECT CAST(line_no AS BIGINT) AS row_id,
       {_num('game_id', 'game_id', 'BIGINT')},
       {_num('qtr', 'quarter', 'INT')},
       {_num('down', 'down', 'DOUBLE')},
       {_num('time_under', 'time_under', 'INT')},
       {_text('side_of_field', 'side_of_field')},
       {_num('yrdln', 'yard_line', 'DOUBLE')},
       {_num('ydstogo', 'yards_to_go', 'INT')},
       {_text('play_type', 'play_type')},
       {_num('season', 'year', 'INT')},
       {_text('posteam', 'offense_team')},
       {_text('defensive_team', 'defense_team')},
       {_num('pos_team_score', 'offense_team_score', 'DOUBLE')},
       {_num('def_team_score', 'defense_team_score', 'DOUBLE')},
       {_num('yards_gained', 'yards_gained', 'INT')},
       {_text('home_team', 'home_team')},
       {_text('away_team', 'away_team')}
FROM raw_plays
"""

# Parsed lines with a value in all 16 kept columns.
COMPLETE_PLAYS_SQL = f"""
SELECT * FROM ({PARSED_RAW_PLAYS_SQL}) p
WHERE game_id IS NOT NULL AND quarter IS NOT NULL AND down IS NOT NULL AND time_under IS NOT NULL
  AND side_of_field IS NOT NULL AND yard_line IS NOT NULL AND yards_to_go IS NOT NULL
  AND play_type IS NOT NULL AND year IS NOT NULL AND offense_team IS NOT NULL
  AND defense_team IS NOT NULL AND offense_team_score IS NOT NULL AND defense_team_score IS NOT NULL
  AND yards_gained IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
"""

_NUMERIC = [
    ("game_id", "bigint"), ("qtr", "int"), ("down", "double"), ("time_under", "int"),
    ("yrdln", "double"), ("ydstogo", "int"), ("season", "int"), ("pos_team_score", "double"),
    ("def_team_score", "double"), ("yards_gained", "int"),
]
_DUCK = {"bigint": "BIGINT", "int": "INT", "double": "DOUBLE"}

# Present, non-token numeric fields that do not parse as their column's type.
RAW_TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(line_no AS BIGINT) AS row_id, '{c}' AS raw_column, {c} AS value, '{t}' AS expected_type
FROM raw_plays
WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS})
  AND (CASE WHEN regexp_full_match({c}, '{"-?[0-9]+" if t != "double" else "-?[0-9]+(\\.[0-9]+)?"}')
            THEN TRY_CAST({c} AS {_DUCK[t]}) END) IS NULL"""
    for c, t in _NUMERIC
)

# The first round(0.2 n) complete lines in MD5('42:' || row_id) order.
EXACT_SAMPLE_SQL = f"""
WITH c AS (SELECT row_id FROM ({COMPLETE_PLAYS_SQL}) x),
r AS (SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS sample_rank FROM c)
SELECT row_id, CAST(sample_rank AS BIGINT) AS sample_rank FROM r
WHERE sample_rank <= (SELECT CAST(round_even(0.2 * count(*), 0) AS BIGINT) FROM c)
"""

# Complete lines tagged with their branch of the repeatable 80/20 split.
PREPROCESS_SQL = f"""
WITH c AS ({COMPLETE_PLAYS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk FROM c)
SELECT row_id, CASE WHEN rk <= (SELECT CAST(round_even(0.2 * count(*), 0) AS BIGINT) FROM c) THEN 'csv' ELSE 'db' END AS branch,
       game_id, quarter, down, time_under, side_of_field, yard_line, yards_to_go, play_type, year,
       offense_team, defense_team, offense_team_score, defense_team_score, yards_gained, home_team, away_team
FROM r
"""

# Every parsed line numbered by game_id (nulls first), then row_id.
PLAY_SURROGATE_KEYS_SQL = f"""
SELECT row_id, game_id, CAST(row_number() OVER (ORDER BY game_id NULLS FIRST, row_id) AS BIGINT) AS play_key
FROM ({PARSED_RAW_PLAYS_SQL}) p
"""
