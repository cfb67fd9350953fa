"""Reference SQL (DuckDB dialect) for checks, spellings and diagnostics."""

from yardline.plans.schema import DB_TABLES, NORMALIZED, NORMALIZED_ORDER
from yardline.plans.star_sql import FACT_PLAYS_SQL, STAGED_UNION_SQL, DIM_GAME_SQL, DIM_OFFENSE_SQL, DIM_DEFENSE_SQL, \
    DIM_POSITION_SQL, DIM_GOAL_SQL, canon

_pk = []
for _n in NORMALIZED_ORDER:
    _t = DB_TABLES[_n]
    _pk.append(
        f"SELECT '{_t}' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences "
        f"FROM {_t} GROUP BY id HAVING count(*) > 1 OR id IS NULL"
    )
    for _u in NORMALIZED[_n].unique:
        _pk.append(
            f"SELECT '{_t}', '{_u}', CAST({_u} AS VARCHAR), CAST(count(*) AS BIGINT) FROM {_t} "
            f"WHERE {_u} IS NOT NULL GROUP BY {_u} HAVING count(*) > 1"
        )
# Null or repeated ids and repeated unique values of the database.
CHECK_DB_UNIQUE_SQL = "\nUNION ALL\n".join(_pk)

_fk = []
for _n in NORMALIZED_ORDER:
    for _c, _p in NORMALIZED[_n].foreign_keys:
        _fk.append(
            f"SELECT '{DB_TABLES[_n]}' AS child_table, '{_c}' AS fk_column, id AS child_id, {_c} AS fk_value "
            f"FROM {DB_TABLES[_n]} WHERE {_c} IS NOT NULL AND {_c} NOT IN (SELECT id FROM {DB_TABLES[_p]})"
        )
# Database rows whose non-null foreign key matches no parent id.
CHECK_DB_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk)

# Rows and yards of the sources against the fact.
RECONCILE_FACT_SQL = f"""
WITH f AS ({FACT_PLAYS_SQL}),
e AS (SELECT (SELECT count(*) FROM db_plays) + (SELECT count(*) FROM csv_plays) AS n,
             coalesce((SELECT sum(yards_gained) FROM db_plays), 0) + coalesce((SELECT sum(yards_gained) FROM csv_plays), 0) AS y),
a AS (SELECT count(*) AS n, coalesce(sum(yards_gained), 0) AS y FROM f)
SELECT 'rows' AS measure, CAST(e.n AS BIGINT) AS expected, CAST(a.n AS BIGINT) AS actual, e.n = a.n AS ok FROM e, a
UNION ALL
SELECT 'yards_gained', CAST(e.y AS BIGINT), CAST(a.y AS BIGINT), e.y = a.y FROM e, a
"""

_KEYS = [
    ("game_tk", ["game_id"]),
    ("defense_tk", ["defense_team_name", "defense_score"]),
    ("offense_tk", ["offense_team_name", "offense_score"]),
    ("position_tk", ["side_of_field", "yard_line"]),
    ("goal_tk", ["yards_to_go", "down"]),
    ("time_tk", ["quarter_number", "time_under"]),
]


def _misses() -> str:
    parts = []
    for key, cols in _KEYS:
        nul = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(
            f"SELECT source, '{key}' AS key_column, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {nul}) AS BIGINT) AS null_input, "
            f"CAST(count(*) FILTER (WHERE NOT ({nul}) AND {key} IS NULL) AS BIGINT) AS no_member FROM k GROUP BY source"
        )
    return "\nUNION ALL\n".join(parts)


# Per source and fact key: null lookup inputs and lookups that found no member.
FACT_KEY_MISSES_SQL = f"""
WITH s AS ({STAGED_UNION_SQL}), gd AS ({DIM_GAME_SQL}), od AS ({DIM_OFFENSE_SQL}), dd AS ({DIM_DEFENSE_SQL}),
pd AS ({DIM_POSITION_SQL}), gl AS ({DIM_GOAL_SQL}),
td AS (SELECT 16 * (qq - 1) + t + 1 AS time_tk, qq AS quarter, t AS time_under FROM range(1, 5) a(qq), range(0, 16) b(t)),
k AS (
  SELECT s.*, gd.game_tk, dd.defense_tk, od.offense_tk, pd.position_tk, gl.goal_tk, td.time_tk
  FROM s
  LEFT JOIN dd ON s.defense_team_name = dd.team AND s.defense_score = dd.score
  LEFT JOIN od ON s.offense_team_name = od.team AND s.offense_score = od.score
  LEFT JOIN gd ON CAST(s.game_id AS VARCHAR) = gd.game_id
  LEFT JOIN td ON s.quarter_number = td.quarter AND s.time_under = td.time_under
  LEFT JOIN pd ON s.side_of_field = pd.side_of_field AND s.yard_line = pd.yard_line
  LEFT JOIN gl ON s.yards_to_go = gl.yards_to_go AND s.down = gl.down)
{_misses()}
"""

# Spellings of each canonical play type over both sources.
PLAY_TYPE_SPELLINGS_SQL = f"""
WITH c AS (SELECT name AS s, 1 AS db, 0 AS csv FROM db_play_type WHERE name IS NOT NULL
           UNION ALL SELECT play_type, 0, 1 FROM csv_plays WHERE play_type IS NOT NULL)
SELECT {canon('s')} AS canonical_name, CAST(count(DISTINCT s) AS BIGINT) AS spellings,
       CAST(sum(db) AS BIGINT) AS db_ids, CAST(sum(csv) AS BIGINT) AS csv_rows
FROM c GROUP BY 1
"""

_TEAM_CELLS = [
    ("db_game", "home_team"), ("db_game", "away_team"), ("db_offense", "team_name"), ("db_defense", "team_name"),
    ("db_plays", "side_of_field"), ("csv_plays", "offense_team"), ("csv_plays", "defense_team"),
    ("csv_plays", "home_team"), ("csv_plays", "away_team"), ("csv_plays", "side_of_field"),
]
# Spellings and cells of each canonical team code over every team column.
TEAM_SPELLINGS_SQL = (
    "WITH c AS (" + " UNION ALL ".join(f"SELECT {c} AS s FROM {t} WHERE {c} IS NOT NULL" for t, c in _TEAM_CELLS) + ")\n"
    f"SELECT {canon('s')} AS canonical_team, CAST(count(DISTINCT s) AS BIGINT) AS spellings, "
    "CAST(count(*) AS BIGINT) AS cells FROM c GROUP BY 1"
)

# Games whose file tuples disagree with the database tuple after canonicalization.
GAME_SOURCE_CONFLICTS_SQL = f"""
WITH d AS (SELECT g.id AS game_id, s.year AS db_year, {canon('g.home_team')} AS db_home_team, {canon('g.away_team')} AS db_away_team
           FROM db_game g LEFT JOIN db_season s ON g.season_fk = s.id),
f AS (SELECT DISTINCT game_id, year, {canon('home_team')} AS h, {canon('away_team')} AS a FROM csv_plays)
SELECT d.game_id, d.db_year, d.db_home_team, d.db_away_team, CAST(count(*) AS BIGINT) AS file_variants
FROM f JOIN d ON f.game_id = d.game_id
WHERE NOT (f.year IS NOT DISTINCT FROM d.db_year AND f.h IS NOT DISTINCT FROM d.db_home_team
           AND f.a IS NOT DISTINCT FROM d.db_away_team)
GROUP BY ALL
"""
