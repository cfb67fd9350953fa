"""DuckDB reference SQL: the plays that csv_plays adds to the db_ tables."""


def _parent(table: str, keys: list[tuple[str, str]]) -> str:
    """Old parents with their smallest id, and new ones numbered by first appearance."""
    columns, plays = ", ".join(k for k, _ in keys), ", ".join(f"{p} AS {k}" for k, p in keys)
    same = " AND ".join(f"o.{k} IS NOT DISTINCT FROM s.{k}" for k, _ in keys)
    return f"""
  (WITH old AS (SELECT {columns}, min(id) AS id FROM {table} GROUP BY ALL),
   seen AS (SELECT {columns}, min(row_id) AS f FROM (SELECT {plays}, row_id FROM csv_plays) GROUP BY ALL),
   fresh AS (SELECT s.* FROM seen s WHERE NOT EXISTS (SELECT 1 FROM old o WHERE {same}))
   SELECT {columns}, id FROM old
   UNION ALL SELECT {columns}, (SELECT max(id) FROM {table}) + row_number() OVER (ORDER BY f) FROM fresh)"""


APPENDED_PLAYS_SQL = f"""
SELECT (SELECT max(id) FROM db_plays) + row_number() OVER (ORDER BY c.row_id) AS id,
  t.id AS play_type_fk, o.id AS offense_fk, d.id AS defense_fk, q.id AS quarter_fk,
  c.down, c.yards_to_go, c.side_of_field, c.yard_line, c.time_under, c.yards_gained
FROM csv_plays c
LEFT JOIN {_parent('db_play_type', [('name', 'play_type')])} t ON t.name IS NOT DISTINCT FROM c.play_type
LEFT JOIN {_parent('db_offense', [('team_name', 'offense_team'), ('score', 'offense_team_score')])} o
  ON o.team_name IS NOT DISTINCT FROM c.offense_team AND o.score IS NOT DISTINCT FROM c.offense_team_score
LEFT JOIN {_parent('db_defense', [('team_name', 'defense_team'), ('score', 'defense_team_score')])} d
  ON d.team_name IS NOT DISTINCT FROM c.defense_team AND d.score IS NOT DISTINCT FROM c.defense_team_score
LEFT JOIN {_parent('db_quarter', [('game_id', 'game_id'), ('number', 'quarter')])} q
  ON q.game_id IS NOT DISTINCT FROM c.game_id AND q.number IS NOT DISTINCT FROM c.quarter
"""
