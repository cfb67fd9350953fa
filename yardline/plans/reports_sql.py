"""DuckDB reference SQL of the reports and star comparisons."""

from yardline.plans.star_sql import DIM_GAME_SQL, DIM_OFFENSE_REPAIRED_SQL, FACT_PLAYS_REPAIRED_SQL

SEASON_YARDAGE_SQL = f"""
WITH fact AS ({FACT_PLAYS_REPAIRED_SQL}), games AS ({DIM_GAME_SQL}), offenses AS ({DIM_OFFENSE_REPAIRED_SQL}),
plays AS (
  SELECT g.year, o.team, f.play_type, f.yards_gained
  FROM fact f LEFT JOIN games g USING (game_tk) LEFT JOIN offenses o USING (offense_tk))
SELECT 3 - grouping(year) - grouping(team) - grouping(play_type) AS level, year, team, play_type,
  count(*) AS plays, sum(yards_gained)::BIGINT AS yards, avg(yards_gained) AS yards_per_play
FROM plays GROUP BY ROLLUP (year, team, play_type)
"""
