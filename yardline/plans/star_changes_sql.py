"""DuckDB reference SQL of stars that grow: appended plays and replaced games."""

from yardline.plans import star_sql
from yardline.plans.clean_sql import COMPLETE_PLAYS_SQL
from yardline.plans.star_sql import canon, fact_sql


def _grown(old: str, key: str, columns: str, natural: list[str], members: str) -> str:
    """A dimension with the members it lacks, keyed after its own."""
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM m.{c}" for c in natural)
    order = ", ".join(f"m.{c} NULLS FIRST" for c in natural)
    return f"""
SELECT {key}, {columns} FROM ({old}) UNION ALL
SELECT coalesce((SELECT max({key}) FROM ({old})), 0) + row_number() OVER (ORDER BY {order}), {columns}
FROM (SELECT DISTINCT * FROM ({members})) m WHERE NOT EXISTS (SELECT 1 FROM ({old}) o WHERE {same})"""


def _games(plays: str) -> str:
    return f"""
SELECT game_id, year, home_team, away_team FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY year NULLS FIRST, home_team NULLS FIRST, away_team NULLS FIRST) AS rn
  FROM (SELECT CAST(game_id AS VARCHAR) AS game_id, year, {canon('home_team')} AS home_team, {canon('away_team')} AS away_team FROM {plays}))
WHERE rn = 1"""


def _grown_dims(plays: str, game: str, offense: str, defense: str, time: str, position: str, goal: str, repaired: bool) -> list[str]:
    """The six dimensions with what ``plays`` add to them."""
    def team(side: str) -> str:
        kept = f" WHERE {side}_team IS NOT NULL AND {side}_team_score IS NOT NULL" if repaired else ""
        return f"SELECT {canon(side + '_team')} AS team, CAST({side}_team_score AS DOUBLE) AS score FROM {plays}{kept}"

    side = canon("side_of_field") if repaired else "side_of_field"
    filled = "WHERE side_of_field IS NOT NULL AND yard_line IS NOT NULL" if repaired else ""
    return [
        _grown(game, "game_tk", "home_team, away_team, game_id, year", ["game_id"], _games(plays)),
        _grown(offense, "offense_tk", "team, score", ["team", "score"], team("offense")),
        _grown(defense, "defense_tk", "team, score", ["team", "score"], team("defense")),
        time,
        _grown(position, "position_tk", "side_of_field, yard_line", ["side_of_field", "yard_line"],
               f"SELECT {side} AS side_of_field, yard_line FROM {plays} {filled}"),
        _grown(goal, "goal_tk", "yards_to_go, down", ["yards_to_go", "down"], f"SELECT yards_to_go, down FROM {plays}"),
    ]


_VALUES = """
  SELECT g.game_id, o.team AS offense_team, o.score AS offense_score, d.team AS defense_team, d.score AS defense_score,
    t.quarter, t.time_under, p.side_of_field, p.yard_line, l.yards_to_go, l.down, f.yards_gained, f.play_type
  FROM ({fact}) f LEFT JOIN ({game}) g USING (game_tk) LEFT JOIN ({offense}) o USING (offense_tk) LEFT JOIN ({defense}) d USING (defense_tk)
  LEFT JOIN ({time}) t USING (time_tk) LEFT JOIN ({position}) p USING (position_tk) LEFT JOIN ({goal}) l USING (goal_tk)"""


def _values(fact: str, dims: list[str]) -> str:
    return _VALUES.format(fact=fact, **dict(zip(("game", "offense", "defense", "time", "position", "goal"), dims, strict=True)))


_FIRST_DIMS = [star_sql.DIM_GAME_DB_ONLY, star_sql.EMPTY_TEAM.format("offense"), star_sql.EMPTY_TEAM.format("defense"),
               star_sql.DIM_TIME_SQL, star_sql.DIM_POSITION_DB_ONLY, star_sql.DIM_GOAL_DB_ONLY]
_APPENDED_DIMS = _grown_dims("csv_plays", *_FIRST_DIMS, repaired=False)
_REBUILT_DIMS = [star_sql.DIM_GAME_SQL, star_sql.DIM_OFFENSE_SQL, star_sql.DIM_DEFENSE_SQL, star_sql.DIM_TIME_SQL,
                 star_sql.DIM_POSITION_SQL, star_sql.DIM_GOAL_SQL]

APPEND_VS_REBUILD_SQL = f"""
WITH appended AS ({_values(star_sql.STAR_WITHOUT_CSV_SQL, _FIRST_DIMS)} UNION ALL {_values(fact_sql(star_sql.STAGE_CSV_SQL, *_APPENDED_DIMS), _APPENDED_DIMS)}),
rebuilt AS ({_values(star_sql.FACT_PLAYS_SQL, _REBUILT_DIMS)}),
both_stars AS (SELECT *, 1 AS a, 0 AS r FROM appended UNION ALL SELECT *, 0, 1 FROM rebuilt)
SELECT * EXCLUDE (a, r), sum(a)::BIGINT AS appended_rows, sum(r)::BIGINT AS rebuilt_rows FROM both_stars GROUP BY ALL HAVING sum(a) != sum(r)
"""

_DELIVERED = f"({COMPLETE_PLAYS_SQL})"
_STAGED_DELIVERY = f"""
SELECT {canon('offense_team')} AS offense_team_name, offense_team_score AS offense_score, {canon('defense_team')} AS defense_team_name,
  defense_team_score AS defense_score, {canon('play_type')} AS play_type, quarter AS quarter_number, game_id, yards_gained, down,
  yards_to_go, {canon('side_of_field')} AS side_of_field, yard_line, time_under
FROM {_DELIVERED}"""
_TIME_WITH_DELIVERY = star_sql.DIM_TIME_REPAIRED_SQL.replace(
    "greatest(4,", f"greatest(4, coalesce((SELECT max(quarter) FROM {_DELIVERED}), 4),")
_CORRECTED_DIMS = _grown_dims(
    _DELIVERED, star_sql.DIM_GAME_SQL, star_sql.DIM_OFFENSE_REPAIRED_SQL, star_sql.DIM_DEFENSE_REPAIRED_SQL, _TIME_WITH_DELIVERY,
    star_sql.DIM_POSITION_REPAIRED_SQL, star_sql.DIM_GOAL_REPAIRED_SQL, repaired=True)

REPLACE_GAMES_SQL = f"""
WITH old AS ({star_sql.FACT_PLAYS_REPAIRED_SQL}), games AS ({star_sql.DIM_GAME_SQL}), added AS ({fact_sql(_STAGED_DELIVERY, *_CORRECTED_DIMS)})
SELECT * FROM old WHERE game_tk IS NULL OR game_tk NOT IN (
  SELECT game_tk FROM games WHERE game_id IN (SELECT CAST(game_id AS VARCHAR) FROM {_DELIVERED}))
UNION ALL SELECT (SELECT max(fact_plays_tk) FROM old) + fact_plays_tk, * EXCLUDE (fact_plays_tk) FROM added
"""
