"""Reference SQL (DuckDB dialect) for the jobs' reports, used by the tests."""

from yardline.plans.normalize_sql import (
    NORM_DEFENSE_SQL,
    NORM_GAME_SQL,
    NORM_OFFENSE_SQL,
    NORM_PLAY_TYPE_SQL,
    NORM_PLAYS_SQL,
    NORM_QUARTER_SQL,
    NORM_SEASON_SQL,
)
from yardline.plans.star_sql import (
    DIM_DEFENSE_SQL,
    DIM_GAME_SQL,
    DIM_GOAL_SQL,
    DIM_OFFENSE_SQL,
    DIM_POSITION_SQL,
    FACT_PLAYS_SQL,
)

_NORM = [("season", NORM_SEASON_SQL), ("game", NORM_GAME_SQL), ("quarter", NORM_QUARTER_SQL),
         ("offense", NORM_OFFENSE_SQL), ("defense", NORM_DEFENSE_SQL), ("play_type", NORM_PLAY_TYPE_SQL),
         ("plays", NORM_PLAYS_SQL)]

# Row count of each normalized table.
NORMALIZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) t{i}" for i, (n, sql) in enumerate(_NORM)
)

_DIM_TIME = "SELECT * FROM range(64)"
STAR_TABLE_SQL = [("dim_game", DIM_GAME_SQL), ("dim_offense", DIM_OFFENSE_SQL), ("dim_defense", DIM_DEFENSE_SQL),
         ("dim_time", _DIM_TIME), ("dim_position", DIM_POSITION_SQL), ("dim_goal", DIM_GOAL_SQL),
         ("fact_plays", FACT_PLAYS_SQL)]

# Each star table's reference SQL, in load order.
# Rows and key range of each star table (keys are 1..rows).
BUILD_STAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(CASE WHEN count(*) > 0 THEN 1 END AS BIGINT) AS min_key, "
    f"CAST(CASE WHEN count(*) > 0 THEN count(*) END AS BIGINT) AS max_key FROM ({sql}) t{i}"
    for i, (n, sql) in enumerate(STAR_TABLE_SQL)
)

# The play file after a CSV round trip equals the play file.
CSV_PLAYS_ROUNDTRIP_SQL = "SELECT * FROM csv_plays"
