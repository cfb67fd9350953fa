"""Declared table layouts of the three models: raw feed, normalized database, star.

Each spec is a plain ``StructType`` plus its keys, so the same generic
builders and checks serve every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
}


def ddl(text: str) -> StructType:
    """A flat schema from 'name type, ...' (usable before any session exists)."""
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(StructField(name.strip("`"), _TYPES[kind], True))
    return StructType(fields)


# The raw feed as delivered: every field text except the line number.
RAW_COLUMNS = [
    "line_no", "game_date", "game_id", "drive", "qtr", "down", "clock", "time_under",
    "time_secs", "side_of_field", "yrdln", "ydstogo", "posteam", "defensive_team",
    "play_desc", "play_type", "yards_gained", "passer", "rusher", "pos_team_score",
    "def_team_score", "home_team", "away_team", "season",
]
RAW_TEXT_SCHEMA = ddl(", ".join(f"`{c}` string" for c in RAW_COLUMNS))

# The 16 kept columns: (raw name, clean name, type).
KEPT_COLUMNS = [
    ("game_id", "game_id", "bigint"),
    ("qtr", "quarter", "int"),
    ("down", "down", "double"),
    ("time_under", "time_under", "int"),
    ("side_of_field", "side_of_field", "string"),
    ("yrdln", "yard_line", "double"),
    ("ydstogo", "yards_to_go", "int"),
    ("play_type", "play_type", "string"),
    ("season", "year", "int"),
    ("posteam", "offense_team", "string"),
    ("defensive_team", "defense_team", "string"),
    ("pos_team_score", "offense_team_score", "double"),
    ("def_team_score", "defense_team_score", "double"),
    ("yards_gained", "yards_gained", "int"),
    ("home_team", "home_team", "string"),
    ("away_team", "away_team", "string"),
]
FLAT_COLUMNS = [clean for _, clean, _ in KEPT_COLUMNS]

FLAT_SCHEMA = ddl(
    "row_id bigint, " + ", ".join(f"{clean} {t}" for _, clean, t in KEPT_COLUMNS)
)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns, primary key, unique columns and foreign keys."""

    name: str
    schema: StructType
    primary_key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, parent table)
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The operational database (normalized model); generated keys are bigint.
NORMALIZED = {
    "season": TableSpec("season", ddl("id bigint, year int"), "id", unique=("year",)),
    "game": TableSpec(
        "game", ddl("id bigint, season_fk bigint, home_team string, away_team string"), "id",
        foreign_keys=(("season_fk", "season"),),
    ),
    "quarter": TableSpec(
        "quarter", ddl("id bigint, game_id bigint, number int"), "id",
        foreign_keys=(("game_id", "game"),),
    ),
    "offense": TableSpec("offense", ddl("id bigint, score double, team_name string"), "id"),
    "defense": TableSpec("defense", ddl("id bigint, score double, team_name string"), "id"),
    "play_type": TableSpec("play_type", ddl("id bigint, name string"), "id", unique=("name",)),
    "plays": TableSpec(
        "plays",
        ddl(
            "id bigint, play_type_fk bigint, offense_fk bigint, defense_fk bigint, "
            "quarter_fk bigint, down double, yards_to_go int, side_of_field string, "
            "yard_line double, time_under int, yards_gained int"
        ),
        "id",
        foreign_keys=(
            ("play_type_fk", "play_type"),
            ("offense_fk", "offense"),
            ("defense_fk", "defense"),
            ("quarter_fk", "quarter"),
        ),
    ),
}
# Parents before children.
NORMALIZED_ORDER = ["season", "game", "quarter", "offense", "defense", "play_type", "plays"]

# The star schema; every surrogate key and reference to one is bigint.
STAR = {
    "dim_game": TableSpec(
        "dim_game", ddl("game_tk bigint, home_team string, away_team string, game_id string, year int"),
        "game_tk",
    ),
    "dim_offense": TableSpec("dim_offense", ddl("offense_tk bigint, team string, score double"), "offense_tk"),
    "dim_defense": TableSpec("dim_defense", ddl("defense_tk bigint, team string, score double"), "defense_tk"),
    "dim_time": TableSpec("dim_time", ddl("time_tk bigint, quarter int, time_under int"), "time_tk"),
    "dim_position": TableSpec(
        "dim_position", ddl("position_tk bigint, side_of_field string, yard_line double"), "position_tk"
    ),
    "dim_goal": TableSpec("dim_goal", ddl("goal_tk bigint, yards_to_go int, down double"), "goal_tk"),
    "fact_plays": TableSpec(
        "fact_plays",
        ddl(
            "fact_plays_tk bigint, game_tk bigint, defense_tk bigint, offense_tk bigint, "
            "position_tk bigint, goal_tk bigint, time_tk bigint, yards_gained int, play_type string"
        ),
        "fact_plays_tk",
        foreign_keys=(
            ("game_tk", "dim_game"),
            ("defense_tk", "dim_defense"),
            ("offense_tk", "dim_offense"),
            ("position_tk", "dim_position"),
            ("goal_tk", "dim_goal"),
            ("time_tk", "dim_time"),
        ),
    ),
}
# Dimensions first, the fact last.
STAR_ORDER = ["dim_game", "dim_offense", "dim_defense", "dim_time", "dim_position", "dim_goal", "fact_plays"]

FACT_COLUMNS = STAR["fact_plays"].columns

# Source tables as delivered by the operational database and the play file.
DB_TABLES = {
    "season": "db_season",
    "game": "db_game",
    "quarter": "db_quarter",
    "offense": "db_offense",
    "defense": "db_defense",
    "play_type": "db_play_type",
    "plays": "db_plays",
}
