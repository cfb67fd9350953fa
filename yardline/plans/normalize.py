"""Flat plays to the seven tables of the operational database.

Each entity table holds the distinct values of some flat columns, exactly as
read (no trimming or case folding, null equal to null), numbered 1..n by first
appearance in file order (the smallest row_id carrying the value). That is
the id a fresh auto-increment table gives when rows are inserted in order.
The plays table keeps every flat row and swaps its entity values for ids.

Every step is a grouping or a join; numbering uses the distributed scheme of
``operators.keys``, so no step funnels rows through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.concurrent import run_all
from yardline.operators.keys import Numbered, first_seen_ids, number_rows
from yardline.operators.lookup import null_safe_on
from yardline.operators.validate import dangling_references, row_differences, union_all, unique_violations
from yardline.plans.schema import FLAT_COLUMNS, FLAT_SCHEMA, NORMALIZED, NORMALIZED_ORDER
from yardline.sources.tables import read_db_folder, read_table
from yardline.workspace import materialize

# Entity tables: (table, flat member columns, renamed output columns in declared order).
_ENTITIES = {
    "season": (["year"], {"year": "year"}),
    "quarter": (["game_id", "quarter"], {"game_id": "game_id", "quarter": "number"}),
    "offense": (["offense_team", "offense_team_score"], {"offense_team_score": "score", "offense_team": "team_name"}),
    "defense": (["defense_team", "defense_team_score"], {"defense_team_score": "score", "defense_team": "team_name"}),
    "play_type": (["play_type"], {"play_type": "name"}),
}


@dataclass
class Normalized:
    """The seven tables with their exact row counts."""

    tables: dict[str, DataFrame]
    rows: dict[str, int]


def entity_table(flat: DataFrame, name: str) -> Numbered:
    """One entity table (season, quarter, offense, defense or play_type)."""
    members, renames = _ENTITIES[name]
    numbered = first_seen_ids(flat, members, "row_id", "id", label=f"norm-{name}")
    spec = NORMALIZED[name]
    out = numbered.df.select("id", *[F.col(src).alias(dst) for src, dst in renames.items()])
    return Numbered(out.select(*spec.columns), numbered.rows)


def game_table(flat: DataFrame, season: Numbered) -> Numbered:
    """One row per game_id; year and teams of the game's first row."""
    first = flat.groupBy("game_id").agg(
        F.min_by(F.struct("year", "home_team", "away_team"), F.col("row_id")).alias("_f")
    )
    s = season.df
    games = first.join(s, first["_f.year"].eqNullSafe(s["year"]), "left").select(
        F.col("game_id").cast("bigint").alias("id"),
        s["id"].alias("season_fk"),
        F.col("_f.home_team").alias("home_team"),
        F.col("_f.away_team").alias("away_team"),
    )
    stored = materialize(games, "norm-game")
    return Numbered(stored, stored.count())


def plays_table(flat: DataFrame, entities: dict[str, Numbered]) -> Numbered:
    """One row per flat row, id = rank of row_id, with four foreign keys."""
    links = [
        ("play_type", [("play_type", "name")], "play_type_fk"),
        ("offense", [("offense_team", "team_name"), ("offense_team_score", "score")], "offense_fk"),
        ("defense", [("defense_team", "team_name"), ("defense_team_score", "score")], "defense_fk"),
        ("quarter", [("game_id", "game_id"), ("quarter", "number")], "quarter_fk"),
    ]
    out = flat
    for table, pairs, fk in links:
        member = entities[table].df
        right = member.select(F.col("id").alias(fk), *[F.col(b).alias(f"_{fk}_{b}") for _, b in pairs])
        cond = null_safe_on(out, right, [(a, f"_{fk}_{b}") for a, b in pairs])
        out = out.join(right, cond, "left").drop(*[f"_{fk}_{b}" for _, b in pairs])
    spec = NORMALIZED["plays"]
    attrs = [c for c in spec.columns if c not in ("id", "play_type_fk", "offense_fk", "defense_fk", "quarter_fk")]
    numbered = number_rows(
        out.select("row_id", "play_type_fk", "offense_fk", "defense_fk", "quarter_fk", *attrs),
        ["row_id"],
        "id",
        label="norm-plays",
    )
    return Numbered(numbered.df.select(*spec.columns), numbered.rows)


def normalize_flat(flat: DataFrame) -> Normalized:
    """All seven tables from a flat play frame (row_id gives file order)."""
    tasks = {name: (lambda n=name: entity_table(flat, n)) for name in _ENTITIES}
    entities = run_all(tasks)
    entities["game"] = game_table(flat, entities["season"])
    entities["plays"] = plays_table(flat, entities)
    return Normalized(
        {n: entities[n].df for n in NORMALIZED_ORDER},
        {n: entities[n].rows for n in NORMALIZED_ORDER},
    )


def game_conflicts(flat: DataFrame) -> DataFrame:
    """Game ids carrying more than one (year, home_team, away_team) tuple.

    Counting distinct tuples per game aggregates map-side first, so one very
    large game never ships all of its rows to a single task."""
    per_tuple = flat.groupBy("game_id", F.struct("year", "home_team", "away_team").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first")
    )
    return (
        per_tuple.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.min("first").alias("first_row_id"),
        )
        .where(F.col("variants") > 1)
        .select(
            F.col("game_id").cast("bigint"),
            F.col("variants").cast("bigint"),
            F.col("rows").cast("bigint"),
            F.col("first_row_id").cast("bigint"),
        )
    )


def constraint_findings(tables: dict[str, DataFrame], rows: dict[str, int] | None = None) -> DataFrame:
    """Primary key, unique and foreign key violations of the seven tables,
    as (table_name, column_name, value, occurrences) rows."""
    rows = rows or {}
    frames = []
    for name in NORMALIZED_ORDER:
        spec = NORMALIZED[name]
        frames.append(unique_violations(tables[name], name, spec.primary_key, primary=True))
        for u in spec.unique:
            frames.append(unique_violations(tables[name], name, u, primary=False))
    for name in NORMALIZED_ORDER:
        spec = NORMALIZED[name]
        for fk, parent in spec.foreign_keys:
            dangling = dangling_references(
                tables[name], name, fk, tables[parent], NORMALIZED[parent].primary_key,
            )
            frames.append(
                dangling.groupBy("child_table", "fk_column", "fk_value").agg(F.count(F.lit(1)).alias("n")).select(
                    F.col("child_table").alias("table_name"),
                    F.col("fk_column").alias("column_name"),
                    F.col("fk_value").cast("string").alias("value"),
                    F.col("n").cast("bigint").alias("occurrences"),
                )
            )
    return union_all(frames)


def _flat_sources() -> dict[str, str]:
    """Where each flat column lives after normalizing, as ``table.column``."""
    places = {c: f"plays.{c}" for c in FLAT_COLUMNS}
    for table, (_, renames) in _ENTITIES.items():
        places |= {flat: f"{table}.{column}" for flat, column in renames.items()}
    return places | {"game_id": "game.id", "home_team": "game.home_team", "away_team": "game.away_team"}


def with_parents(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """A table's rows and those they point at, one struct column per table.

    Follows the declared foreign keys upwards and drops rows with a broken
    link. Parents are joined to their own parents first, so the rows of a large
    table pass one join for each of its own keys.
    """
    rows = tables[name].select(F.struct(*NORMALIZED[name].columns).alias(name))
    for column, parent in NORMALIZED[name].foreign_keys:
        rows = rows.join(with_parents(tables, parent), F.col(f"{name}.{column}") == F.col(f"{parent}.{NORMALIZED[parent].primary_key}"))
    return rows


def rejoin(tables: dict[str, DataFrame]) -> DataFrame:
    """The 16 flat columns rebuilt from the seven tables, in play id order."""
    places = _flat_sources()
    flat = [F.col(places[c]).alias(c) for c in FLAT_COLUMNS]
    return with_parents(tables, "plays").select(F.col("plays.id").alias("play_id"), *flat).orderBy("play_id")


def roundtrip_findings(flat: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Where re-joined tables differ from the flat input.

    The play with id i stands for the input row of rank i by row_id. One row
    per (row_id, column_name) that differs (null equals null, doubles within
    rtol 1e-5 / atol 1e-8), '*' for a play the joins lost, and one
    (null, '#order') row if the rebuilt columns come in another order.
    """
    rebuilt = rejoin(tables)
    rebuilt_cols = rebuilt.columns[1:]
    ranked = number_rows(flat.select("row_id", *FLAT_COLUMNS), ["row_id"], "_rank", label="roundtrip").df
    doubles = {f.name for f in FLAT_SCHEMA.fields if f.dataType.typeName() == "double"}
    diffs = row_differences(ranked, rebuilt.withColumnRenamed("play_id", "_rank"), "_rank", FLAT_COLUMNS, float_columns=doubles)
    # Report by input row_id; a play the joins lost shows as '*' with null values.
    ids = ranked.select("_rank", "row_id")
    findings = diffs.join(ids, "_rank").select(
        "row_id", "column_name",
        F.when(F.col("column_name") != "*", F.col("expected")).alias("expected"),
        F.when(F.col("column_name") != "*", F.col("actual")).alias("actual"),
    )
    given = [c for c in flat.columns if c != "row_id"]
    if rebuilt_cols != given:
        spark = flat.sparkSession
        order = spark.createDataFrame([(None, "#order", ",".join(given), ",".join(rebuilt_cols))],
                                      "row_id bigint, column_name string, expected string, actual string")
        findings = findings.unionByName(order)
    return findings


# Entry points over a folder of parquet tables ----------------------------------


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_plays")


def norm_season(spark: SparkSession, folder: str) -> DataFrame:
    """Season table of the play file in ``folder``."""
    return entity_table(_flat(spark, folder), "season").df


def norm_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter table of the play file in ``folder``."""
    return entity_table(_flat(spark, folder), "quarter").df


def norm_offense(spark: SparkSession, folder: str) -> DataFrame:
    """Offense table (team spelling and score) of the play file in ``folder``."""
    return entity_table(_flat(spark, folder), "offense").df


def norm_defense(spark: SparkSession, folder: str) -> DataFrame:
    """Defense table (team spelling and score) of the play file in ``folder``."""
    return entity_table(_flat(spark, folder), "defense").df


def norm_play_type(spark: SparkSession, folder: str) -> DataFrame:
    """Play type table of the play file in ``folder``."""
    return entity_table(_flat(spark, folder), "play_type").df


def norm_game(spark: SparkSession, folder: str) -> DataFrame:
    """Game table of the play file in ``folder``."""
    flat = _flat(spark, folder)
    return game_table(flat, entity_table(flat, "season")).df


def norm_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays table, with its four foreign keys, of the play file in ``folder``."""
    flat = _flat(spark, folder)
    entities = run_all({name: (lambda n=name: entity_table(flat, n)) for name in ("play_type", "offense", "defense", "quarter")})
    return plays_table(flat, entities).df


def conflicting_games(spark: SparkSession, folder: str) -> DataFrame:
    """Game ids of the play file with more than one (year, teams) tuple."""
    return game_conflicts(_flat(spark, folder))


def rejoin_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The database tables of ``folder`` re-joined to flat plays."""
    return rejoin(read_db_folder(spark, folder))


def roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the play file, re-join, and list every difference from the input."""
    flat = _flat(spark, folder)
    return roundtrip_findings(flat, normalize_flat(flat).tables)
