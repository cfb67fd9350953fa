"""How codes are spelled across sources: play types, teams and games.

Spelling variants (padding, case) are what break lookups between the
database and the play file; these reports show where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import canonical
from yardline.operators.validate import union_all
from yardline.plans.star import games_with_season
from yardline.sources.tables import read_sources


def play_type_report(db: dict[str, DataFrame], csv: DataFrame) -> DataFrame:
    """Per canonical play type: distinct exact spellings over both sources,
    database rows and file rows carrying it."""
    cells = union_all([
        db["play_type"].select(F.col("name").alias("s"), F.lit(1).alias("db"), F.lit(0).alias("csv")),
        csv.select(F.col("play_type").alias("s"), F.lit(0).alias("db"), F.lit(1).alias("csv")),
    ]).where(F.col("s").isNotNull())
    per_spelling = cells.groupBy("s").agg(F.sum("db").alias("db"), F.sum("csv").alias("csv"))
    return per_spelling.groupBy(canonical("s").alias("canonical_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("db").cast("bigint").alias("db_ids"),
        F.sum("csv").cast("bigint").alias("csv_rows"),
    )


def team_report(db: dict[str, DataFrame], csv: DataFrame) -> DataFrame:
    """Per canonical team code over every team column of both sources:
    distinct exact spellings and the number of cells."""
    columns = [
        (db["game"], "home_team"), (db["game"], "away_team"),
        (db["offense"], "team_name"), (db["defense"], "team_name"), (db["plays"], "side_of_field"),
        (csv, "offense_team"), (csv, "defense_team"), (csv, "home_team"), (csv, "away_team"), (csv, "side_of_field"),
    ]
    cells = union_all([df.select(F.col(c).alias("s")) for df, c in columns]).where(F.col("s").isNotNull())
    per_spelling = cells.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy(canonical("s").alias("canonical_team")).agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("n").cast("bigint").alias("cells")
    )


def game_conflicts_between_sources(db: dict[str, DataFrame], csv: DataFrame) -> DataFrame:
    """Games present in both sources where some file tuple (year, canonical
    teams) differs from the database tuple, null equal to null."""
    dbt = games_with_season(db).select(
        F.col("game_id"), F.col("year").alias("db_year"),
        canonical("home_team").alias("db_home_team"), canonical("away_team").alias("db_away_team"),
    )
    filet = csv.select(
        F.col("game_id").cast("bigint").alias("game_id"), F.col("year").cast("int").alias("f_year"),
        canonical("home_team").alias("f_home"), canonical("away_team").alias("f_away"),
    ).distinct()
    joined = filet.join(dbt, "game_id")
    differs = ~(
        F.col("f_year").eqNullSafe(F.col("db_year"))
        & F.col("f_home").eqNullSafe(F.col("db_home_team"))
        & F.col("f_away").eqNullSafe(F.col("db_away_team"))
    )
    return (
        joined.where(differs)
        .groupBy("game_id", "db_year", "db_home_team", "db_away_team")
        .agg(F.count(F.lit(1)).cast("bigint").alias("file_variants"))
    )


def play_type_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each canonical play type in ``folder``."""
    s = read_sources(spark, folder)
    return play_type_report(s.db, s.csv_plays)


def team_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each canonical team code in ``folder``."""
    s = read_sources(spark, folder)
    return team_report(s.db, s.csv_plays)


def game_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Games on which the database and the play file disagree."""
    s = read_sources(spark, folder)
    return game_conflicts_between_sources(s.db, s.csv_plays)
