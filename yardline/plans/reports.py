"""Reports over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.plans import star
from yardline.sources.tables import read_sources


def yardage_report(fact: DataFrame, games: DataFrame, offenses: DataFrame) -> DataFrame:
    """Plays and yards by season, attacking team and play type, with subtotals.

    ``level`` says how many of the three a row is grouped by (0: all plays), which
    tells a subtotal from the group of plays whose year, team or type is null.
    ``fact`` needs game_tk, offense_tk, play_type and yards_gained."""
    plays = (
        fact.join(games.select("game_tk", "year"), "game_tk", "left")
        .join(offenses.select("offense_tk", "team"), "offense_tk", "left")
    )
    level = 3 - F.bit_count(F.grouping_id())
    return plays.rollup("year", "team", "play_type").agg(
        level.cast("int").alias("level"), F.count("*").alias("plays"), F.sum("yards_gained").alias("yards"),
        F.avg("yards_gained").alias("yards_per_play"),
    ).select("level", "year", "team", "play_type", "plays", "yards", "yards_per_play")


def season_yardage(spark: SparkSession, folder: str) -> DataFrame:
    """Yardage by season, team and play type over the repaired star of ``folder``."""
    sources = read_sources(spark, folder)
    dims = star.build_dimensions(sources, repaired=True)
    keyed = star.look_up_keys(star.staged_plays(sources, repaired=True), dims)  # the fact, but for its own key
    return yardage_report(keyed, dims["dim_game"].df, dims["dim_offense"].df)
