"""What the raw feed says about games: drives, players, field position, chances to win.

Plays are ordered within their game by the clock. One game may hold a tenth of
all lines, so order is followed with ``operators.ordered``, which splits a game
over several tasks, and never with a window over a whole game.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import canonical, parse_double, parse_int, parse_long, present, strip_spaces
from yardline.operators.ordered import first_after, in_group_order
from yardline.plans.clean import parsed_columns
from yardline.plans.schema import FLAT_COLUMNS, RAW_COLUMNS
from yardline.sources.tables import read_table
from yardline.workspace import materialize

GROUP = ["game_id", "first_team", "second_team"]


def distinct_lines(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Lines that differ in more than their number, at the smallest ``line_no``, with ``columns`` as delivered.

    Lines are compared by two 64-bit hashes of all their fields, so long
    descriptions are read but never shuffled."""
    fields = [F.coalesce(F.col(c), F.lit("\\0")) for c in RAW_COLUMNS if c != "line_no"]
    keys = [F.xxhash64(*fields).alias("_h1"), F.xxhash64(F.lit(1), *fields).alias("_h2")]
    picked = raw.select(F.col("line_no").cast("bigint").alias("line_no"), *columns, *keys)
    return picked.groupBy("_h1", "_h2", *columns).agg(F.min("line_no").alias("line_no")).drop("_h1", "_h2")


# Drives --------------------------------------------------------------------------


def summarize_drives(raw: DataFrame) -> DataFrame:
    """One row per (game_id, drive): the team in possession, the clock at both
    ends, plays, yards and the points that the drive brought its team.

    Points are the team's next score shown after the drive minus the first one
    shown in it. Lines without a game, drive or clock are left out."""
    def code(name: str) -> Column:
        return canonical(present(F.col(name))).alias(name)

    lines = distinct_lines(raw, [
        "game_id", "drive", "time_secs", "posteam", "defensive_team", "pos_team_score", "def_team_score", "down", "yards_gained",
    ]).select(
        "line_no", parse_long(F.col("game_id")).alias("game_id"), parse_int(F.col("drive")).alias("drive"),
        parse_int(F.col("time_secs")).alias("secs"), code("posteam"), code("defensive_team"),
        parse_double(F.col("pos_team_score")).alias("pos_score"), parse_double(F.col("def_team_score")).alias("def_score"),
        parse_double(F.col("down")).isNotNull().alias("is_play"), parse_int(F.col("yards_gained")).alias("yards"),
    ).where("game_id is not null and drive is not null and secs is not null")
    lines = materialize(lines.withColumn("at", F.struct((-F.col("secs")).alias("clock"), "line_no")), "drive-lines")
    drives = lines.groupBy("game_id", "drive").agg(
        F.min_by("posteam", F.when(F.col("posteam").isNotNull(), F.col("at"))).alias("team"),
        F.max("secs").alias("start_secs"), F.min("secs").alias("end_secs"), F.max("at").alias("at"),
        F.count_if("is_play").alias("plays"), F.sum(F.when(F.col("is_play"), F.coalesce("yards", F.lit(0))).otherwise(0)).alias("yards"),
    )
    drives = materialize(drives, "drives")
    sides = F.array(F.struct(F.col("posteam").alias("team"), F.col("pos_score").alias("score")),
                    F.struct(F.col("defensive_team").alias("team"), F.col("def_score").alias("score")))
    shown = F.filter(sides, lambda s: s["team"].isNotNull() & s["score"].isNotNull())
    both = F.when((F.size(shown) == 2) & (shown[0]["team"] == shown[1]["team"]), F.slice(shown, 1, 1)).otherwise(shown)
    scores = lines.select("game_id", "drive", "at", F.inline(both))
    first = scores.groupBy("game_id", "drive", "team").agg(F.min_by("score", "at").alias("before"))
    # The drives' last lines take their places among the lines that show their team's score.
    ends = drives.where("team is not null").select("game_id", "team", "at", "drive", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_end"))
    marks = scores.select("game_id", "team", "at", "drive", "score", F.lit(False).alias("is_end")).unionByName(ends)
    order = [F.col("at").asc(), F.col("is_end").asc()]
    after = first_after(in_group_order(marks, ["game_id", "team"], order), ["game_id", "team"], F.col("score"), "after")
    after = after.where("is_end").select("game_id", "drive", "after")
    return drives.join(first, ["game_id", "drive", "team"], "left").join(after, ["game_id", "drive"], "left").select(
        "game_id", "drive", "team", "start_secs", "end_secs", "plays", "yards", (F.col("after") - F.col("before")).alias("points")
    )


# Players --------------------------------------------------------------------------


def player_totals(raw: DataFrame) -> DataFrame:
    """Plays and yards of every player as passer and as rusher, by season and team."""
    def name(column: str) -> Column:
        stripped = strip_spaces(present(F.col(column)))
        return F.when(stripped != "", stripped).alias(column)

    lines = distinct_lines(raw, ["season", "posteam", "passer", "rusher", "yards_gained"]).select(
        parse_int(F.col("season")).alias("season"), canonical(present(F.col("posteam"))).alias("team"),
        name("passer"), name("rusher"), F.coalesce(parse_int(F.col("yards_gained")), F.lit(0)).alias("yards"),
    )
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player")) for r in ("passer", "rusher")])
    named = lines.select("season", "team", "yards", F.inline(roles)).where("player is not null")
    return named.groupBy("season", "team", "player").agg(*[
        total.alias(f"{role}_{what}")
        for role in ("passer", "rusher")
        for what, total in (
            ("plays", F.count_if(F.col("role") == role)),
            ("yards", F.sum(F.when(F.col("role") == role, F.col("yards")).otherwise(0))),
        )
    ])


# Field position and chances ---------------------------------------------------------


def scored_plays(raw: DataFrame) -> DataFrame:
    """Complete plays with a clock and two different teams, in canonical codes.

    ``first_team`` and ``second_team`` are the two teams in text order,
    ``score`` holds their scores in that order, ``ahead`` is 1 if the offense
    comes first and -1 if not, and ``distance`` is how far its goal is away."""
    plays = raw.select(*parsed_columns(), parse_int(F.col("time_secs")).alias("secs")).dropna(subset=[*FLAT_COLUMNS, "secs"])
    plays = plays.withColumns({c: canonical(c) for c in ("offense_team", "defense_team", "side_of_field")})
    offense, defense = F.col("offense_team"), F.col("defense_team")
    own, other = F.col("offense_team_score"), F.col("defense_team_score")
    return plays.where(offense != defense).select(
        "row_id", "game_id", "secs", "down", "offense_team",
        F.least(offense, defense).alias("first_team"), F.greatest(offense, defense).alias("second_team"),
        F.when(offense < defense, F.struct(own.alias("a"), other.alias("b"))).otherwise(F.struct(other.alias("a"), own.alias("b"))).alias("score"),
        F.when(offense < defense, 1).otherwise(-1).alias("ahead"),
        F.when(F.col("side_of_field") == offense, 100 - F.col("yard_line")).otherwise(F.col("yard_line")).alias("distance"),
    )


def _lead(score: str) -> Column:
    """The offense's lead at a score."""
    return (F.col(f"{score}.a") - F.col(f"{score}.b")) * F.col("ahead")


def situation_values(raw: DataFrame) -> DataFrame:
    """The average next change in score by down and distance to the goal.

    The next play with another score is the one after the last play that still
    has the score of now, so two scans find it: each play's successor, then the
    first successor with another score than its predecessor."""
    plays = in_group_order(scored_plays(raw), GROUP, [F.col("secs").desc(), F.col("row_id").asc()])
    followed = materialize(first_after(plays, GROUP, F.col("score"), "next"), "play-successors")
    change = F.when(F.col("next") != F.col("score"), F.col("next"))
    changed = first_after(followed.withColumn("change", change), GROUP, F.col("change"), "later_change")
    changed = changed.withColumn("then", F.coalesce("change", "later_change"))
    return changed.groupBy("down", (F.floor(F.col("distance") / 10) * 10).cast("int").alias("yards_to_goal")).agg(
        F.count("*").alias("plays"), F.avg(F.coalesce(_lead("then") - _lead("score"), F.lit(0.0))).alias("expected_points")
    )


FEATURES = ["one", "lead", "late_lead", "far"]


def _chance(weights: np.ndarray) -> Column:
    return sum((F.col(x) * float(w) for x, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))


def fit_logistic(rows: DataFrame, features: list[str], label: str, *, tolerance: float = 1e-12) -> np.ndarray:
    """Weights that minimise the log loss of ``rows`` plus half their squared length.

    Newton's method: each round is one aggregation of the slope and curvature
    over all rows, and only those sums reach the driver."""
    y = F.col(label).cast("double")
    at, previous, best = np.zeros(len(features)), np.zeros(len(features)), np.inf
    for _ in range(100):
        z = sum((F.col(x) * float(w) for x, w in zip(features, at, strict=True)), F.lit(0.0))
        p = 1 / (1 + F.exp(-z))
        loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
        slopes = [F.sum(F.col(a) * (p - y)) for a in features]
        curves = [F.sum(F.col(a) * F.col(b) * p * (1 - p)) for a in features for b in features]
        total, *sums = (v or 0.0 for v in rows.agg(F.sum(loss), *slopes, *curves).first())
        total += at @ at / 2
        if total > best * (1 + 1e-12):  # stepped too far
            at = (at + previous) / 2
            continue
        slope = np.array(sums[: len(features)]) + at
        curve = np.array(sums[len(features) :]).reshape(len(features), -1) + np.eye(len(features))
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            break
        best, previous, at = total, at, at - step
    return at


def winning_chances(raw: DataFrame) -> DataFrame:
    """Every play of a decided game with the chance that its offense finishes ahead."""
    plays = scored_plays(raw)
    last = F.max_by("score", F.struct(-F.col("secs"), "row_id"))
    final = plays.groupBy(*GROUP).agg(last.alias("final")).where("final.a != final.b")
    lead = _lead("score") / 10
    late = 1 - F.greatest(F.lit(0), F.least(F.lit(3600), "secs")) / 3600
    judged = materialize(
        plays.join(final, GROUP).select(
            "row_id", "game_id", "offense_team", (_lead("final") > 0).alias("won"),
            F.lit(1.0).alias("one"), lead.alias("lead"), (lead * late).alias("late_lead"), (F.col("distance") / 100).alias("far"),
        ),
        "judged-plays",
    )
    z = _chance(fit_logistic(judged, FEATURES, "won"))
    return judged.select("row_id", "game_id", "offense_team", "won", (1 / (1 + F.exp(-z))).alias("win_probability"))


# Entry points over a folder of parquet tables ----------------------------------


def drive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every drive of the raw feed in ``folder``: team, clock, plays, yards and points."""
    return summarize_drives(read_table(spark, folder, "raw_plays"))


def player_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's plays and yards as passer and rusher, by season and team."""
    return player_totals(read_table(spark, folder, "raw_plays"))


def expected_points(spark: SparkSession, folder: str) -> DataFrame:
    """What a down and distance to the goal is worth in points."""
    return situation_values(read_table(spark, folder, "raw_plays"))


def win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the offense of every complete play is to finish ahead."""
    return winning_chances(read_table(spark, folder, "raw_plays"))
