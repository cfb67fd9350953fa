"""Add new plays to an existing operational database.

Each play finds its parents by their values, exactly as stored and with null
equal to null, or creates them. Existing rows never change. Parents are
written before the plays; as they are found again by value, a run that broke
off in between is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.concurrent import run_all
from yardline.operators.keys import number_rows
from yardline.operators.lookup import null_safe_on
from yardline.plans.schema import FLAT_COLUMNS, NORMALIZED
from yardline.sources.batch_log import BatchLog
from yardline.sources.targets import FolderTarget, JdbcTarget
from yardline.workspace import materialize

#: The values a parent is found by: (its column, the play's column).
NATURAL_KEYS = {
    "season": [("year", "year")],
    "quarter": [("game_id", "game_id"), ("number", "quarter")],
    "offense": [("team_name", "offense_team"), ("score", "offense_team_score")],
    "defense": [("team_name", "defense_team"), ("score", "defense_team_score")],
    "play_type": [("name", "play_type")],
}


def _known(target: FolderTarget | JdbcTarget, name: str) -> DataFrame:
    """Each natural key of a table once, with its smallest id."""
    return target.read(name).groupBy(*[column for column, _ in NATURAL_KEYS[name]]).agg(F.min("id").alias("id"))


def _with_ids(rows: DataFrame, parents: DataFrame, name: str, fk: str) -> DataFrame:
    """``rows`` with the id of each one's parent as ``fk``."""
    right = parents.select(F.col("id").alias(fk), *[F.col(column).alias(f"_p_{column}") for column, _ in NATURAL_KEYS[name]])
    pairs = [(play, f"_p_{column}") for column, play in NATURAL_KEYS[name]]
    return rows.join(right, null_safe_on(rows, right, pairs), "left").drop(*[p for _, p in pairs])


def _create_missing(target: FolderTarget | JdbcTarget, name: str, batch: DataFrame) -> None:
    """Append the parents that no row of the table matches, in order of first appearance."""
    keys = NATURAL_KEYS[name]
    seen = batch.groupBy(*[F.col(play).alias(column) for column, play in keys]).agg(F.min("row_id").alias("_first"))
    known = target.read(name).select(*[F.col(column).alias(f"_k_{column}") for column, _ in keys])
    new = seen.join(known, null_safe_on(seen, known, [(column, f"_k_{column}") for column, _ in keys]), "left_anti")
    last = target.read(name).agg(F.max("id")).first()[0] or 0
    numbered = number_rows(new, ["_first"], "id", start=int(last) + 1, label=f"new-{name}")
    if numbered.rows:
        target.write(numbered.df.select(*NORMALIZED[name].columns), name, mode="append")


def _create_missing_games(target: FolderTarget | JdbcTarget, batch: DataFrame) -> None:
    """Append the games whose id the table lacks, with the values of their first row."""
    first = batch.groupBy("game_id").agg(F.min_by(F.struct("year", "home_team", "away_team"), "row_id").alias("first"))
    known = target.read("game").select(F.col("id").alias("game_id"))
    new = first.join(known, "game_id", "left_anti").select("game_id", "first.*")
    games = _with_ids(new, _known(target, "season"), "season", "season_fk").withColumnRenamed("game_id", "id")
    games = materialize(games.select(*NORMALIZED["game"].columns), "new-games")  # read before the table it goes to is written
    if not games.isEmpty():
        target.write(games, "game", mode="append")


def append_plays(target: FolderTarget | JdbcTarget, batch: DataFrame) -> DataFrame:
    """Append a file of plays (row_id and the 16 columns) to the seven tables of ``target``.

    Returns the appended plays. Row ids that were loaded before are skipped, so
    the same batch appends nothing the second time."""
    log = BatchLog(target, "plays", "id", prefix="plays")
    log.settle()
    batch = materialize(log.unloaded(materialize(batch.select("row_id", *FLAT_COLUMNS), "plays-in")), "new-plays")
    if batch.isEmpty():
        return target.spark.createDataFrame([], NORMALIZED["plays"].schema)

    def games_and_quarters() -> None:
        _create_missing(target, "season", batch)
        _create_missing_games(target, batch)
        _create_missing(target, "quarter", batch)

    others = {name: (lambda name=name: _create_missing(target, name, batch)) for name in ("offense", "defense", "play_type")}
    run_all({"quarter": games_and_quarters} | others)
    plays = batch
    for name in ("play_type", "offense", "defense", "quarter"):
        plays = _with_ids(plays, _known(target, name), name, f"{name}_fk")
    first = log.last_key() + 1
    columns = NORMALIZED["plays"].columns
    numbered = number_rows(plays.select("row_id", *columns[1:]), ["row_id"], "id", start=first, label="plays-append")
    appended = numbered.df.select(*columns)
    log.append(batch, appended, first, first + numbered.rows - 1)
    return appended
