"""End-to-end jobs: clean and split, normalize and load, build and load the star.

Jobs validate before they write: a job that would break a primary or foreign
key, or overwrite keys already in the target, fails before its first write.
Loads go parents first. Every completed table load is recorded in a load log
kept beside the tables, so an interrupted load can be finished exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.concurrent import run_all
from yardline.operators.keys import Numbered, number_rows
from yardline.operators.lookup import null_safe_on
from yardline.plans import star as star_plans
from yardline.plans.checks import star_findings
from yardline.plans.clean import split_and_write
from yardline.plans.normalize import constraint_findings, game_conflicts, normalize_flat
from yardline.plans.schema import FLAT_COLUMNS, FLAT_SCHEMA, NORMALIZED, NORMALIZED_ORDER, STAR, STAR_ORDER
from yardline.sources.batch_log import BatchLog, LoadRefused
from yardline.sources.csv import read_csv, write_csv
from yardline.sources.tables import Sources, conform, read_db_folder, read_sources, read_table
from yardline.sources.targets import FolderTarget, JdbcTarget
from yardline.workspace import materialize, new_folder

GAME_CONFLICTS = "game_conflicts"    # game ids with more than one set of attributes in the last normalized file
LOAD_LOG = "etl_load_log"


def fact_log(target: FolderTarget | JdbcTarget) -> BatchLog:
    """The log of the batches appended to a target's fact."""
    return BatchLog(target, "fact_plays", "fact_plays_tk")


def _first_rows(df: DataFrame, n: int = 20) -> list:
    """Up to ``n`` example findings. Counting first is one job over all
    partitions; a bare limit would scan partitions in growing rounds and,
    on clean data, run several jobs to prove there is nothing."""
    if df.count() == 0:
        return []
    return [tuple(r) for r in df.limit(n).collect()]


# Normalize ---------------------------------------------------------------------


@dataclass
class NormalizeResult:
    report: DataFrame      # table_name, rows
    conflicts: DataFrame   # game ids with conflicting attributes


def normalize_and_load(flat: DataFrame, target: FolderTarget | JdbcTarget) -> NormalizeResult:
    """Normalize flat plays into seven tables and replace the target's copies.

    Primary keys, unique columns and every foreign key are checked on the
    built tables before anything is dropped or written; then all seven tables
    are emptied and written anew, parents first. Game ids with conflicting
    attributes are written beside them as ``game_conflicts``."""
    spark = flat.sparkSession
    built = normalize_flat(flat)
    findings = constraint_findings(built.tables, built.rows)
    bad = _first_rows(findings)
    if bad:
        raise LoadRefused(f"normalized tables violate constraints, nothing written: {bad}")
    conflicts = materialize(game_conflicts(flat), "game-conflicts")
    for name in reversed(NORMALIZED_ORDER):  # empty all seven first, so old and new tables never mix
        target.write(spark.createDataFrame([], NORMALIZED[name].schema), name, mode="overwrite")
    for name in NORMALIZED_ORDER:
        target.write(built.tables[name], name, mode="append")
    target.write(conflicts, GAME_CONFLICTS, mode="overwrite")
    report = spark.createDataFrame([(n, built.rows[n]) for n in NORMALIZED_ORDER], "table_name string, rows bigint")
    return NormalizeResult(report, conflicts)


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """A flat play file (row_id and the 16 columns) with its declared types.

    The file is parsed once and stored as a table, as every build reads it many times."""
    return materialize(read_csv(spark, path, FLAT_SCHEMA), "play-file")


def read_normalized(target: FolderTarget | JdbcTarget) -> dict[str, DataFrame]:
    """The seven normalized tables of a target, in their declared layout."""
    return {n: conform(target.read(n), n) for n in NORMALIZED_ORDER}


# Star --------------------------------------------------------------------------


def star_report(target: FolderTarget | JdbcTarget) -> DataFrame:
    """table_name, rows, min_key, max_key, as the written tables hold them."""
    parts = []
    for name in STAR_ORDER:
        key = F.col(STAR[name].primary_key)
        parts.append(target.read(name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key")
        ))
    return reduce(DataFrame.unionAll, parts)


def build_and_write_star(sources: Sources, target: FolderTarget | JdbcTarget, *, repaired: bool = False) -> DataFrame:
    """Build the star once (each dimension materialized and reused by the
    fact) and write its seven tables, replacing earlier copies: the dimensions
    at the same time, then the fact."""
    built = star_plans.build_star(sources, repaired=repaired)
    *dimensions, fact = STAR_ORDER
    run_all({name: (lambda name=name: target.write(built.df(name), name, mode="overwrite")) for name in dimensions})
    target.write(built.df(fact), fact, mode="overwrite")
    return star_report(target)


def sources_report(sources: Sources) -> DataFrame:
    """(source, rows, columns) of every source; each is counted whole."""
    named = {n: sources.db[n] for n in NORMALIZED_ORDER} | ({} if sources.csv_plays is None else {"csv_plays": sources.csv_plays})
    return reduce(DataFrame.unionAll, [
        df.agg(F.lit(name).alias("source"), F.count("*").alias("rows"), F.lit(len(df.columns)).alias("columns"))
        for name, df in named.items()
    ])


def extract_files(spark: SparkSession, folder: str, csv_path: str | None) -> Sources:
    """The seven database tables as files of ``folder`` and the play file with declared types."""
    return Sources(read_db_folder(spark, folder), read_flat_csv(spark, csv_path) if csv_path else None)


def extract_sources(
    spark: SparkSession,
    db: JdbcTarget,
    csv_path: str | None,
    *,
    partitions: int = 8,
    tables: dict[str, str] | None = None,
) -> tuple[Sources, DataFrame]:
    """Read the seven database tables over JDBC, each split into parallel id
    ranges, and the play file with declared types. Returns the named set and
    a (source, rows, columns) report."""
    tables = tables or {n: n for n in NORMALIZED_ORDER}
    frames = {n: conform(db.read(tables[n], key="id", partitions=partitions), n) for n in NORMALIZED_ORDER}
    sources = Sources(frames, read_flat_csv(spark, csv_path) if csv_path else None)
    return sources, sources_report(sources)


def _log_complete(target, name: str, rows: int) -> None:
    spark = target.spark
    target.write(spark.createDataFrame([(name, rows)], "table_name string, rows bigint"), LOAD_LOG, mode="append")


def _logged(target) -> dict[str, int]:
    if not target.exists(LOAD_LOG):
        return {}
    return {r["table_name"]: int(r["rows"]) for r in target.read(LOAD_LOG).collect()}


def _refuse_existing_keys(target, built: star_plans.Star) -> None:
    for name in STAR_ORDER:
        key = STAR[name].primary_key
        n = built.rows(name)
        if n and target.exists(name):
            clash = target.read(name).where(F.col(key).between(1, n)).limit(1).count()
            if clash:
                raise LoadRefused(f"target table {name} already holds keys in 1..{n}; nothing written")


def run_etl(sources: Sources, target: FolderTarget | JdbcTarget) -> DataFrame:
    """Build, check and load the star: create missing target tables, refuse
    (writing nothing) if the star breaks its keys or the target already holds
    a key to be written, then append dimensions and finally the fact."""
    spark = sources.db["plays"].sparkSession
    built = star_plans.build_star(sources)
    bad = _first_rows(star_findings({n: built.df(n) for n in STAR_ORDER}))
    if bad:
        raise LoadRefused(f"star violates its keys, nothing written: {bad}")
    for name in STAR_ORDER:
        target.create_if_missing(name, STAR[name].schema, STAR[name])
    _refuse_existing_keys(target, built)
    report = []
    for i, name in enumerate(STAR_ORDER, start=1):
        target.write(built.df(name), name, mode="append")
        _log_complete(target, name, built.rows(name))
        report.append((i, name, built.rows(name)))
    return spark.createDataFrame(report, "load_order int, table_name string, rows_written bigint")


def extract_build_load(
    spark: SparkSession,
    db: JdbcTarget,
    csv_path: str | None,
    target: FolderTarget | JdbcTarget,
    *,
    partitions: int = 8,
) -> DataFrame:
    """The whole ETL in order: extract the database in parallel id ranges and
    the play file with declared types, build the star, check it, and load it
    dimensions first. Returns (load_order, table_name, rows_written)."""
    sources, _ = extract_sources(spark, db, csv_path, partitions=partitions)
    return run_etl(sources, target)


def resume_etl(sources: Sources, target: FolderTarget | JdbcTarget) -> DataFrame:
    """Finish an interrupted star load.

    A table whose load was logged and still has the logged row count is kept;
    a table present without such a record is partly written and is replaced by
    its full content; a missing table is written. The star is rebuilt from the
    same sources, and its keys are deterministic, so the final tables equal
    those of one uninterrupted run. A second call reports every table kept.
    Once batches have been appended the load is over: rebuilding a table would
    lose their rows, so the call is refused."""
    spark = sources.db["plays"].sparkSession
    if target.exists(fact_log(target).starts):
        raise LoadRefused("batches were appended after this load; resuming it would lose their rows")
    logged = _logged(target)
    current = {n: target.read(n).count() for n in STAR_ORDER if target.exists(n)}
    todo = [n for n in STAR_ORDER if not (n in logged and current.get(n) == logged[n])]
    built = star_plans.build_star(sources) if todo else None
    if built is not None:
        bad = _first_rows(star_findings({n: built.df(n) for n in STAR_ORDER}))
        if bad:
            raise LoadRefused(f"star violates its keys, nothing written: {bad}")
    report = []
    for name in STAR_ORDER:
        if name not in todo:
            report.append((name, current[name], "kept"))
            continue
        action = "replaced" if name in current else "written"
        target.write(built.df(name), name, mode="overwrite")
        _log_complete(target, name, built.rows(name))
        report.append((name, built.rows(name), action))
    return spark.createDataFrame(report, "table_name string, rows bigint, action string")


# Incremental batches -------------------------------------------------------------


def _new_members(existing: DataFrame, candidates: DataFrame, natural: list[str]) -> DataFrame:
    """Candidates whose natural key (null equal to null) is not in ``existing``."""
    known = existing.select(*[F.col(c).alias(f"_k_{c}") for c in natural])
    return candidates.join(known, null_safe_on(candidates, known, [(c, f"_k_{c}") for c in natural]), "left_anti")


def _max_key(df: DataFrame, key: str) -> int:
    return int(df.agg(F.max(key)).first()[0] or 0)


_BATCH_DIMS = {
    "dim_offense": ["team", "score"],
    "dim_defense": ["team", "score"],
    "dim_position": ["side_of_field", "yard_line"],
    "dim_goal": ["yards_to_go", "down"],
}


def _batch_members(name: str, batch: DataFrame) -> DataFrame:
    """File-side members of a batch under each dimension's own rules."""
    if name == "dim_game":
        return star_plans.pick_game_members(star_plans.game_candidates(None, batch))
    if name in ("dim_offense", "dim_defense"):
        side = name.split("_")[1]
        return star_plans.team_members(batch, f"{side}_team", f"{side}_team_score").distinct()
    if name == "dim_position":
        return batch.select("side_of_field", F.col("yard_line").cast("double")).distinct()
    return batch.select(F.col("yards_to_go").cast("int"), F.col("down").cast("double")).distinct()


def append_batch(target: FolderTarget | JdbcTarget, batch: DataFrame) -> DataFrame:
    """Add a batch of cleaned plays to an existing star in ``target``.

    Existing members and keys never change. New members get keys after the
    dimension's current maximum, in the dimension's key order; batch rows are
    looked up as the fact build does and get fact keys after the current
    maximum, in fact order. Row ids of committed batches are skipped, so
    applying the same batch twice appends nothing; the batch's row ids and key
    range are logged before its fact rows and committed after them, so a
    crash in between is recognised on the next call. Returns the appended
    fact rows."""
    spark = batch.sparkSession
    log = fact_log(target)
    log.settle()
    batch = materialize(log.unloaded(materialize(batch.select("row_id", *FLAT_COLUMNS), "batch-in")), "batch")
    if batch.limit(1).count() == 0:
        return spark.createDataFrame([], STAR["fact_plays"].schema)

    def merge(name: str) -> Numbered:
        spec = STAR[name]
        natural = ["game_id"] if name == "dim_game" else _BATCH_DIMS[name]
        existing = target.read(name)
        new = _new_members(existing, _batch_members(name, batch), natural)
        first = _max_key(existing, spec.primary_key) + 1
        numbered = number_rows(new, natural, spec.primary_key, start=first, label=f"{name}-new")
        if numbered.rows:
            target.write(numbered.df.select(*spec.columns), name, mode="append")
        merged = target.read(name)
        return Numbered(merged, merged.count())

    names = ["dim_game", "dim_offense", "dim_defense", "dim_position", "dim_goal"]
    dims: dict[str, Numbered] = run_all({n: (lambda n=n: merge(n)) for n in names})
    time = target.read("dim_time")
    dims["dim_time"] = Numbered(time, time.count())
    staged = star_plans.staged_union(None, star_plans.stage_csv(batch))
    keyed = star_plans.look_up_keys(staged, dims)
    first = log.last_key() + 1
    appended = star_plans.number_fact(keyed, start=first, label="fact-append")
    log.append(batch, appended.df, first, first + appended.rows - 1)
    return appended.df


# Whole chains ------------------------------------------------------------------


def raw_to_star_chain(spark: SparkSession, raw: DataFrame, work_dir: str) -> DataFrame:
    """Raw feed to star: split into CSV branches, normalize and load the
    database branch, then build and load the star from the normalized tables
    and the file branch. Returns the loaded fact."""
    work = work_dir.rstrip("/")
    split_and_write(spark, raw, f"{work}/split")
    db_flat = read_flat_csv(spark, f"{work}/split/db")
    normalized = FolderTarget(spark, f"{work}/database")
    normalize_and_load(db_flat, normalized)
    csv_branch = read_flat_csv(spark, f"{work}/split/csv")
    sources = Sources(read_normalized(normalized), csv_branch)
    warehouse = FolderTarget(spark, f"{work}/star")
    build_and_write_star(sources, warehouse)
    return warehouse.read("fact_plays")


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV (header, no index) and read it back with inferred
    types, widening integer columns back to the original widths."""
    write_csv(df, path)
    back = read_csv(spark, path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


# Entry points over a folder of parquet tables ----------------------------------


def normalize(spark: SparkSession, path: str) -> DataFrame:
    """Normalize a flat play file (CSV) into a fresh target; report table sizes."""
    target = FolderTarget(spark, new_folder(spark, "normalized"))
    return normalize_and_load(read_flat_csv(spark, path), target).report


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the star from the sources in ``folder``; report rows and key ranges."""
    target = FolderTarget(spark, new_folder(spark, "star"))
    return build_and_write_star(read_sources(spark, folder), target)


def raw_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain from the raw feed of ``folder``; returns the loaded fact."""
    return raw_to_star_chain(spark, read_table(spark, folder, "raw_plays"), new_folder(spark, "raw-to-star"))


def csv_plays_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The play file written as CSV and read back with inferred types."""
    return csv_roundtrip(spark, read_table(spark, folder, "csv_plays"), new_folder(spark, "csv-roundtrip"))
