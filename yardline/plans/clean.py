"""Raw feed to clean, typed plays; repeatable exact-size split.

The raw feed arrives with every field as text, missing values spelled as
tokens (``NA``, ``NULL``, ...), occasional junk in numeric fields and very
long free-text descriptions. Only the 16 kept columns are ever read, so the
parquet or CSV scan prunes the heavy text columns away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import parse_double, parse_int, parse_long, present
from yardline.operators.keys import number_rows
from yardline.plans.schema import FLAT_COLUMNS, FLAT_SCHEMA, KEPT_COLUMNS, RAW_COLUMNS
from yardline.sources.csv import read_csv, read_csv_text, write_csv
from yardline.sources.tables import read_table
from yardline.workspace import materialize, new_folder

_PARSERS = {"bigint": parse_long, "int": parse_int, "double": parse_double}


def _typed(raw: str, kind: str) -> Column:
    # No missing-value token reads as a number, so only text is compared with them.
    return present(F.col(raw)) if kind == "string" else _PARSERS[kind](F.col(raw))


def parsed_columns() -> list[Column]:
    """``row_id`` and the 16 kept columns, parsed from a raw line."""
    return [F.col("line_no").cast("bigint").alias("row_id"), *[_typed(r, t).alias(c) for r, c, t in KEPT_COLUMNS]]


def parse_raw_plays(raw: DataFrame) -> DataFrame:
    """One typed row per raw line: ``row_id`` = ``line_no`` and the 16 kept
    columns renamed. Missing tokens and unparseable numbers become null;
    text keeps its exact value. Repeated lines stay separate rows."""
    return raw.select(*parsed_columns())


def complete_rows(flat: DataFrame) -> DataFrame:
    """Rows with a value in every kept column (``dropna`` over the 16)."""
    return flat.dropna(how="any", subset=FLAT_COLUMNS)


def type_violations(raw: DataFrame) -> DataFrame:
    """Every present, non-token field of a kept numeric column that does not
    parse as its type, one row per line and column."""
    checks = [
        F.struct(
            F.lit(r).alias("raw_column"),
            F.col(r).alias("value"),
            F.lit(t).alias("expected_type"),
            (present(F.col(r)).isNotNull() & _PARSERS[t](F.col(r)).isNull()).alias("bad"),
        )
        for r, _, t in KEPT_COLUMNS
        if t != "string"
    ]
    return (
        raw.select(F.col("line_no").cast("bigint").alias("row_id"), F.inline(F.filter(F.array(*checks), lambda s: s["bad"])))
        .drop("bad")
    )


def sample_order(row_id: Column, seed: int) -> Column:
    """The sample's sort key: hex MD5 of '<seed>:<row_id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))


def sample_size(n: int, fraction: float) -> int:
    """round(fraction * n), halves to even."""
    return int(round(fraction * n))


#: Hexadecimal digits that one count tells apart: at most 65,536 buckets.
BUCKET_DIGITS = 4


def in_sample(rows: DataFrame, fraction: float, seed: int, *, bucket_rows: int = 100_000) -> tuple[Column, int, int]:
    """A condition that holds for exactly the sampled of ``rows``, the sample's size and the row count.

    The sample is the first part of the rows in sample order. Its last row is
    found by counting rows by the first digits of their hash, again within the
    bucket where the sample ends until that is small, and sorting that bucket
    alone. Only ``row_id`` (unique) is read, and no row is shuffled."""
    keyed = rows.select("row_id", sample_order(F.col("row_id"), seed).alias("_h"))
    prefix, size, left, n = "", None, None, 0
    while size is None or size > bucket_rows:
        digits = len(prefix) + BUCKET_DIGITS
        inside = keyed.where(F.col("_h").startswith(prefix))
        counts = sorted(tuple(r) for r in inside.groupBy(F.substring("_h", 1, digits)).count().collect())
        if size is None:
            n = sum(count for _, count in counts)
            k = left = sample_size(n, fraction)
            if not k:
                return F.lit(False), 0, n
        for prefix, size in counts:
            if left <= size:
                break
            left -= size
    last = keyed.where(F.col("_h").startswith(prefix)).orderBy("_h", "row_id").limit(left).collect()[-1]
    h = sample_order(F.col("row_id"), seed)
    return (h < last["_h"]) | ((h == last["_h"]) & (F.col("row_id") <= last["row_id"])), k, n


def exact_sample(rows: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly round(fraction * n) rows with their ranks:
    the first k in order of MD5('<seed>:<row_id>') then row_id. Independent of
    partitioning; only the sample is sorted."""
    ids = materialize(rows.select("row_id"), "sample-ids")
    sampled, _, _ = in_sample(ids, fraction, seed)
    keyed = ids.where(sampled).withColumn("_h", sample_order(F.col("row_id"), seed))
    return number_rows(keyed, ["_h", "row_id"], "sample_rank", label="sample").df.select("row_id", "sample_rank")


def split_branches(rows: DataFrame, fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, dict[str, int]]:
    """Tag every row 'csv' (in the exact sample) or 'db' (the complement).
    Both come from one condition, so they are disjoint and complete; the branch
    sizes come with them. ``rows`` is read several times: pass a stored table."""
    sampled, k, n = in_sample(rows, fraction, seed)
    branch = F.when(sampled, "csv").otherwise("db").alias("branch")
    return rows.select("row_id", branch, *FLAT_COLUMNS), {"db": n - k, "csv": k}


def split_and_write(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    *,
    fraction: float = 0.2,
    seed: int = 42,
) -> tuple[DataFrame, dict[str, int]]:
    """Clean the raw feed, split its complete plays and write each branch as
    a CSV folder (``<out_dir>/db``, ``<out_dir>/csv``) with row_id kept, and
    their row counts as a third (``<out_dir>/counts``).

    Returns the branches as read back from the written files, tagged with
    their branch, and the row count of each branch.
    """
    complete = materialize(complete_rows(parse_raw_plays(raw)), "complete-plays")
    tagged, counts = split_branches(complete, fraction, seed)
    written = []
    for branch in ("db", "csv"):
        path = f"{out_dir.rstrip('/')}/{branch}"
        write_csv(tagged.where(F.col("branch") == branch).drop("branch"), path)
        back = read_csv(spark, path, FLAT_SCHEMA)
        written.append(back.select("row_id", F.lit(branch).alias("branch"), *FLAT_COLUMNS))
    write_csv(spark.createDataFrame(list(counts.items()), "branch string, rows bigint"), f"{out_dir.rstrip('/')}/counts")
    return written[0].unionByName(written[1]), counts


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw feed CSV with every column as text (no inference), with
    ``line_no`` as a number."""
    df = read_csv_text(spark, path, RAW_COLUMNS)
    return df.withColumn("line_no", F.col("line_no").cast("bigint"))


def surrogate_play_keys(flat: DataFrame) -> DataFrame:
    """Number plays 1..n by game_id (nulls first) then row_id, gap-free.
    row_id is unique, so one very large game is split across partitions."""
    keyed = flat.select("row_id", "game_id")
    return number_rows(keyed, ["game_id", "row_id"], "play_key", label="play-keys").df.select(
        "row_id", "game_id", "play_key"
    )


# Entry points over a folder of parquet tables ----------------------------------


def raw_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric raw fields that are present but do not parse."""
    return type_violations(read_table(spark, folder, "raw_plays"))


def complete_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw lines with a value in all 16 kept columns."""
    return complete_rows(parse_raw_plays(read_table(spark, folder, "raw_plays")))


def exact_sample_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable 20% sample (seed 42) of the complete plays, with ranks."""
    return exact_sample(complete_plays(spark, folder).select("row_id"), 0.2, 42)


def play_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed line numbered 1..n by game, then line."""
    return surrogate_play_keys(parse_raw_plays(read_table(spark, folder, "raw_plays")))


# Entry points over a delivered raw file -------------------------------------------


def read_raw_plays(spark: SparkSession, path: str) -> DataFrame:
    """A raw feed CSV parsed to 16 typed columns, one row per line."""
    return parse_raw_plays(read_raw_csv(spark, path))


def preprocess(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Clean and split a raw feed CSV; both branches written as CSV and read back."""
    out, _ = split_and_write(spark, read_raw_csv(spark, path), out_dir or new_folder(spark, "preprocess"))
    return out
