"""Constraint checks and reconciliation, each returning a table of findings.

An empty result means the data is clean. Checks are aggregations and
anti-joins, so they scale like any other shuffle and never collect rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, table: str, column: str, *, primary: bool) -> DataFrame:
    """Repeated values of ``column`` (and, for a primary key, nulls), one row
    per (table_name, column_name, value as text) with its occurrences."""
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = (F.col("occurrences") > 1) & F.col("_v").isNotNull()
    if primary:
        bad = bad | F.col("_v").isNull()
    return counts.where(bad).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def dangling_references(
    child: DataFrame,
    child_table: str,
    fk: str,
    parent: DataFrame,
    parent_key: str,
    *,
    child_key: str = "id",
) -> DataFrame:
    """Child rows whose non-null ``fk`` equals no parent key."""
    keys = parent.select(F.col(parent_key).alias("_pk"))
    return (
        child.where(F.col(fk).isNotNull())
        .join(keys, F.col(fk) == F.col("_pk"), "left_anti")
        .select(
            F.lit(child_table).alias("child_table"),
            F.lit(fk).alias("fk_column"),
            F.col(child_key).cast("bigint").alias("child_id"),
            F.col(fk).cast("bigint").alias("fk_value"),
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def compare_columns(expected: list[str], actual: list[str]) -> list[str]:
    """Positions where two column lists differ, as readable findings."""
    out = []
    for i in range(max(len(expected), len(actual))):
        e = expected[i] if i < len(expected) else None
        a = actual[i] if i < len(actual) else None
        if e != a:
            out.append(f"position {i + 1}: expected {e!r}, got {a!r}")
    return out


def close_enough(a, b, rtol: float = 1e-5, atol: float = 1e-8):
    """Null-safe equality with a float tolerance, as a Column."""
    return a.eqNullSafe(b) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b))
    )


def row_differences(
    expected: DataFrame,
    actual: DataFrame,
    key: str,
    columns: list[str],
    *,
    float_columns: set[str] = frozenset(),
    rtol: float = 1e-5,
    atol: float = 1e-8,
) -> DataFrame:
    """Cell-by-cell differences of two tables matched on ``key``.

    One row per (key, column_name) whose values differ (null equals null;
    ``float_columns`` within the tolerances), with both values as text, and
    one row with column_name '*' per key present on one side only (expected
    or actual null). Both sides are shuffled once on the key; nothing is
    collected."""
    e = expected.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_e_{c}") for c in columns], F.lit(True).alias("_in_e"))
    a = actual.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    joined = e.join(a, "_k", "full_outer")
    both = F.col("_in_e").isNotNull() & F.col("_in_a").isNotNull()
    checks = [
        F.struct(
            F.lit("*").alias("column_name"),
            F.when(F.col("_in_e").isNotNull(), F.lit("present")).alias("expected"),
            F.when(F.col("_in_a").isNotNull(), F.lit("present")).alias("actual"),
            (~both).alias("bad"),
        )
    ]
    for c in columns:
        ev, av = F.col(f"_e_{c}"), F.col(f"_a_{c}")
        same = close_enough(ev, av, rtol, atol) if c in float_columns else ev.eqNullSafe(av)
        checks.append(
            F.struct(
                F.lit(c).alias("column_name"),
                ev.cast("string").alias("expected"),
                av.cast("string").alias("actual"),
                (both & ~same).alias("bad"),
            )
        )
    return (
        joined.select(F.col("_k").alias(key), F.inline(F.filter(F.array(*checks), lambda s: s["bad"])))
        .drop("bad")
    )


def multiset_differences(expected: DataFrame, actual: DataFrame, columns: list[str], *, buckets: int = 4096) -> DataFrame:
    """Rows (of ``columns``) that two tables hold a different number of times, with both numbers.

    For tables without a key or a common order. Null equals null, and both
    tables must have the same types. Rows fall into buckets by a hash; each side
    sums the rows and hashes of a bucket, and only buckets whose sums differ are
    compared row by row. Nearly equal tables are thus read but hardly shuffled."""
    bucket = F.pmod(F.col("_h"), F.lit(buckets)).alias("_bucket")

    def hashed(df: DataFrame) -> DataFrame:
        filled = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]  # a null alone leaves a hash as it is
        return df.select(*columns, F.xxhash64(*filled).alias("_h"))

    def sums(df: DataFrame, side: str) -> DataFrame:
        low, high = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("_h", 32)
        return df.groupBy(bucket).agg(F.struct(F.count("*"), F.sum(low), F.sum(high)).alias(side))

    e, a = hashed(expected), hashed(actual)
    unequal = sums(e, "_e").join(sums(a, "_a"), "_bucket", "full_outer").where(~F.col("_e").eqNullSafe(F.col("_a"))).select("_bucket")
    sides = e.withColumns({"_n": F.lit(1), "_m": F.lit(0)}).unionAll(a.withColumns({"_n": F.lit(0), "_m": F.lit(1)}))
    suspects = sides.withColumn("_bucket", bucket).join(F.broadcast(unequal), "_bucket", "left_semi")  # at most ``buckets`` rows
    counted = suspects.groupBy(*columns).agg(F.sum("_n").alias("expected_rows"), F.sum("_m").alias("actual_rows"))
    return counted.where("expected_rows != actual_rows")
