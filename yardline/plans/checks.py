"""Constraint checks, reconciliation and diagnostics over sources and the star.

Each returns a table of findings; an empty table means clean data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.validate import dangling_references, union_all, unique_violations
from yardline.plans import star as star_plans
from yardline.plans.schema import DB_TABLES, NORMALIZED, NORMALIZED_ORDER, STAR, STAR_ORDER
from yardline.sources.tables import Sources, read_sources


def db_unique_findings(db: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated ids, and repeated declared-unique values (nulls ignored)."""
    frames = []
    for name in NORMALIZED_ORDER:
        spec, table = NORMALIZED[name], DB_TABLES[name]
        frames.append(unique_violations(db[name], table, spec.primary_key, primary=True))
        for u in spec.unique:
            frames.append(unique_violations(db[name], table, u, primary=False))
    return union_all(frames)


def db_foreign_key_findings(db: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent id."""
    frames = []
    for name in NORMALIZED_ORDER:
        for fk, parent in NORMALIZED[name].foreign_keys:
            frames.append(
                dangling_references(db[name], DB_TABLES[name], fk, db[parent], NORMALIZED[parent].primary_key)
            )
    return union_all(frames)


def _missing_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys that no dimension row has, from one pass over the fact."""
    links = STAR["fact_plays"].foreign_keys
    rows = tables["fact_plays"].select(*[key for key, _ in links])
    for key, dim in links:
        known = tables[dim].select(F.col(STAR[dim].primary_key).alias(f"_{key}")).distinct()
        rows = rows.join(known, F.col(key) == F.col(f"_{key}"), "left")
    misses = F.array(*[
        F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(), F.struct(F.lit(key).alias("column_name"), F.col(key).cast("bigint").alias("value")))
        for key, _ in links
    ])
    return rows.select(F.inline(F.array_compact(misses))).groupBy("column_name", "value").agg(F.count("*").alias("occurrences")).select(
        F.lit("fact_plays").alias("table_name"), "column_name", "value", F.lit("dangling reference").alias("problem"), "occurrences"
    )


def star_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated surrogate keys, and fact keys with no dimension row."""
    frames = []
    for name in STAR_ORDER:
        key = STAR[name].primary_key
        counts = tables[name].groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counts.where(F.col("value").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col("value").cast("bigint"),
                F.when(F.col("value").isNull(), "null key").otherwise("duplicate key").alias("problem"),
                F.col("occurrences").cast("bigint"),
            )
        )
    frames.append(_missing_members(tables))
    return union_all(frames)


def reconcile(sources: Sources, fact: DataFrame) -> DataFrame:
    """Rows and total yards gained: sources against the fact."""
    spark = fact.sparkSession
    plays = sources.db["plays"].agg(F.count(F.lit(1)).alias("n"), F.sum("yards_gained").alias("y")).first()
    n, y = int(plays["n"]), int(plays["y"] or 0)
    if sources.csv_plays is not None:
        c = sources.csv_plays.agg(F.count(F.lit(1)).alias("n"), F.sum("yards_gained").alias("y")).first()
        n, y = n + int(c["n"]), y + int(c["y"] or 0)
    expected = spark.createDataFrame([("rows", n), ("yards_gained", y)], "measure string, expected bigint")
    actual = fact.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("yards_gained"), F.lit(0)).alias("yards_gained"))
    actual = actual.select(F.expr("stack(2, 'rows', rows, 'yards_gained', CAST(yards_gained AS BIGINT)) AS (measure, actual)"))
    return expected.join(actual, "measure").select(
        "measure", "expected", F.col("actual").cast("bigint"), (F.col("expected") == F.col("actual")).alias("ok")
    )


def key_misses(sources: Sources) -> DataFrame:
    """Per source and fact key: staged rows, rows with a null lookup value,
    and rows whose lookup values are all present but match no member."""
    dims = star_plans.build_dimensions(sources)
    keyed = star_plans.look_up_keys(star_plans.staged_plays(sources), dims)
    keyed = keyed.withColumn("_game_text", F.col("game_id").cast("string"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for key, _, pairs in star_plans.LOOKUPS:
        any_null = None
        for a, _ in pairs:
            c = F.col(a).isNull()
            any_null = c if any_null is None else any_null | c
        aggs.append(F.sum(F.when(any_null, 1).otherwise(0)).alias(f"{key}__null"))
        aggs.append(F.sum(F.when(~any_null & F.col(key).isNull(), 1).otherwise(0)).alias(f"{key}__miss"))
    per_source = keyed.groupBy("source").agg(*aggs)
    given = fact_sources(sources).join(per_source, "source", "left")  # a source without plays has rows too
    order = ["game_tk", "defense_tk", "offense_tk", "position_tk", "goal_tk", "time_tk"]
    stacked = ", ".join(f"'{k}', coalesce({k}__null, 0), coalesce({k}__miss, 0)" for k in order)
    return given.select(
        "source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.expr(f"stack({len(order)}, {stacked}) AS (key_column, null_input, no_member)"),
    ).select("source", "key_column", "rows", "null_input", "no_member")


def fact_sources(sources: Sources) -> DataFrame:
    """The names of the sources at hand."""
    names = ["db"] if sources.csv_plays is None else ["db", "csv"]
    return sources.db["plays"].sparkSession.createDataFrame([(n,) for n in names], "source string")


# Entry points over a folder of parquet tables ----------------------------------


def check_db_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated ids and repeated unique values of the database tables in ``folder``."""
    return db_unique_findings(read_sources(spark, folder, with_csv=False).db)


def check_db_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Database rows whose non-null foreign key matches no parent id."""
    return db_foreign_key_findings(read_sources(spark, folder, with_csv=False).db)


def check_star_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star from ``folder`` and report key violations; empty when sound."""
    built = star_plans.build_star(read_sources(spark, folder))
    return star_findings({n: built.df(n) for n in STAR_ORDER})


def reconcile_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and total yards of the sources against the built fact."""
    sources = read_sources(spark, folder)
    return reconcile(sources, star_plans.build_star(sources).df("fact_plays"))


def fact_key_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Why fact keys are null, per source and key: null lookup input or no member."""
    return key_misses(read_sources(spark, folder))
