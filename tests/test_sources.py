"""Sources and sinks: CSV text fidelity, JDBC reads in parallel ranges, targets."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from yardline.plans import jobs
from yardline.plans.schema import STAR_ORDER
from yardline.sources.csv import read_csv, write_csv
from yardline.sources.tables import read_sources
from yardline.sources.targets import FolderTarget, JdbcTarget
from yardline.workspace import new_folder

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}


def test_csv_keeps_spaces_quotes_newlines_and_null_versus_empty(spark):
    # Made-up text values, chosen to trip naive CSV handling.
    rows = [(1, " a\t", 1.5), (2, "", None), (3, None, 2.0), (4, 'q"u,o\nte', -0.5), (5, "é ", 1e7)]
    df = spark.createDataFrame(rows, "id bigint, s string, d double")
    path = new_folder(spark, "t-csv")
    write_csv(df, path)
    back = read_csv(spark, path, multiline=True)
    assert rows_of(back.select(F.col("id").cast("bigint"), "s", "d")) == rows_of(df)
    declared = read_csv(spark, path, df.schema, multiline=True)
    assert rows_of(declared) == rows_of(df)


def test_jdbc_partitioned_read_query_and_write(spark, small_dir):
    db = JdbcTarget(spark, f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", DERBY)
    plays = spark.read.parquet(f"{small_dir}/db_plays.parquet")
    db.write(plays, "plays", mode="overwrite")
    assert db.exists("plays") and not db.exists("nothing_here")
    split = db.read("plays", key="id", partitions=4)
    assert split.rdd.getNumPartitions() == 4
    assert rows_of(split) == rows_of(plays)
    top = db.query('SELECT COUNT(*) AS n FROM plays WHERE "yards_gained" > 10').first()[0]
    assert top == plays.where("yards_gained > 10").count()


def test_jdbc_ranges_hold_equally_many_rows(spark):
    db = JdbcTarget(spark, f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", DERBY)
    uneven = spark.range(3000).selectExpr("CASE WHEN id < 2900 THEN id ELSE id * 1000003 END AS id", "id AS v")
    db.write(uneven, "uneven")
    back = db.read("uneven", key="id", partitions=8)
    sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 2 * 3000 / 8
    assert back.agg(F.countDistinct("id")).first()[0] == 3000


def test_database_star_declares_its_keys(spark, small_dir):
    db = JdbcTarget(spark, f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", DERBY)
    report = jobs.run_etl(read_sources(spark, small_dir), db)
    assert {r.table_name: r.rows_written for r in report.collect()} == {n: db.read(n).count() for n in STAR_ORDER}
    member = db.read("dim_goal").limit(1)
    with pytest.raises(Exception, match="duplicate key"):
        db.write(member, "dim_goal")
    with pytest.raises(Exception, match="foreign key"):
        play = db.read("fact_plays").limit(1)
        db.write(play.withColumns({"fact_plays_tk": F.lit(10**9), "goal_tk": F.lit(10**9)}), "fact_plays")


def test_folder_target_create_if_missing_leaves_data_alone(spark):
    target = FolderTarget(spark, new_folder(spark, "t-folder"))
    schema = "k bigint, v string"
    assert target.create_if_missing("t", spark.createDataFrame([], schema).schema) is True
    target.write(spark.createDataFrame([(1, "x")], schema), "t", mode="append")
    assert target.create_if_missing("t", spark.createDataFrame([], schema).schema) is False
    assert target.read("t").count() == 1


def test_catalog_target_loads_a_bucketed_fact(spark, small_dir):
    from yardline.plans import jobs
    from yardline.sources.tables import read_sources
    from yardline.sources.targets import CatalogTarget

    db_name = f"yl_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db_name} LOCATION '{new_folder(spark, 't-catalog-db')}'")
    target = CatalogTarget(spark, new_folder(spark, "t-catalog"), database=db_name,
                           buckets={"fact_plays": (4, "game_tk")})
    report = jobs.run_etl(read_sources(spark, small_dir), target)
    written = {r.table_name: r.rows_written for r in report.collect()}
    assert target.read("fact_plays").count() == written["fact_plays"]
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {db_name}.fact_plays").collect()
    assert any(r[0] == "Num Buckets" and r[1].strip() == "4" for r in detail)


def test_file_order_is_recovered_across_files(spark):
    from yardline.sources.csv import read_csv_in_file_order

    # Made-up rows written as three files in a known order.
    df = spark.range(3000).select((F.col("id") * 7 % 1000).alias("v"), F.col("id").alias("pos"))
    path = new_folder(spark, "t-order")
    write_csv(df.repartitionByRange(3, "pos").sortWithinPartitions("pos"), path)
    back = read_csv_in_file_order(spark, path, df.schema)
    got = [(r.row_id, r.pos) for r in back.orderBy("row_id").collect()]
    assert got == [(i + 1, i) for i in range(3000)]


def test_row_differences_reports_cells_and_missing_rows(spark):
    from yardline.operators.validate import row_differences

    # Made-up tables: one changed cell, one float within tolerance, one row missing.
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0), (3, "z", None)], "k int, s string, d double")
    b = spark.createDataFrame([(1, "x", 1.0 + 1e-9), (2, "Y", 2.0)], "k int, s string, d double")
    diffs = sorted(tuple(r) for r in row_differences(a, b, "k", ["s", "d"], float_columns={"d"}).collect())
    assert diffs == [(2, "s", "y", "Y"), (3, "*", "present", None)]
