from pyspark.sql import functions as F

from yardline.operators.keys import first_seen_ids, number_rows


def _skewed(spark, n=20000):
    # One key holds a third of the rows; the row id breaks every tie.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("g"),
        F.col("id").alias("row_id"),
    )


def test_distributed_path_equals_single_task_path(spark):
    df = _skewed(spark)
    a = number_rows(df, ["g", "row_id"], "k")
    b = number_rows(df.repartition(5), ["g", "row_id"], "k")
    assert a.rows == b.rows == 20000
    assert sorted(a.df.collect()) == sorted(b.df.collect())
    keys = sorted(r.k for r in a.df.collect())
    assert keys == list(range(1, 20001))


def test_start_offset_and_empty_input(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    out = number_rows(df, ["x"], "k", start=101)
    assert [r.k for r in out.df.orderBy("x").collect()] == list(range(101, 111))
    empty = number_rows(df.where("x < 0"), ["x"], "k")
    assert empty.rows == 0 and empty.df.count() == 0 and empty.df.columns == ["k", "x"]


def test_first_seen_ids_number_by_first_row(spark):
    # Made-up values: 'b' appears first, null is a member of its own.
    df = spark.createDataFrame([(3, "a"), (1, "b"), (2, None), (4, "b"), (5, "a")], "row_id bigint, v string")
    out = first_seen_ids(df, ["v"], "row_id")
    assert sorted((r.id, r.v) for r in out.df.collect()) == [(1, "b"), (2, None), (3, "a")]
