import os

import pytest

from tests.conftest import assert_same, duck_for
from yardline.operators.ordered import max_before
from yardline.plans import feed_quality, feed_quality_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_order_reports_match_reference_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck_for(folder)
    assert_same(feed_quality.repeated_raw_lines(spark, folder), con, feed_quality_sql.REPEATED_RAW_LINES_SQL)
    assert_same(feed_quality.late_raw_lines(spark, folder), con, feed_quality_sql.LATE_RAW_LINES_SQL)


def test_max_before_carries_across_partitions(spark):
    from pyspark.sql import functions as F

    df = spark.range(1, 10001).select(F.col("id").alias("k"), ((F.col("id") * 7919) % 1000).alias("v"))
    out = {r.k: r.m for r in max_before(df, "k", F.col("v"), "m", partitions=7).collect()}
    best, expected = None, {}
    for k in range(1, 10001):
        expected[k] = best
        v = (k * 7919) % 1000
        best = v if best is None else max(best, v)
    assert out == expected
