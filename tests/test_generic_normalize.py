"""The first-appearance builders on a second schema: customers, nations, regions.

A flat customer table (each row repeating its nation and region) is split
back into three entity tables and re-joined; nothing may change.
"""

import os

from pyspark.sql import functions as F

from yardline.operators.keys import first_seen_ids, number_rows
from yardline.operators.lookup import null_safe_on
from yardline.operators.validate import row_differences


def test_second_schema_round_trips(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    c = spark.read.parquet(f"{folder}/customer.parquet")
    n = spark.read.parquet(f"{folder}/nation.parquet")
    r = spark.read.parquet(f"{folder}/region.parquet")
    flat = (
        c.join(n, c.c_nationkey == n.n_nationkey).join(r, n.n_regionkey == r.r_regionkey)
        .select(F.col("c_custkey").alias("row_id"), "c_name", "c_acctbal", "n_name", "r_name")
    )
    regions = first_seen_ids(flat, ["r_name"], "row_id", "region_id")
    nations = first_seen_ids(flat, ["n_name", "r_name"], "row_id", "nation_id")
    nations_fk = nations.df.join(regions.df, "r_name").select("nation_id", "n_name", "region_id")
    lookup = nations.df.select("nation_id", F.col("n_name").alias("_n"), F.col("r_name").alias("_r"))
    customers = flat.join(lookup, null_safe_on(flat, lookup, [("n_name", "_n"), ("r_name", "_r")]), "left")
    customers = number_rows(customers.select("row_id", "c_name", "c_acctbal", "nation_id"), ["row_id"], "customer_id").df

    rebuilt = (
        customers.join(nations_fk, "nation_id").join(regions.df, "region_id")
        .select("row_id", "c_name", "c_acctbal", "n_name", "r_name")
    )
    diffs = row_differences(flat, rebuilt, "row_id", ["c_name", "c_acctbal", "n_name", "r_name"], float_columns={"c_acctbal"})
    assert diffs.count() == 0
    assert regions.rows == r.count() and nations.rows == n.count()
    assert sorted(x.region_id for x in regions.df.collect()) == list(range(1, regions.rows + 1))
