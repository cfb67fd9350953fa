"""Game analyses against reference SQL, and ordered scans over split groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_dir, duck_for
from yardline.operators.ordered import first_after, in_group_order
from yardline.plans import game_analysis, game_analysis_sql


@pytest.mark.parametrize("parts", [1, 7])
def test_first_after_crosses_ranges(spark, parts):
    rng = random.Random(parts)
    rows = [(None if g == 3 else g, i, rng.choice([None, None, None, i])) for i in range(600) for g in [rng.choice([0, 0, 0, 0, 1, 2, 3])]]
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = in_group_order(spark.createDataFrame(rows, "g int, at int, v int"), ["g"], [F.col("at").asc()])
        got = {r["at"]: r["found"] for r in first_after(ordered, ["g"], F.col("v"), "found").collect()}
        assert ordered.select("_yl_part").distinct().count() == parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {at: next((v for g2, _, v in rows[at + 1 :] if g2 == g and v is not None), None) for g, at, _ in rows}


def test_first_after_reads_a_large_group_once(spark):
    """A window that reaches to the end of its group is read anew for every row."""
    ordered = in_group_order(spark.range(10).select(F.lit(1).alias("g"), "id"), ["g"], [F.col("id").asc()])
    plan = first_after(ordered, ["g"], F.col("id"), "next")._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan


def test_expected_points_reads_a_large_game_once(spark, small_dir):
    plan = game_analysis.expected_points(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", ["drive_summary", "player_seasons", "expected_points"])
def test_analysis_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same(getattr(game_analysis, name)(spark, folder), duck_for(folder), getattr(game_analysis_sql, f"{name.upper()}_SQL"))


def test_win_probability_is_the_best_fit(spark, small_dir):
    rows = game_analysis.win_probability(spark, small_dir).toPandas().set_index("row_id")
    plays = duck_for(small_dir).execute(f"""WITH {game_analysis_sql.SCORED_PLAYS},
        final AS (SELECT game_id, t1, t2, arg_max(s1, n) AS f1, arg_max(s2, n) AS f2 FROM plays GROUP BY ALL)
        SELECT row_id, (o - d) / 10 AS lead, 1 - greatest(0, least(3600, secs)) / 3600 AS late, distance / 100 AS far,
          (f1 > f2) = (offense = t1) AS won FROM plays JOIN final USING (game_id, t1, t2) WHERE f1 != f2""").df().set_index("row_id")
    assert len(rows) == len(plays) > 0
    x = np.column_stack([np.ones(len(plays)), plays.lead, plays.lead * plays.late, plays.far])
    y, p = plays.won.to_numpy(dtype=float), rows.win_probability[plays.index].to_numpy()
    assert (rows.won[plays.index].to_numpy() == plays.won.to_numpy()).all()
    weights = np.linalg.lstsq(x, np.log(p / (1 - p)), rcond=None)[0]
    assert np.allclose(1 / (1 + np.exp(-x @ weights)), p)
    assert np.abs(x.T @ (p - y) + weights).max() < 1e-6  # no slope is left
