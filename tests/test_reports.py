"""Reports over the star."""

from tests.conftest import assert_same, duck_for
from yardline.plans.reports import season_yardage, yardage_report
from yardline.plans.reports_sql import SEASON_YARDAGE_SQL


def test_season_yardage_matches_sql(spark, small_dir):
    report = season_yardage(spark, small_dir)
    assert_same(report, duck_for(small_dir), SEASON_YARDAGE_SQL)


def test_null_groups_are_told_from_subtotals(spark):
    fact = spark.createDataFrame([(1, 1, "RUN", 4), (1, None, "RUN", 2), (None, 1, None, None), (9, 1, "RUN", 1)],
                                 "game_tk long, offense_tk long, play_type string, yards_gained int")
    games = spark.createDataFrame([(1, 2010), (9, None)], "game_tk long, year int")
    offenses = spark.createDataFrame([(1, "AB")], "offense_tk long, team string")
    rows = [tuple(r) for r in yardage_report(fact, games, offenses).collect()]
    assert {r for r in rows if r[0] < 2} == {(0, None, None, None, 4, 7, 7 / 3), (1, 2010, None, None, 2, 6, 3.0), (1, None, None, None, 2, 1, 1.0)}
    assert {r for r in rows if r[0] == 2} == {(2, 2010, "AB", None, 1, 4, 4.0), (2, 2010, None, None, 1, 2, 2.0), (2, None, "AB", None, 2, 1, 1.0)}
    assert (3, None, "AB", None, 1, None, None) in rows
    assert all(sum(r[4] for r in rows if r[0] == level) == 4 for level in range(4))
