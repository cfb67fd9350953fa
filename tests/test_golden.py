"""Seven hand-made plays that exercise every quirk of the default star rules.

All values are made up for the test. Rows 0-3 form the database (after
normalization), rows 4-6 the play file.
"""

from tests.conftest import rows_of
from yardline.plans import star
from yardline.plans.normalize import normalize_flat
from yardline.plans.schema import FLAT_SCHEMA
from yardline.sources.tables import Sources

ROWS = [
    ("db", 0, 9, 1, 1.0, 15, "AAA", 20.0, 10, "Pass", 2009, "AAA", "BBB", 0.0, 0.0, 5, "AAA", "BBB"),
    ("db", 1, 9, 5, 2.0, 10, "BBB", 40.0, 5, "Run", 2009, "BBB", "AAA", 7.0, 7.0, -2, "AAA", "BBB"),
    ("db", 2, 10, 2, 1.0, 0, "CCC", 30.5, 10, "Run", 2010, " aaa", "CCC", 0.0, 3.0, 0, "CCC", "AAA"),
    ("db", 3, 9, 1, 1.0, 15, "AAA", 20.0, 10, "Pass", 2009, "AAA", "BBB", 0.0, 0.0, 5, "AAA", "BBB"),
    ("csv", 4, 9, 1, 1.0, 14, "AAA", 20.0, 10, "Pass", 2009, " aaa ", "BBB", 0.0, 0.0, 8, "AAA", "BBB"),
    ("csv", 5, 10, 4, 3.0, 2, " CCC", 45.0, 7, "Run", 2010, "AAA", "CCC", 3.0, 3.0, 1, "CCC", "AAA"),
    ("csv", 6, 11, 3, None, 9, "BBB", 35.0, 0, "Kickoff", 2010, "CCC", "BBB", 0.0, 0.0, 0, "BBB", "CCC"),
]


def _sources(spark):
    df = spark.createDataFrame([r[1:] for r in ROWS], FLAT_SCHEMA)
    db = normalize_flat(df.where("row_id < 4")).tables
    return Sources(db, df.where("row_id >= 4"))


def test_golden_dimensions_and_fact(spark):
    built = star.build_star(_sources(spark))
    assert [r.game_id for r in built.df("dim_game").orderBy("game_tk").collect()] == ["10", "11", "9"]
    assert rows_of(built.df("dim_offense")) == [(1, "AAA", 0.0), (2, "AAA", 3.0), (3, "CCC", 0.0)]
    assert rows_of(built.df("dim_defense")) == [(1, "BBB", 0.0), (2, "CCC", 3.0)]
    assert [tuple(r)[1:] for r in built.df("dim_position").orderBy("position_tk").collect()] == [
        (" CCC", 45.0), ("AAA", 20.0), ("BBB", 35.0), ("BBB", 40.0), ("CCC", 30.0)]
    assert [tuple(r)[1:] for r in built.df("dim_goal").orderBy("goal_tk").collect()] == [
        (0, None), (5, 2.0), (7, 3.0), (10, 1.0)]
    fact = [tuple(r) for r in built.df("fact_plays").orderBy("fact_plays_tk").collect()]
    assert fact == [
        (1, 1, 2, None, None, 4, 17, 0, "Run"),
        (2, 1, 2, 2, None, 3, 51, 1, "RUN"),
        (3, 2, 1, 3, 3, None, 42, 0, "KICKOFF"),
        (4, 3, None, None, 4, 2, None, -2, "Run"),
        (5, 3, 1, 1, 2, 4, 15, 8, "PASS"),
        (6, 3, 1, 1, 2, 4, 16, 5, "Pass"),
        (7, 3, 1, 1, 2, 4, 16, 5, "Pass"),
    ]


def test_no_file_source_leaves_team_keys_null(spark):
    s = _sources(spark)
    built = star.build_star(Sources(s.db, None))
    assert built.rows("dim_offense") == 0 and built.rows("dim_defense") == 0
    fact = built.df("fact_plays").collect()
    assert len(fact) == 4 and all(r.offense_tk is None and r.defense_tk is None for r in fact)


def test_repaired_rules_give_overtime_and_db_teams_keys(spark):
    s = _sources(spark)
    dims = star.build_dimensions(s, repaired=True)
    fact = star.number_fact(star.look_up_keys(star.staged_plays(s, repaired=True), dims)).df
    assert dims["dim_time"].rows == 80
    assert fact.where("time_tk IS NULL").count() == 0
    assert fact.where("offense_tk IS NULL OR defense_tk IS NULL").count() == 0
