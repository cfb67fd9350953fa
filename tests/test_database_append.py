"""New plays in an existing database: parents found or created, nothing twice."""

import pytest

from tests.conftest import assert_same, data_dir, duck_for, rows_of
from yardline.plans.database_append import append_plays
from yardline.plans.database_append_sql import APPENDED_PLAYS_SQL
from yardline.plans.schema import FLAT_SCHEMA, NORMALIZED, NORMALIZED_ORDER
from yardline.sources.tables import read_db_folder, read_table
from yardline.sources.targets import FolderTarget
from yardline.workspace import new_folder


def stored(spark, tables):
    target = FolderTarget(spark, new_folder(spark, "t-database"))
    for name in NORMALIZED_ORDER:
        target.write(tables[name], name)
    return target


def sizes(target):
    return {name: target.read(name).count() for name in NORMALIZED_ORDER}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_appended_plays_match_sql_and_a_second_run_adds_nothing(spark, scale):
    folder = data_dir(scale)
    target = stored(spark, read_db_folder(spark, folder))
    batch = read_table(spark, folder, "csv_plays")
    before = target.read("plays").count()
    appended = append_plays(target, batch)
    assert_same(appended, duck_for(folder), APPENDED_PLAYS_SQL)
    after = sizes(target)
    assert after["plays"] == before + batch.count()
    assert append_plays(target, batch).count() == 0 and sizes(target) == after


def test_parents_are_found_or_created(spark):
    # Made up for the test: repeated parents, a game the file disagrees about, and null values.
    tables = {
        "season": [(1, 2010), (5, 2010), (7, None)], "game": [(100, 1, "AAA", "BBB")], "quarter": [(3, 100, 1), (2, 100, 1)],
        "offense": [(4, 7.0, "AAA"), (9, 0.0, None)], "defense": [(1, 0.0, "BBB")], "play_type": [(1, "Run")],
        "plays": [(50, 1, 4, 1, 2, 1.0, 10, "AAA", 20.0, 5, 3)],
    }
    target = stored(spark, {n: spark.createDataFrame(rows, NORMALIZED[n].schema) for n, rows in tables.items()})

    def play(row_id, game, year, offense, score, kind, home="AAA"):
        return (row_id, game, 1, 1.0, 5, "AAA", 20.0, 10, kind, year, offense, "BBB", score, 0.0, 4, home, "BBB")

    batch = [play(9, 100, 2011, "AAA", 7.0, "Run", home="BBB"), play(3, 200, None, None, 0.0, "run"), play(4, 200, 2010, "aaa", 7.0, "Run"),
             play(4 + 2**33, 200, 2010, "aaa", 7.0, "Run")]
    appended = {r.id: r for r in append_plays(target, spark.createDataFrame(batch, FLAT_SCHEMA)).collect()}
    assert [(i, r.play_type_fk, r.offense_fk, r.defense_fk, r.quarter_fk) for i, r in sorted(appended.items())] == [
        (51, 2, 9, 1, 4), (52, 1, 10, 1, 4), (53, 1, 4, 1, 2), (54, 1, 10, 1, 4)]
    assert rows_of(target.read("season")) == sorted([*tables["season"], (8, 2011)], key=repr)
    assert rows_of(target.read("game")) == [(100, 1, "AAA", "BBB"), (200, 7, "AAA", "BBB")]
