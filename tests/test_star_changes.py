"""Stars that grow and games that are replaced, against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for, rows_of
from yardline.operators.concurrent import run_all
from yardline.operators.validate import multiset_differences
from yardline.plans import clean, jobs
from yardline.plans.corrections import replace_delivered_games
from yardline.plans.schema import STAR_ORDER
from yardline.plans.star_changes_sql import APPEND_VS_REBUILD_SQL, REPLACE_GAMES_SQL
from yardline.plans.star_compare import append_vs_rebuild
from yardline.sources.tables import read_sources
from yardline.sources.versions import VersionedTarget
from yardline.workspace import new_folder


def test_one_changed_and_one_doubled_row_are_found(spark):
    rows = [(i % 500, None if i % 7 == 0 else str(i % 90), i / 8) for i in range(4000)]
    first = spark.createDataFrame(rows, "a int, b string, c double")
    second = spark.createDataFrame([*rows[:10], (10, "changed", 1.25), *rows[11:], rows[77]], first.schema).orderBy(F.rand(3))
    found = {tuple(r) for r in multiset_differences(first, second, ["a", "b", "c"]).collect()}
    assert found == {(*rows[10], 1, 0), (10, "changed", 1.25, 0, 1), (*rows[77], 1, 2)}
    assert multiset_differences(first, first.repartition(5), ["a", "b", "c"]).count() == 0


def test_tables_written_at_the_same_time_are_all_published(spark):
    target = VersionedTarget(spark, new_folder(spark, "t-threads"))
    run_all({f"t{i}": (lambda i=i: target.write(spark.range(i), f"t{i}", mode="overwrite")) for i in range(5)})
    assert [VersionedTarget(spark, target.root).read(f"t{i}").count() for i in range(5)] == list(range(5))


def test_append_and_rebuild_differ_as_sql_says(spark, small_dir):
    assert_same(append_vs_rebuild(spark, small_dir), duck_for(small_dir), APPEND_VS_REBUILD_SQL)


def test_a_failed_load_leaves_the_old_version(spark):
    target = VersionedTarget(spark, new_folder(spark, "t-versions"))
    ids = lambda name: sorted(r.id for r in VersionedTarget(spark, target.root).read(name).collect())
    with target.publishing():
        target.write(spark.range(3), "parent")
        assert target.exists("parent") and not VersionedTarget(spark, target.root).exists("parent")
        target.write(spark.range(2), "child")
    with pytest.raises(ZeroDivisionError), target.publishing():
        target.write(spark.range(9), "parent", mode="overwrite")
        raise ZeroDivisionError
    assert (ids("parent"), ids("child")) == ([0, 1, 2], [0, 1])
    target.write(spark.range(7, 8), "child")
    assert ids("child") == [0, 1, 7]
    assert not target.create_if_missing("child", spark.range(1).schema) and target.create_if_missing("empty", spark.range(1).schema)


def test_replaced_games(spark, small_dir):
    target = VersionedTarget(spark, new_folder(spark, "t-corrected"))
    with target.publishing():
        jobs.build_and_write_star(read_sources(spark, small_dir), target, repaired=True)
    delivery = clean.complete_plays(spark, small_dir)
    final = replace_delivered_games(target, delivery)
    assert_same(final, duck_for(small_dir), REPLACE_GAMES_SQL)
    before = {name: rows_of(target.read(name)) for name in STAR_ORDER}
    replace_delivered_games(target, delivery.repartition(3))
    assert before == {name: rows_of(target.read(name)) for name in STAR_ORDER}
    with pytest.raises(Exception, match="broken"):  # a delivery that can't be read to its end
        broken = F.when(F.col("row_id") > 0, F.raise_error(F.lit("broken"))).otherwise(F.col("year")).cast("int")
        replace_delivered_games(target, delivery.withColumn("year", broken))
    assert before["fact_plays"] == rows_of(target.read("fact_plays"))
