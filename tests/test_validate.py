"""Validators fed deliberately broken, made-up tables: every fault is found."""

import pytest

from tests.conftest import rows_of
from yardline.operators.validate import compare_columns, dangling_references, unique_violations
from yardline.plans import jobs, star
from yardline.plans.checks import db_foreign_key_findings, db_unique_findings, star_findings
from yardline.plans.normalize import normalize_flat
from yardline.plans.schema import FLAT_SCHEMA, STAR_ORDER
from yardline.sources.tables import read_sources
from yardline.sources.targets import FolderTarget
from yardline.workspace import new_folder


def test_unique_and_dangling_findings(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id bigint, v string")
    dup = rows_of(unique_violations(parent, "p", "id", primary=True))
    assert dup == sorted([("p", "id", "2", 2), ("p", "id", None, 1)], key=repr)
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "id bigint, p_id bigint")
    assert rows_of(dangling_references(child, "c", "p_id", parent, "id")) == [("c", "p_id", 11, 3)]


def test_compare_columns_reports_swaps():
    assert compare_columns(["a", "b", "c"], ["a", "c", "b"]) == [
        "position 2: expected 'b', got 'c'", "position 3: expected 'c', got 'b'"]
    assert compare_columns(["a"], ["a"]) == []


def test_database_checks_find_injected_faults(spark):
    rows = [(i, 100 + i % 3, 1 + i % 4, 1.0, 10 - i % 10, "AAA", 20.0, 10, "Pass", 2009, "AAA", "BBB", 0.0, 0.0, 3, "AAA", "BBB")
            for i in range(12)]
    db = dict(normalize_flat(spark.createDataFrame(rows, FLAT_SCHEMA)).tables)
    assert db_unique_findings(db).count() == 0 and db_foreign_key_findings(db).count() == 0
    db["play_type"] = db["play_type"].unionByName(db["play_type"])            # repeated id and name
    db["quarter"] = db["quarter"].unionByName(
        spark.createDataFrame([(99, 12345, 1)], "id bigint, game_id bigint, number int"))  # quarter of no game
    found = {(r.table_name, r.column_name) for r in db_unique_findings(db).collect()}
    assert {("db_play_type", "id"), ("db_play_type", "name")} <= found
    dangling = [(r.child_table, r.fk_column, r.child_id) for r in db_foreign_key_findings(db).collect()]
    assert ("db_quarter", "game_id", 99) in dangling


def test_star_checks_find_duplicate_and_dangling_keys(spark, small_dir):
    built = star.build_star(read_sources(spark, small_dir))
    tables = {n: built.df(n) for n in STAR_ORDER}
    tables["dim_goal"] = tables["dim_goal"].where("goal_tk <> 1")                       # a fact key now dangles
    tables["dim_time"] = tables["dim_time"].unionByName(tables["dim_time"].limit(1))    # a repeated key
    problems = {(r.table_name, r.problem) for r in star_findings(tables).collect()}
    assert ("dim_time", "duplicate key") in problems
    uses = built.df("fact_plays").where("goal_tk = 1").count()
    if uses:
        assert ("fact_plays", "dangling reference") in problems


def test_normalize_refuses_broken_tables_before_writing(spark, monkeypatch):
    rows = [(1, 9, 1, 1.0, 15, "AAA", 20.0, 10, "Pass", 2009, "AAA", "BBB", 0.0, 0.0, 5, "AAA", "BBB")]
    flat = spark.createDataFrame(rows, FLAT_SCHEMA)
    target = FolderTarget(spark, new_folder(spark, "t-refuse"))
    real = jobs.normalize_flat

    def broken(df):
        out = real(df)
        out.tables["season"] = out.tables["season"].unionByName(out.tables["season"])
        return out

    monkeypatch.setattr(jobs, "normalize_flat", broken)
    with pytest.raises(jobs.LoadRefused):
        jobs.normalize_and_load(flat, target)
    assert not any(target.exists(n) for n in ["season", "game", "plays"])


def test_star_is_the_same_at_any_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(star.build_star(read_sources(spark, small_dir)).df("fact_plays"))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows_of(star.build_star(read_sources(spark, small_dir)).df("fact_plays"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
