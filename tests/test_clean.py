import hashlib

import pytest

from tests.conftest import assert_same
from yardline.plans import clean, clean_sql
from yardline.sources.csv import read_csv, write_csv
from yardline.sources.tables import read_table
from yardline.workspace import new_folder


@pytest.fixture(scope="module")
def raw_file(spark, sf_dir):
    """The raw feed as it is delivered: CSV files with a header."""
    path = new_folder(spark, "raw-feed")
    write_csv(read_table(spark, sf_dir, "raw_plays"), path)
    return path


def test_read_raw_plays_matches_reference_sql(spark, raw_file, duck):
    df = clean.read_raw_plays(spark, raw_file)
    assert df.columns[0] == "row_id" and len(df.columns) == 17
    assert_same(df, duck, clean_sql.PARSED_RAW_PLAYS_SQL)


def test_type_violations(spark, sf_dir, duck):
    assert_same(clean.raw_type_violations(spark, sf_dir), duck, clean_sql.RAW_TYPE_VIOLATIONS_SQL)


def test_complete_plays(spark, sf_dir, duck):
    assert_same(clean.complete_plays(spark, sf_dir), duck, clean_sql.COMPLETE_PLAYS_SQL)


def test_exact_sample_is_exact_and_partition_free(spark, sf_dir, duck):
    df = clean.exact_sample_plays(spark, sf_dir)
    assert_same(df, duck, clean_sql.EXACT_SAMPLE_SQL)
    rows = clean.complete_plays(spark, sf_dir).select("row_id").repartition(3)
    again = clean.exact_sample(rows, 0.2, 42)
    assert sorted(again.collect()) == sorted(df.collect())


def test_sample_sizes_round_half_even(spark):
    seven = spark.range(7).withColumnRenamed("id", "row_id")
    eight = spark.range(8).withColumnRenamed("id", "row_id")
    assert clean.exact_sample(seven, 0.2, 42).count() == 1
    assert clean.exact_sample(eight, 0.2, 42).count() == 2
    assert clean.exact_sample(spark.range(0).withColumnRenamed("id", "row_id")).count() == 0


def test_play_surrogate_keys(spark, sf_dir, duck):
    df = clean.play_surrogate_keys(spark, sf_dir)
    assert_same(df, duck, clean_sql.PLAY_SURROGATE_KEYS_SQL)


def test_preprocess_writes_disjoint_complete_branches(spark, raw_file, duck):
    out = new_folder(spark, "branches")
    df = clean.preprocess(spark, raw_file, out)
    assert_same(df, duck, clean_sql.PREPROCESS_SQL)
    counts = {r.branch: r.rows for r in read_csv(spark, f"{out}/counts").collect()}
    assert counts == {r["branch"]: r["count"] for r in df.groupBy("branch").count().collect()}


@pytest.mark.parametrize("bucket_rows", [1, 30, 10_000])
def test_sample_ends_where_the_order_says(spark, bucket_rows):
    rows = spark.range(3000).withColumnRenamed("id", "row_id")
    sampled, k, n = clean.in_sample(rows, 0.35, 7, bucket_rows=bucket_rows)
    in_order = sorted((hashlib.md5(f"7:{i}".encode()).hexdigest(), i) for i in range(3000))
    assert (k, n) == (1050, 3000)
    assert {r.row_id for r in rows.where(sampled).collect()} == {i for _, i in in_order[:k]}


def test_split_sorts_no_plays(spark, sf_dir, capsys):
    tagged, _ = clean.split_branches(clean.complete_plays(spark, sf_dir))
    tagged.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Sort" not in plan


def test_missing_only_in_dropped_column_keeps_row(spark):
    cols = ["line_no", "game_date", "game_id", "drive", "qtr", "down", "clock", "time_under",
            "time_secs", "side_of_field", "yrdln", "ydstogo", "posteam", "defensive_team",
            "play_desc", "play_type", "yards_gained", "passer", "rusher", "pos_team_score",
            "def_team_score", "home_team", "away_team", "season"]
    # Made-up lines for the test: the first lacks only a dropped column.
    good = [1, "NA", "9", "1", "1", "2", "15:00", "15", "3600", "AAA", "20", "10", "AAA", "BBB",
            "NA", "Pass", "5", "NA", "NA", "0", "0", "AAA", "BBB", "2009"]
    junk = [2, "2009-09-10", "9", "1", "4th", "2", "15:00", "15", "3600", "AAA", "35.5", "10", "AAA",
            "BBB", "x", "Pass", "5", "NA", "NA", "0", "0", "AAA", "BBB", "2009"]
    raw = spark.createDataFrame([good, junk], ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    flat = clean.parse_raw_plays(raw)
    assert [r.row_id for r in clean.complete_rows(flat).collect()] == [1]
    bad = clean.type_violations(raw).collect()
    assert [(r.row_id, r.raw_column, r.value) for r in bad] == [(2, "qtr", "4th")]
    assert flat.where("row_id = 2").select("yard_line").first()[0] == 35.5
