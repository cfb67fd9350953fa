import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from yardline.plans import clean_sql, jobs, normalize, star
from yardline.plans.schema import STAR_ORDER
from yardline.sources.csv import read_csv, write_csv
from yardline.sources.tables import read_sources, read_table
from yardline.sources.targets import FolderTarget
from yardline.workspace import new_folder

LOG = jobs.fact_log(None)


def test_normalize_job_reports_and_writes(spark, sf_dir):
    flat = read_table(spark, sf_dir, "csv_plays")
    target = FolderTarget(spark, new_folder(spark, "t-normalize"))
    result = jobs.normalize_and_load(flat, target)
    sizes = dict((r.table_name, r.rows) for r in result.report.collect())
    assert sizes["plays"] == flat.count()
    for name, n in sizes.items():
        assert target.read(name).count() == n
    assert rows_of(target.read(jobs.GAME_CONFLICTS)) == rows_of(normalize.game_conflicts(flat))


def test_build_star_report_keys_are_gap_free(spark, sf_dir):
    target = FolderTarget(spark, new_folder(spark, "t-star"))
    report = {r.table_name: r for r in jobs.build_and_write_star(read_sources(spark, sf_dir), target).collect()}
    db_rows = read_table(spark, sf_dir, "db_plays").count() + read_table(spark, sf_dir, "csv_plays").count()
    assert report["fact_plays"].rows == db_rows
    for name in STAR_ORDER:
        t = target.read(name)
        key = t.columns[0]
        agg = t.agg(F.count("*"), F.min(key), F.max(key), F.countDistinct(key)).first()
        assert (agg[0], agg[1], agg[2], agg[3]) == (report[name].rows, report[name].min_key, report[name].max_key, report[name].rows)


def test_run_etl_loads_once_and_refuses_a_second_run(spark, small_dir):
    sources = read_sources(spark, small_dir)
    target = FolderTarget(spark, new_folder(spark, "t-etl"))
    report = jobs.run_etl(sources, target)
    assert [r.table_name for r in report.orderBy("load_order").collect()] == STAR_ORDER
    before = {n: target.read(n).count() for n in STAR_ORDER}
    with pytest.raises(jobs.LoadRefused):
        jobs.run_etl(sources, target)
    assert before == {n: target.read(n).count() for n in STAR_ORDER}


def test_resume_finishes_an_interrupted_load(spark, small_dir):
    sources = read_sources(spark, small_dir)
    clean = FolderTarget(spark, new_folder(spark, "t-clean"))
    jobs.run_etl(sources, clean)
    broken = FolderTarget(spark, new_folder(spark, "t-broken"))
    built = star.build_star(sources)
    for name in STAR_ORDER[:3]:  # three tables loaded completely and logged
        broken.write(built.df(name), name)
        jobs._log_complete(broken, name, built.rows(name))
    broken.write(built.df(STAR_ORDER[3]).limit(10), STAR_ORDER[3])  # then a partial write
    actions = {r.table_name: r.action for r in jobs.resume_etl(sources, broken).collect()}
    assert actions == {"dim_game": "kept", "dim_offense": "kept", "dim_defense": "kept",
                       "dim_time": "replaced", "dim_position": "written", "dim_goal": "written", "fact_plays": "written"}
    for name in STAR_ORDER:
        assert rows_of(broken.read(name)) == rows_of(clean.read(name))
    again = {r.action for r in jobs.resume_etl(sources, broken).collect()}
    assert again == {"kept"}


def test_append_batch_keeps_keys_and_is_idempotent(spark, small_dir):
    db_only = read_sources(spark, small_dir, with_csv=False)
    target = FolderTarget(spark, new_folder(spark, "t-append"))
    jobs.build_and_write_star(db_only, target)
    before = {n: rows_of(target.read(n)) for n in STAR_ORDER}
    batch = read_table(spark, small_dir, "csv_plays")
    appended = jobs.append_batch(target, batch)
    n_batch = batch.count()
    assert appended.count() == n_batch
    fact_max = max(r[0] for r in before["fact_plays"])
    keys = sorted(r.fact_plays_tk for r in appended.collect())
    assert keys == list(range(fact_max + 1, fact_max + 1 + n_batch))
    for name in STAR_ORDER:
        after = set(rows_of(target.read(name)))
        assert set(before[name]) <= after  # existing members and keys never change
    offense = target.read("dim_offense")
    assert offense.count() == offense.select("team", "score").distinct().count()
    assert jobs.append_batch(target, batch).count() == 0


def test_batch_of_one_file_is_loaded_by_several_tasks(spark, small_dir):
    log = jobs.fact_log(FolderTarget(spark, new_folder(spark, "t-spread")))
    batch = read_table(spark, small_dir, "csv_plays").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which would join so few plays again
    try:
        tasks = log.unloaded(batch).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1


def test_raw_to_star_preserves_plays_and_yards(spark, small_dir):
    fact = jobs.raw_to_star(spark, small_dir)
    from tests.conftest import duck_for

    con = duck_for(small_dir)
    n, y = con.execute(f"SELECT count(*), sum(yards_gained) FROM ({clean_sql.COMPLETE_PLAYS_SQL}) c").fetchone()
    got = fact.agg(F.count("*"), F.sum("yards_gained")).first()
    assert (got[0], got[1]) == (n, y)


def test_csv_roundtrip_loses_nothing(spark, sf_dir):
    original = read_table(spark, sf_dir, "csv_plays")
    back = jobs.csv_plays_roundtrip(spark, sf_dir)
    assert back.columns == original.columns
    assert back.schema == original.schema
    assert rows_of(back) == rows_of(original)


def test_append_recovers_from_a_crash_between_fact_and_commit(spark, small_dir):
    db_only = read_sources(spark, small_dir, with_csv=False)
    target = FolderTarget(spark, new_folder(spark, "t-crash"))
    jobs.build_and_write_star(db_only, target)
    batch = read_table(spark, small_dir, "csv_plays")
    jobs.append_batch(target, batch)
    fact_rows = target.read("fact_plays").count()
    # Simulate losing the commit record after the fact rows were written.
    lost = FolderTarget(spark, new_folder(spark, "t-crash-copy"))
    for name in STAR_ORDER:
        lost.write(target.read(name), name)
    lost.write(target.read(LOG.rows), LOG.rows)
    lost.write(target.read(LOG.starts), LOG.starts)
    lost.write(target.read(LOG.commits).where("batch = 'base'"), LOG.commits)
    assert jobs.append_batch(lost, batch).count() == 0
    assert lost.read("fact_plays").count() == fact_rows


def test_append_aborts_a_batch_that_crashed_before_its_fact_rows(spark, small_dir):
    db_only = read_sources(spark, small_dir, with_csv=False)
    target = FolderTarget(spark, new_folder(spark, "t-abort"))
    jobs.build_and_write_star(db_only, target)
    base = target.read("fact_plays").count()
    batch = read_table(spark, small_dir, "csv_plays")
    # Simulate a crash after logging the batch's rows but before its fact rows.
    target.write(batch.select("row_id", F.lit("stale").alias("batch")), LOG.rows)
    target.write(spark.createDataFrame([("stale", base + 1, base + batch.count())],
                                       "batch string, first_key bigint, last_key bigint"), LOG.starts)
    appended = jobs.append_batch(target, batch)
    assert appended.count() == batch.count()
    assert sorted(r[0] for r in appended.select("fact_plays_tk").collect())[0] == base + 1
    states = {r.batch: r.state for r in target.read(LOG.commits).collect()}
    assert states["stale"] == "aborted"
    assert jobs.append_batch(target, batch).count() == 0
    assert target.read("fact_plays").count() == base + batch.count()


def test_partly_written_batch_is_refused(spark, small_dir):
    target = FolderTarget(spark, new_folder(spark, "t-partial"))
    jobs.build_and_write_star(read_sources(spark, small_dir, with_csv=False), target)
    base = target.read("fact_plays").count()
    batch = read_table(spark, small_dir, "csv_plays")
    # Made up: the batch's row ids and key range are logged, but only 10 of its fact rows arrived.
    target.write(batch.select("row_id", F.lit("torn").alias("batch")), LOG.rows)
    target.write(spark.createDataFrame([("torn", base + 1, base + batch.count())],
                                       "batch string, first_key bigint, last_key bigint"), LOG.starts)
    torn = target.read("fact_plays").limit(10).withColumn("fact_plays_tk", F.monotonically_increasing_id() + base + 1)
    target.write(torn, "fact_plays")
    with pytest.raises(jobs.LoadRefused, match="partly written"):
        jobs.append_batch(target, batch)
    assert target.read("fact_plays").count() == base + 10


def test_resume_is_refused_after_appended_batches(spark, small_dir):
    sources = read_sources(spark, small_dir, with_csv=False)
    target = FolderTarget(spark, new_folder(spark, "t-resume-late"))
    jobs.run_etl(sources, target)
    batch = read_table(spark, small_dir, "csv_plays")
    jobs.append_batch(target, batch)
    rows = target.read("fact_plays").count()
    with pytest.raises(jobs.LoadRefused):
        jobs.resume_etl(sources, target)
    assert target.read("fact_plays").count() == rows
    assert jobs.append_batch(target, batch).count() == 0


def test_csv_keeps_newlines_and_refuses_swapped_headers(spark):
    # Made-up values with quoted newlines, quotes and commas.
    schema = "row_id bigint, home_team string, away_team string"
    plays = spark.createDataFrame([(1, "A\nB", 'say "x", y'), (2, "", None), (3, " C ", "\n")], schema)
    path = new_folder(spark, "t-csv")
    write_csv(plays, path)
    assert rows_of(read_csv(spark, path, plays.schema)) == rows_of(plays)
    swapped = plays.select("row_id", "away_team", "home_team").schema
    with pytest.raises(Exception, match="header"):
        read_csv(spark, path, swapped).collect()


def test_play_file_is_parsed_once(spark, small_dir):
    path = new_folder(spark, "t-play-file")
    plays = read_table(spark, small_dir, "csv_plays")
    write_csv(plays, path)
    flat = jobs.read_flat_csv(spark, path)
    assert all(f.endswith(".parquet") for f in flat.inputFiles())
    assert rows_of(flat) == rows_of(plays)
