from pyspark.sql import functions as F

from tests.conftest import assert_same
from yardline.plans import star, star_sql
from yardline.sources.tables import Sources, read_sources


def test_staging(spark, sf_dir, duck):
    assert_same(star.stage_csv_plays(spark, sf_dir), duck, star_sql.STAGE_CSV_SQL)
    assert_same(star.stage_db_plays(spark, sf_dir), duck, star_sql.STAGE_DB_SQL)
    assert_same(star.staged_plays_union(spark, sf_dir), duck, star_sql.STAGED_UNION_SQL)
    assert_same(star.games_with_season_year(spark, sf_dir), duck, star_sql.GAMES_WITH_SEASON_SQL)


def test_default_rule_dimensions(spark, sf_dir, duck):
    assert_same(star.dim_game(spark, sf_dir), duck, star_sql.DIM_GAME_SQL)
    assert_same(star.dim_offense(spark, sf_dir), duck, star_sql.DIM_OFFENSE_SQL)
    assert_same(star.dim_defense(spark, sf_dir), duck, star_sql.DIM_DEFENSE_SQL)
    assert_same(star.dim_position(spark, sf_dir), duck, star_sql.DIM_POSITION_SQL)
    assert_same(star.dim_goal(spark, sf_dir), duck, star_sql.DIM_GOAL_SQL)


def test_repaired_dimensions(spark, sf_dir, duck):
    assert_same(star.dim_offense_repaired(spark, sf_dir), duck, star_sql.DIM_OFFENSE_REPAIRED_SQL)
    assert_same(star.dim_defense_repaired(spark, sf_dir), duck, star_sql.DIM_DEFENSE_REPAIRED_SQL)
    assert_same(star.dim_time_repaired(spark, sf_dir), duck, star_sql.DIM_TIME_REPAIRED_SQL)
    assert_same(star.dim_position_repaired(spark, sf_dir), duck, star_sql.DIM_POSITION_REPAIRED_SQL)
    assert_same(star.dim_goal_repaired(spark, sf_dir), duck, star_sql.DIM_GOAL_REPAIRED_SQL)


def test_fact_plays(spark, sf_dir, duck):
    assert_same(star.fact_plays(spark, sf_dir), duck, star_sql.FACT_PLAYS_SQL)


def test_fact_plays_repaired(spark, sf_dir, duck):
    assert_same(star.fact_plays_repaired(spark, sf_dir), duck, star_sql.FACT_PLAYS_REPAIRED_SQL)


def test_star_without_csv(spark, sf_dir, duck):
    assert_same(star.star_without_csv(spark, sf_dir), duck, star_sql.STAR_WITHOUT_CSV_SQL)


def test_plays_read_in_one_piece_are_staged_by_several_tasks(spark, small_dir):
    given = read_sources(spark, small_dir)
    sources = Sources(given.db | {"plays": given.db["plays"].coalesce(1)}, given.csv_plays.coalesce(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which would join so few plays again
    try:
        tasks = star.staged_plays(sources).select("source", F.spark_partition_id()).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert min(sum(r.source == source for r in tasks) for source in ("db", "csv")) > 1
