from tests.conftest import assert_same, rows_of
from yardline.plans import normalize, normalize_sql
from yardline.plans.schema import NORMALIZED
from yardline.sources.tables import read_table


def test_entity_tables(spark, sf_dir, duck):
    assert_same(normalize.norm_season(spark, sf_dir), duck, normalize_sql.NORM_SEASON_SQL)
    assert_same(normalize.norm_quarter(spark, sf_dir), duck, normalize_sql.NORM_QUARTER_SQL)
    assert_same(normalize.norm_offense(spark, sf_dir), duck, normalize_sql.NORM_OFFENSE_SQL)
    assert_same(normalize.norm_defense(spark, sf_dir), duck, normalize_sql.NORM_DEFENSE_SQL)
    assert_same(normalize.norm_play_type(spark, sf_dir), duck, normalize_sql.NORM_PLAY_TYPE_SQL)


def test_game_and_plays(spark, sf_dir, duck):
    assert_same(normalize.norm_game(spark, sf_dir), duck, normalize_sql.NORM_GAME_SQL)
    plays = normalize.norm_plays(spark, sf_dir)
    assert plays.columns[:5] == ["id", "play_type_fk", "offense_fk", "defense_fk", "quarter_fk"]
    assert_same(plays, duck, normalize_sql.NORM_PLAYS_SQL)


def test_conflicts_and_rejoin(spark, sf_dir, duck):
    assert_same(normalize.conflicting_games(spark, sf_dir), duck, normalize_sql.CONFLICTING_GAMES_SQL)
    rebuilt = normalize.rejoin_normalized(spark, sf_dir)
    ids = [r.play_id for r in rebuilt.select("play_id").collect()]
    assert ids == sorted(ids)


def test_roundtrip_only_conflicting_games_differ(spark, sf_dir, duck):
    findings = normalize.roundtrip_check(spark, sf_dir)
    assert_same(findings, duck, normalize_sql.ROUNDTRIP_CHECK_SQL)


def test_roundtrip_of_clean_input_is_empty(spark, sf_dir):
    flat = read_table(spark, sf_dir, "csv_plays")
    conflicted = normalize.game_conflicts(flat).select("game_id")
    clean = flat.join(conflicted, "game_id", "left_anti")
    result = normalize.normalize_flat(clean)
    assert normalize.roundtrip_findings(clean, result.tables).count() == 0
    assert normalize.constraint_findings(result.tables, result.rows).count() == 0
    assert result.rows["plays"] == clean.count()


def test_keys_do_not_depend_on_partitioning(spark, sf_dir):
    flat = read_table(spark, sf_dir, "csv_plays")
    a = normalize.entity_table(flat, "offense").df
    b = normalize.entity_table(flat.repartition(13, "offense_team"), "offense").df
    assert rows_of(a) == rows_of(b)


def test_rejoin_drops_broken_links_and_keeps_values(spark):
    # Made-up tables: play 3 has no offense, play 4 points at a quarter of a game without a season.
    rows = {
        "season": [(1, 2015)],
        "game": [(70, 1, "AA", "BB"), (71, None, "CC", "DD")],
        "quarter": [(5, 70, 2), (6, 71, 1)],
        "offense": [(8, 7.0, "AA")],
        "defense": [(9, 3.0, "BB")],
        "play_type": [(4, "Run")],
        "plays": [
            (2, 4, 8, 9, 5, 1.0, 10, "BB", 35.0, 12, 4),
            (1, 4, 8, 9, 5, None, 2, None, 1.5, 11, -3),
            (3, 4, None, 9, 5, 1.0, 10, "BB", 35.0, 12, 4),
            (4, 4, 8, 9, 6, 1.0, 10, "BB", 35.0, 12, 4),
        ],
    }
    tables = {name: spark.createDataFrame(rows[name], spec.schema) for name, spec in NORMALIZED.items()}
    got = [r.asDict() for r in normalize.rejoin(tables).collect()]
    both = {"game_id": 70, "quarter": 2, "year": 2015, "play_type": "Run", "offense_team": "AA", "defense_team": "BB",
            "offense_team_score": 7.0, "defense_team_score": 3.0, "home_team": "AA", "away_team": "BB"}
    assert got == [
        both | {"play_id": 1, "down": None, "yards_to_go": 2, "side_of_field": None, "yard_line": 1.5, "time_under": 11, "yards_gained": -3},
        both | {"play_id": 2, "down": 1.0, "yards_to_go": 10, "side_of_field": "BB", "yard_line": 35.0, "time_under": 12, "yards_gained": 4},
    ]


def test_reordered_input_is_reported(spark, small_dir):
    flat = read_table(spark, small_dir, "csv_plays")
    reordered = flat.select("row_id", *reversed(flat.columns[1:]))
    findings = normalize.roundtrip_findings(reordered, normalize.normalize_flat(reordered).tables)
    assert findings.where("column_name = '#order'").count() == 1
