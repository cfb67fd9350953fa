"""The star schema: six dimensions and the plays fact, from two sources.

Sources are the operational database (seven tables) and an optional file of
cleaned plays. Dimensions are built once, materialized with gap-free keys,
and then looked up by the fact, so stored dimensions and fact keys agree.

Two sets of rules share the same builders:

* **default rules** keep the star's established semantics, one-sided quirks
  included: offense and defense members come from the file only, the time
  grid stops at quarter 4, only file text is canonicalized, database yard
  lines and downs are truncated in the dimensions while file scores and yard
  lines are truncated in the fact;
* **repaired rules** canonicalize both sources, keep doubles untruncated, drop
  null members on both sides and extend the time grid to overtime.

Every lookup is a left join on a stored dimension; Spark broadcasts it if its
measured size allows that, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import canonical, strip_spaces
from yardline.operators.concurrent import run_all
from yardline.operators.keys import Numbered, number_rows
from yardline.operators.lookup import equal_on
from yardline.plans.schema import STAR
from yardline.sources.tables import Sources, read_sources

STAGE_COLUMNS = [
    "quarter_number", "game_id", "offense_team_name", "offense_score", "defense_team_name",
    "defense_score", "play_type", "yards_gained", "down", "yards_to_go", "side_of_field",
    "yard_line", "time_under",
]

FACT_ORDER = ["game_tk", "time_tk", "defense_tk", "offense_tk", "position_tk", "goal_tk", "yards_gained", "play_type"]
FACT_KEYS = ["game_tk", "defense_tk", "offense_tk", "position_tk", "goal_tk", "time_tk"]


def _trunc_int(c: Column) -> Column:
    """Truncate toward zero to int; null where the value cannot be an int."""
    return c.try_cast("int")


# Staging ---------------------------------------------------------------------


def stage_db(db: dict[str, DataFrame], *, repaired: bool = False) -> DataFrame:
    """Database plays flattened through quarter, game, offense, defense and
    play type; a null or dangling link leaves nulls and never drops a play.

    The small parent tables are pre-joined (quarter with its game) so the
    play table passes through a single chain of lookups."""
    q, g = db["quarter"], db["game"]
    quarter_game = q.join(g.select(F.col("id").alias("_gid")), q["game_id"] == F.col("_gid"), "left").select(
        F.col("id").alias("_qid"), F.col("number").alias("quarter_number"), F.col("_gid").alias("game_id")
    )
    o = db["offense"].select(F.col("id").alias("_oid"), F.col("team_name").alias("offense_team_name"), F.col("score").alias("offense_score"))
    d = db["defense"].select(F.col("id").alias("_did"), F.col("team_name").alias("defense_team_name"), F.col("score").alias("defense_score"))
    pt = db["play_type"].select(F.col("id").alias("_ptid"), F.col("name").alias("play_type"))
    p = db["plays"]
    joined = (
        p.join(quarter_game, p["quarter_fk"] == F.col("_qid"), "left")
        .join(o, p["offense_fk"] == F.col("_oid"), "left")
        .join(d, p["defense_fk"] == F.col("_did"), "left")
        .join(pt, p["play_type_fk"] == F.col("_ptid"), "left")
    )
    out = joined.select(
        p["id"].alias("play_id"),
        F.col("quarter_number"),
        F.col("game_id"),
        F.col("offense_team_name"),
        F.col("offense_score").cast("double"),
        F.col("defense_team_name"),
        F.col("defense_score").cast("double"),
        F.col("play_type"),
        p["yards_gained"].cast("int"),
        p["down"].cast("double"),
        p["yards_to_go"].cast("int"),
        p["side_of_field"],
        p["yard_line"].cast("double"),
        p["time_under"].cast("int"),
    )
    if repaired:
        out = _canonical_text(out)
    return out


def stage_csv(csv: DataFrame, *, repaired: bool = False) -> DataFrame:
    """File plays in the staging shape.

    Default rules: canonical teams and play type, side of field stripped
    of spaces with case kept, scores and yard line truncated to int.
    Repaired rules: canonical side of field too, doubles kept."""
    if repaired:
        scores = [F.col("offense_team_score").cast("double"), F.col("defense_team_score").cast("double"), F.col("yard_line").cast("double")]
        side = canonical("side_of_field")
    else:
        scores = [_trunc_int(F.col("offense_team_score")), _trunc_int(F.col("defense_team_score")), _trunc_int(F.col("yard_line"))]
        side = strip_spaces("side_of_field")
    return csv.select(
        F.col("row_id").cast("bigint"),
        F.col("quarter").cast("int").alias("quarter_number"),
        F.col("game_id").cast("bigint"),
        canonical("offense_team").alias("offense_team_name"),
        scores[0].alias("offense_score"),
        canonical("defense_team").alias("defense_team_name"),
        scores[1].alias("defense_score"),
        canonical("play_type").alias("play_type"),
        F.col("yards_gained").cast("int"),
        F.col("down").cast("double"),
        F.col("yards_to_go").cast("int"),
        side.alias("side_of_field"),
        scores[2].alias("yard_line"),
        F.col("time_under").cast("int"),
    )


def _canonical_text(df: DataFrame) -> DataFrame:
    fix = {"offense_team_name", "defense_team_name", "play_type", "side_of_field"}
    return df.select(*[canonical(c).alias(c) if c in fix else F.col(c) for c in df.columns])


def staged_union(db_staged: DataFrame | None, csv_staged: DataFrame | None) -> DataFrame:
    """Both staged sources by column name; every row kept, numbers widened to double.
    Either source may be absent (but not both)."""
    def shape(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(id_col).cast("bigint").alias("source_id"),
            *[F.col(c).cast("double").alias(c) if c in ("offense_score", "defense_score", "yard_line") else F.col(c) for c in STAGE_COLUMNS],
        )

    parts = []
    if db_staged is not None:
        parts.append(shape(db_staged, "db", "play_id"))
    if csv_staged is not None:
        parts.append(shape(csv_staged, "csv", "row_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Dimensions ------------------------------------------------------------------


def _numbered_dim(members: DataFrame, name: str, order: list[str]) -> Numbered:
    spec = STAR[name]
    key = spec.primary_key
    out = number_rows(members, order, key, label=name)
    return Numbered(out.df.select(*spec.columns), out.rows)


def games_with_season(db: dict[str, DataFrame]) -> DataFrame:
    """Each database game with its season year (null when the link is null or dangling)."""
    g, s = db["game"], db["season"]
    seasons = s.select(F.col("id").alias("_sid"), F.col("year"))
    return g.join(seasons, g["season_fk"] == F.col("_sid"), "left").select(
        g["id"].alias("game_id"), F.col("year").cast("int"), g["home_team"], g["away_team"]
    )


def game_candidates(db: dict[str, DataFrame] | None, csv: DataFrame | None) -> DataFrame:
    """Game members from both sources with a priority: database 0, file 1."""
    parts = []
    if db is not None:
        parts.append(
            games_with_season(db).select(
                F.lit(0).alias("_prio"),
                F.col("game_id").cast("string").alias("game_id"),
                F.col("year"),
                canonical("home_team").alias("home_team"),
                canonical("away_team").alias("away_team"),
            )
        )
    if csv is not None:
        parts.append(
            csv.select(
                F.lit(1).alias("_prio"),
                F.col("game_id").cast("string").alias("game_id"),
                F.col("year").cast("int").alias("year"),
                canonical("home_team").alias("home_team"),
                canonical("away_team").alias("away_team"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pick_game_members(candidates: DataFrame) -> DataFrame:
    """One row per game id: the database row, else the smallest file tuple.
    Aggregates map-side first, so a huge game costs one partial row per task."""
    best = F.min(F.struct("_prio", "year", "home_team", "away_team")).alias("_b")
    return candidates.groupBy("game_id").agg(best).select(
        "game_id", F.col("_b.year").alias("year"), F.col("_b.home_team").alias("home_team"), F.col("_b.away_team").alias("away_team")
    )


def build_dim_game(db: dict[str, DataFrame], csv: DataFrame | None) -> Numbered:
    """dim_game: one row per game id, database rows first, keyed in text order."""
    members = pick_game_members(game_candidates(db, csv))
    return _numbered_dim(members, "dim_game", ["game_id"])


def team_members(df: DataFrame, team: str, score: str) -> DataFrame:
    """Canonical (team, score) pairs of two columns."""
    return df.select(canonical(team).alias("team"), F.col(score).cast("double").alias("score"))


def build_dim_team(name: str, db: dict[str, DataFrame] | None, csv: DataFrame | None, *, repaired: bool = False) -> Numbered:
    """dim_offense or dim_defense.

    Default rules: distinct canonical pairs of the file only, nulls kept
    (empty without a file). Repaired: both sources, null pairs dropped."""
    side = "offense" if name == "dim_offense" else "defense"
    parts = []
    if csv is not None:
        parts.append(team_members(csv, f"{side}_team", f"{side}_team_score"))
    if repaired and db is not None:
        parts.append(team_members(db[side], "team_name", "score"))
    if not parts:
        spark = db[side].sparkSession
        empty = spark.createDataFrame([], "team string, score double")
        return _numbered_dim(empty, name, ["team", "score"])
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    if repaired:
        members = members.dropna(how="any")
    return _numbered_dim(members.distinct(), name, ["team", "score"])


def build_dim_time(spark: SparkSession, quarters: int = 4) -> Numbered:
    """The quarter x minute grid: time_tk = 16 * (quarter - 1) + time_under + 1.
    Generated from one range, so the key needs no sort at all."""
    grid = spark.range(0, 16 * quarters, numPartitions=1).select(
        (F.col("id") + 1).cast("bigint").alias("time_tk"),
        (F.floor(F.col("id") / 16) + 1).cast("int").alias("quarter"),
        (F.col("id") % 16).cast("int").alias("time_under"),
    )
    return Numbered(grid, 16 * quarters)


def highest_quarter(db: dict[str, DataFrame] | None, csv: DataFrame | None) -> int:
    """max(4, highest quarter number seen in either source)."""
    highs = [4]
    if db is not None:
        highs.append(db["quarter"].agg(F.max("number")).first()[0])
    if csv is not None:
        highs.append(csv.agg(F.max("quarter")).first()[0])
    return int(max(h for h in highs if h is not None))


def build_dim_position(db: dict[str, DataFrame] | None, csv: DataFrame | None, *, repaired: bool = False) -> Numbered:
    """dim_position: distinct (side of field, yard line) of both sources."""
    parts = []
    if db is not None:
        p = db["plays"]
        if repaired:
            parts.append(p.select(canonical("side_of_field").alias("side_of_field"), F.col("yard_line").cast("double").alias("yard_line")))
        else:
            parts.append(
                p.select(F.col("side_of_field"), _trunc_int(F.col("yard_line")).cast("double").alias("yard_line")).dropna(how="any")
            )
    if csv is not None:
        side = canonical("side_of_field") if repaired else F.col("side_of_field")
        parts.append(csv.select(side.alias("side_of_field"), F.col("yard_line").cast("double").alias("yard_line")))
    members = parts[0]
    for x in parts[1:]:
        members = members.unionByName(x)
    if repaired:
        members = members.dropna(how="any")
    return _numbered_dim(members.distinct(), "dim_position", ["side_of_field", "yard_line"])


def build_dim_goal(db: dict[str, DataFrame] | None, csv: DataFrame | None, *, repaired: bool = False) -> Numbered:
    """dim_goal: distinct (yards to go, down) of both sources."""
    parts = []
    if db is not None:
        p = db["plays"]
        down = F.col("down").cast("double") if repaired else _trunc_int(F.col("down")).cast("double")
        parts.append(p.select(F.col("yards_to_go").cast("int").alias("yards_to_go"), down.alias("down")).dropna(how="any"))
    if csv is not None:
        parts.append(csv.select(F.col("yards_to_go").cast("int").alias("yards_to_go"), F.col("down").cast("double").alias("down")))
    members = parts[0]
    for x in parts[1:]:
        members = members.unionByName(x)
    if repaired:
        members = members.dropna(how="any")
    return _numbered_dim(members.distinct(), "dim_goal", ["yards_to_go", "down"])


# The fact ----------------------------------------------------------------------


# Lookups: (fact key, dimension, [(staged column, dimension column)]).
LOOKUPS = [
    ("defense_tk", "dim_defense", [("defense_team_name", "team"), ("defense_score", "score")]),
    ("offense_tk", "dim_offense", [("offense_team_name", "team"), ("offense_score", "score")]),
    ("game_tk", "dim_game", [("_game_text", "game_id")]),
    ("time_tk", "dim_time", [("quarter_number", "quarter"), ("time_under", "time_under")]),
    ("position_tk", "dim_position", [("side_of_field", "side_of_field"), ("yard_line", "yard_line")]),
    ("goal_tk", "dim_goal", [("yards_to_go", "yards_to_go"), ("down", "down")]),
]


def look_up_keys(staged: DataFrame, dims: dict[str, Numbered]) -> DataFrame:
    """Staged rows with the six dimension keys; a null never matches and a
    miss gives null. Numbers compare by value (int against double)."""
    out = staged.withColumn("_game_text", F.col("game_id").cast("string"))
    for key, dim, pairs in LOOKUPS:
        d = dims[dim].df
        right = d.select(F.col(STAR[dim].primary_key).alias(key), *[F.col(b).alias(f"_{key}_{b}") for _, b in pairs])
        out = out.join(right, equal_on(out, right, [(a, f"_{key}_{b}") for a, b in pairs]), "left").drop(
            *[f"_{key}_{b}" for _, b in pairs]
        )
    return out.drop("_game_text")


def number_fact(keyed: DataFrame, *, start: int = 1, label: str = "fact_plays") -> Numbered:
    """fact_plays_tk in fact order. The source row identity ends the sort key,
    so ties (identical rows only) never pile into one range partition."""
    cols = ["source", "source_id"] + FACT_KEYS + ["yards_gained", "play_type"]
    out = number_rows(
        keyed.select(*cols), FACT_ORDER + ["source", "source_id"], "fact_plays_tk",
        start=start, label=label,
    )
    return Numbered(out.df.select(*STAR["fact_plays"].columns), out.rows)


@dataclass
class Star:
    tables: dict[str, Numbered]

    def df(self, name: str) -> DataFrame:
        return self.tables[name].df

    def rows(self, name: str) -> int:
        return self.tables[name].rows


def build_dimensions(sources: Sources, *, repaired: bool = False) -> dict[str, Numbered]:
    """All six dimensions, built concurrently."""
    db, csv = sources.db, sources.csv_plays
    spark = db["plays"].sparkSession
    return run_all({
        "dim_game": lambda: build_dim_game(db, csv),
        "dim_offense": lambda: build_dim_team("dim_offense", db, csv, repaired=repaired),
        "dim_defense": lambda: build_dim_team("dim_defense", db, csv, repaired=repaired),
        "dim_time": lambda: build_dim_time(spark, highest_quarter(db, csv) if repaired else 4),
        "dim_position": lambda: build_dim_position(db, csv, repaired=repaired),
        "dim_goal": lambda: build_dim_goal(db, csv, repaired=repaired),
    })


def staged_plays(sources: Sources, *, repaired: bool = False) -> DataFrame:
    """Both sources in the fact staging shape.

    A source may come in one piece (a single file or database read), so its
    plays are spread over tasks before any lookup."""
    db = sources.db | {"plays": sources.db["plays"].repartition("id")}
    csv = sources.csv_plays
    return staged_union(
        stage_db(db, repaired=repaired),
        stage_csv(csv.repartition("row_id"), repaired=repaired) if csv is not None else None,
    )


def build_star(sources: Sources, *, repaired: bool = False) -> Star:
    """The six dimensions, each computed once, and the fact looked up in them."""
    dims = build_dimensions(sources, repaired=repaired)
    keyed = look_up_keys(staged_plays(sources, repaired=repaired), dims)
    fact = number_fact(keyed)
    return Star({**dims, "fact_plays": fact})


# Entry points over a folder of parquet tables ----------------------------------


def stage_csv_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play file of ``folder`` in the staging shape."""
    return stage_csv(read_sources(spark, folder).csv_plays)


def stage_db_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The database plays of ``folder`` in the staging shape."""
    return stage_db(read_sources(spark, folder, with_csv=False).db)


def staged_plays_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both staged sources of ``folder``, tagged by source."""
    return staged_plays(read_sources(spark, folder))


def games_with_season_year(spark: SparkSession, folder: str) -> DataFrame:
    """Database games of ``folder`` with their season year."""
    return games_with_season(read_sources(spark, folder, with_csv=False).db)


def dim_game(spark: SparkSession, folder: str) -> DataFrame:
    """Game dimension from ``folder``."""
    s = read_sources(spark, folder)
    return build_dim_game(s.db, s.csv_plays).df


def dim_offense(spark: SparkSession, folder: str) -> DataFrame:
    """Offense dimension from ``folder`` (file members only)."""
    s = read_sources(spark, folder)
    return build_dim_team("dim_offense", s.db, s.csv_plays).df


def dim_defense(spark: SparkSession, folder: str) -> DataFrame:
    """Defense dimension from ``folder`` (file members only)."""
    s = read_sources(spark, folder)
    return build_dim_team("dim_defense", s.db, s.csv_plays).df


def dim_position(spark: SparkSession, folder: str) -> DataFrame:
    """Field position dimension from ``folder``."""
    s = read_sources(spark, folder)
    return build_dim_position(s.db, s.csv_plays).df


def dim_goal(spark: SparkSession, folder: str) -> DataFrame:
    """Down and distance dimension from ``folder``."""
    s = read_sources(spark, folder)
    return build_dim_goal(s.db, s.csv_plays).df


def dim_offense_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Offense dimension with both sources, canonical, no nulls."""
    s = read_sources(spark, folder)
    return build_dim_team("dim_offense", s.db, s.csv_plays, repaired=True).df


def dim_defense_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Defense dimension with both sources, canonical, no nulls."""
    s = read_sources(spark, folder)
    return build_dim_team("dim_defense", s.db, s.csv_plays, repaired=True).df


def dim_time_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Time grid up to the highest quarter seen."""
    s = read_sources(spark, folder)
    return build_dim_time(spark, highest_quarter(s.db, s.csv_plays)).df


def dim_position_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Field position dimension, canonical and untruncated."""
    s = read_sources(spark, folder)
    return build_dim_position(s.db, s.csv_plays, repaired=True).df


def dim_goal_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Down and distance dimension, untruncated."""
    s = read_sources(spark, folder)
    return build_dim_goal(s.db, s.csv_plays, repaired=True).df


def fact_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The plays fact from ``folder`` under the default rules."""
    return build_star(read_sources(spark, folder)).df("fact_plays")


def fact_plays_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired fact; game keys come from the (unrepaired) game dimension."""
    s = read_sources(spark, folder)
    dims = build_dimensions(s, repaired=True)
    keyed = look_up_keys(staged_plays(s, repaired=True), dims)
    return number_fact(keyed).df


def star_without_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The plays fact from the database of ``folder`` alone."""
    return build_star(read_sources(spark, folder, with_csv=False)).df("fact_plays")
