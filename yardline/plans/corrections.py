"""Corrected games: replace a game's plays in the stored star by newly delivered ones.

A delivery holds all plays of every game that it names. What the star holds of
those games is removed and the delivered plays are added; the rest stays. All
changes are published together, so a load that fails changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.concurrent import run_all
from yardline.operators.keys import Numbered, number_rows
from yardline.operators.lookup import null_safe_on
from yardline.plans import star
from yardline.plans.schema import FLAT_COLUMNS, STAR, STAR_ORDER
from yardline.sources.versions import VersionedTarget
from yardline.workspace import materialize

#: What each game was last delivered with: (game_id, plays, digest).
DELIVERIES = "game_deliveries"
NATURAL = {
    "dim_game": ["game_id"], "dim_offense": ["team", "score"], "dim_defense": ["team", "score"],
    "dim_position": ["side_of_field", "yard_line"], "dim_goal": ["yards_to_go", "down"],
}


def game_digests(plays: DataFrame) -> DataFrame:
    """(game_id, plays, digest) for each game: equal if a game is delivered with the same plays, in any order."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ["row_id", *FLAT_COLUMNS]]
    digest = F.sum(F.xxhash64(*fields).cast("decimal(20,0)")).cast("string")
    return plays.groupBy("game_id").agg(F.count("*").alias("plays"), digest.alias("digest"))


def _members(name: str, plays: DataFrame) -> DataFrame:
    """The members that delivered plays need, under the repaired rules."""
    if name == "dim_game":
        return star.pick_game_members(star.game_candidates(None, plays))
    if name in ("dim_offense", "dim_defense"):
        side = name.removeprefix("dim_")
        return star.team_members(plays, f"{side}_team", f"{side}_team_score").dropna().distinct()
    staged = star.stage_csv(plays, repaired=True)
    return staged.select(*NATURAL[name]).dropna().distinct()


def _extend(target: VersionedTarget, name: str, plays: DataFrame) -> None:
    """Append the members that a dimension lacks, with keys after its largest."""
    spec, natural, known = STAR[name], NATURAL[name], target.read(name)
    old = known.select(*[F.col(c).alias(f"_k_{c}") for c in natural])
    members = _members(name, plays)
    new = members.join(old, null_safe_on(members, old, [(c, f"_k_{c}") for c in natural]), "left_anti")
    last = known.agg(F.max(spec.primary_key)).first()[0] or 0
    numbered = number_rows(new, natural, spec.primary_key, start=last + 1, label=f"{name}-new")
    if numbered.rows:
        target.write(numbered.df.select(*spec.columns), name)


def _extend_time(target: VersionedTarget, plays: DataFrame) -> None:
    """Add the quarters that the time grid lacks."""
    known = target.read("dim_time")
    have, need = known.agg(F.max("quarter")).first()[0] or 0, star.highest_quarter(None, plays)
    if need > have:
        target.write(star.build_dim_time(target.spark, need).df.where(F.col("quarter") > have), "dim_time")


def replace_delivered_games(target: VersionedTarget, delivery: DataFrame) -> DataFrame:
    """Replace the games of ``delivery`` (row_id and the 16 columns) in the repaired star of ``target``.

    Games that were last delivered with the same plays are left alone, so
    repeating a delivery changes nothing, keys included. Returns the final fact."""
    delivery = materialize(delivery.select("row_id", *FLAT_COLUMNS), "delivery")
    digests = materialize(game_digests(delivery), "delivery-digests")
    with target.publishing():
        if target.exists(DELIVERIES):
            digests = materialize(digests.join(target.read(DELIVERIES), digests.columns, "left_anti"), "changed-games")
        if not digests.isEmpty():
            _replace(target, delivery.join(digests.select("game_id"), "game_id", "left_semi"), digests)
    return target.read("fact_plays")


def _replace(target: VersionedTarget, plays: DataFrame, digests: DataFrame) -> None:
    plays = materialize(plays, "changed-plays")
    fact = target.read("fact_plays")
    last = fact.agg(F.max("fact_plays_tk")).first()[0] or 0
    run_all({"dim_time": lambda: _extend_time(target, plays)} | {name: (lambda name=name: _extend(target, name, plays)) for name in NATURAL})
    dims = {name: Numbered(table, table.count()) for name in STAR_ORDER[:-1] for table in [target.read(name)]}
    staged = star.staged_union(None, star.stage_csv(plays, repaired=True))
    added = star.number_fact(star.look_up_keys(staged, dims), start=last + 1, label="replaced-plays")
    replaced = target.read("dim_game").join(digests.select(F.col("game_id").cast("string")), "game_id").select("game_tk")
    target.write(fact.join(replaced, "game_tk", "left_anti").select(*fact.columns), "fact_plays", mode="overwrite")
    target.write(added.df, "fact_plays")
    if target.exists(DELIVERIES):
        earlier = target.read(DELIVERIES).join(digests.select("game_id"), "game_id", "left_anti")
        digests = earlier.unionByName(digests)
    target.write(digests, DELIVERIES, mode="overwrite")
