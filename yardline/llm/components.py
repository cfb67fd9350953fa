"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.workspace import materialize


HUB_SHARE = 1000


def join_hubs(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keyed``, which has one row per ``key`` and counts its ``rows`` as ``size``.

    One key may hold most rows. Keys with more than a thousandth of all rows
    number less than a thousand, so they are broadcast and their rows stay where
    they are; only the rows of smaller keys are shuffled.
    """
    keyed = materialize(keyed, "keyed")
    least = (keyed.agg(F.sum("size")).first()[0] or 0) / HUB_SHARE
    hubs = F.broadcast(keyed.where(F.col("size") > least).drop("size"))
    others = keyed.where(F.col("size") <= least).drop("size")
    return rows.join(hubs, key).unionByName(rows.join(hubs.select(key), key, "left_anti").join(others, key))


def _stars(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's least neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("size"))
    return join_hubs(both, least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_stars(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them. Every link has a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("size"))
    moved = join_hubs(links, least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node but the least of its component, with that least node.

    ``links`` (a, b: long) may repeat links, hold them in either direction and
    link a node to itself. Alternating star contraction: each round writes its
    links to the shared checkpoint folder, and rounds end when every node hangs
    directly on its component's least one, after about log(n) rounds. Nodes
    without a link to another node don't appear; no links give an empty table.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(ordered.distinct(), "component-links")
    while True:
        once = links.groupBy("a").agg(F.count("*").alias("parents"))
        roots = links.select("b").distinct().join(links.select(F.col("a").alias("b")), "b", "left_semi")
        if once.where("parents > 1").isEmpty() and roots.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        hung = materialize(_stars(links).distinct(), "component-links")
        links = materialize(_small_stars(hung).distinct(), "component-links")
