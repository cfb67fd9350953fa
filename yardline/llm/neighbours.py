"""Nearest neighbours by inner product with one vantage-point tree per shard.

Vectors are dealt evenly over shards, each with a tree of its own. Largest
inner product becomes smallest distance by one added coordinate that gives all
vectors of a shard the same length. A tree splits its vectors at the median
distance to a vantage point; a search skips a side if the triangle inequality
shows that it lies farther away than the nearest found so far. ``relax`` scales
that distance: 1 is exact, smaller values skip more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.tables import read_table
from yardline.workspace import materialize

LEAF_ROWS = 128


class VantageTree:
    """A vantage-point tree over distinct points, searched for many queries at once."""

    def __init__(self, points: np.ndarray, seed: int = 0, squares: np.ndarray | None = None) -> None:
        """``squares``: the points' squared lengths, where they are known exactly."""
        self.points = points
        self.squares = (points**2).sum(axis=1) if squares is None else squares
        self.rng = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        vantage = self.rng.choice(rows)
        far = np.linalg.norm(self.points[rows] - self.points[vantage], axis=1)
        middle = np.median(far)
        inside = far <= middle
        if inside.all():
            return (rows,)
        return vantage, middle, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, k: int, relax: float, scale: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and rows of each query's ``k`` nearest points; -1 pads short lists.

        Of equally near points those in the first rows are taken. Queries are
        divided by ``scale``, after their products with the points are taken, so
        points with equal products are equally near."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)
        home = np.full(len(queries), -1)  # first row of the leaf that a query was led to
        scale = np.broadcast_to(scale, len(queries))
        raw, queries = queries, queries / scale[:, None]
        asked = (queries**2).sum(axis=1)

        def compare(rows: np.ndarray, active: np.ndarray) -> None:
            near = self.squares[rows] - 2 * (raw[active] @ self.points[rows].T / scale[active, None]) + asked[active, None]
            closer = near.min(axis=1) <= best[active].max(axis=1)
            active, near = active[closer], near[closer]
            both = np.hstack([best[active], near])
            names = np.hstack([found[active], np.broadcast_to(rows, near.shape)])
            last = np.partition(both, k - 1, axis=1)[:, k - 1, None]
            turn = np.where(both < last, -1, np.where(both == last, names, len(self.points)))
            keep = np.argpartition(turn, k - 1, axis=1)[:, :k]
            best[active] = np.take_along_axis(both, keep, axis=1)
            found[active] = np.take_along_axis(names, keep, axis=1)

        def descend(node: tuple, active: np.ndarray) -> None:
            """Compare each query with the one leaf it lies in, for a first bound."""
            if len(active) and len(node) == 1:
                compare(node[0], active)
                home[active] = node[0][0]
            elif len(active):
                vantage, middle, inner, outer = node
                near = np.linalg.norm(queries[active] - self.points[vantage], axis=1) <= middle
                descend(inner, active[near])
                descend(outer, active[~near])

        def visit(node: tuple, active: np.ndarray) -> None:
            """Compare with all other leaves that the bound doesn't rule out."""
            if len(node) == 1:
                active = active[home[active] != node[0][0]]
                if len(active):
                    compare(node[0], active)
            elif len(active):
                vantage, middle, inner, outer = node
                gap = np.linalg.norm(queries[active] - self.points[vantage], axis=1) - middle
                visit(inner, active[gap <= relax * np.sqrt(np.maximum(best[active].max(axis=1), 0))])
                visit(outer, active[-gap <= relax * np.sqrt(np.maximum(best[active].max(axis=1), 0))])

        if len(self.points):
            descend(self.root, np.arange(len(queries)))
            visit(self.root, np.arange(len(queries)))
        return best, found


def _search_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int, relax: float) -> pd.DataFrame:
    """Each query's best ``k`` rows of one shard. Equal vectors are one point with its least ids."""
    shard = shard.sort_values("vec_id", ignore_index=True)
    vectors, ids = np.stack(shard["vector"].to_numpy()), shard["vec_id"].to_numpy()
    _, first, point_of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    in_order = np.argsort(first)  # of the points' least ids, as equally near points are taken in this order
    points = vectors[first[in_order]]
    point_of = np.argsort(in_order)[point_of]
    by_point = np.argsort(point_of, kind="stable")
    starts, ids = np.searchsorted(point_of[by_point], np.arange(len(points) + 1)), ids[by_point]
    squares = (points**2).sum(axis=1)
    level = np.column_stack([points, np.sqrt(np.maximum(squares.max() - squares, 0))])
    asked = np.stack(queries["vector"].to_numpy())
    asked_level = np.column_stack([asked, np.zeros(len(asked))])
    tree = VantageTree(level, squares=np.full(len(points), squares.max()))
    _, found = tree.search(asked_level, min(k + 1, len(points)), relax, np.linalg.norm(asked, axis=1))
    out_ids, out_scores = [], []
    for own, vector, rows in zip(queries["vec_id"], asked, found, strict=True):
        rows = rows[rows >= 0]
        scores = (points[rows] * vector).sum(axis=1)
        named = [ids[starts[r] : starts[r + 1]][: k + 1] for r in rows]
        scores = np.repeat(scores, list(map(len, named)))
        named = np.concatenate([*named, np.array([], dtype=np.int64)])
        scores, named = scores[named != own], named[named != own]
        first = np.lexsort([named, -scores])[:k]
        out_ids.append(named[first])
        out_scores.append(scores[first])
    return pd.DataFrame({"query_id": queries["vec_id"], "version": queries["version"], "ids": out_ids, "scores": out_scores})


def nearest_by_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relax: float = 0.3,
    shard_rows: int = 65_536,
    least_shards: int = 16,
    query_block: int = 16_384,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` rows of largest inner product.

    Both tables hold (vec_id: long, embedding: array). Scores are exact, on the
    original vectors in double precision; ties go to the smaller vec_id; a
    query never finds its own vec_id. Rows with a null vec_id or with null,
    empty or zero vectors, or with null or non-finite components, take no part. All
    others must have the same length. A repeated row is found as often as it
    occurs. A repeated query is answered once; queries that share a vec_id but
    not the vector each get ``k`` rows of their own. Queries meet the shards in blocks, so memory per task is bounded.
    """

    def clean(rows: DataFrame) -> DataFrame:
        doubles = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    rows = clean(vectors)
    versions = clean(queries).withColumn("version", F.xxhash64("vector"))
    asked = materialize(versions.dropDuplicates(["vec_id", "version"]), "queries")
    shards = max(least_shards, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // query_block))

    def spread(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Deal rows evenly over ``parts`` by position and send each to all parts of the other side."""
        start = F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(parts))  # else small partitions fill the first parts only
        dealt = frame.withColumn(own, F.pmod(F.monotonically_increasing_id() + start, F.lit(parts)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if len(shard) and len(block):
            return _search_shard(shard, block, k, relax)
        return pd.DataFrame({"query_id": [], "version": [], "ids": [], "scores": []}, dtype=object)

    found = (
        spread(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
        .cogroup(spread(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, version long, ids array<long>, scores array<double>")
    )
    hits = F.zip_with("scores", "ids", lambda score, vec_id: F.struct((-score).alias("far"), vec_id.alias("vec_id")))
    nearest_first = F.sort_array(F.flatten(F.collect_list(hits)))
    best = found.groupBy("query_id", "version").agg(F.slice(nearest_first, 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("position", "hit")).select(
        "query_id", (F.col("position") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.far")).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_product(vectors, vectors.where(F.col("vec_id") % 20 == 0))
