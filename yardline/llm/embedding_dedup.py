"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of codewords
form a grid of cells. A vector lies in the cell of its nearest codewords. To
find its near duplicates it visits cells in the order of how far it would have
to move to get there, until the cells visited hold as much of the chance of
meeting a near duplicate as the target recall asks for. All pairs found in a
visited cell are then verified by their exact cosine.

Equal vectors are compared once, and cells are cut into tiles, so neither
copies nor a crowded cell end up in one task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.components import connected_components
from yardline.sources.tables import read_table
from yardline.workspace import materialize


def _codebook(points: np.ndarray, words: int, seed: int) -> np.ndarray:
    """Codewords of k-means."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(words, len(points)), replace=False)]
    for _ in range(15):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return np.unique(centres, axis=0)


class MultiIndex:
    """The grid of cells over two codebooks, for unit vectors whose near duplicates have a cosine of ``least`` or more."""

    def __init__(self, sample: np.ndarray, words: int, least: float) -> None:
        self.half = sample.shape[1] // 2
        self.books = [_codebook(half, words, seed) for seed, half in enumerate(np.split(sample, [self.half], axis=1))]
        self.reach = float(np.sqrt(2 - 2 * least))
        self.spread = self.reach / np.sqrt(sample.shape[1])  # of a near duplicate's shift along one direction

    def _gaps(self, points: np.ndarray, book: np.ndarray) -> np.ndarray:
        """How far each point lies from the border to each codeword's region; 0 for its own."""
        far = (book**2).sum(axis=1) - 2 * points @ book.T
        own = far.argmin(axis=1)
        between = np.linalg.norm(book[:, None] - book, axis=2)
        np.fill_diagonal(between, 1.0)
        return (far - far.min(axis=1, keepdims=True)) / (2 * between[own])

    def visits(self, points: np.ndarray, recall: float) -> list[list[int]]:
        """The cells that each point visits, its own first.

        A shift of a near duplicate is taken to be normal in every direction, so
        the chance of a cell is the product of a factor for each half, and the
        chance of all cells is known without listing them.
        """
        halves = [self._gaps(half, book) for half, book in zip(np.split(points, [self.half], axis=1), self.books, strict=True)]
        orders = [gaps.argsort(axis=1, kind="stable") for gaps in halves]
        squares = [np.take_along_axis(gaps, order, axis=1) ** 2 for gaps, order in zip(halves, orders, strict=True)]
        chances = [np.where(s <= self.reach**2, np.exp(-s / (2 * self.spread**2)), 0.0) for s in squares]
        totals = chances[0].sum(axis=1) * chances[1].sum(axis=1)
        found = []
        for row in range(len(points)):
            (left, right), (p, q) = (s[row] for s in squares), (c[row] for c in chances)
            queue, cells, met = [(left[0] + right[0], 0, 0)], [], 0.0
            while queue:
                square, i, j = heapq.heappop(queue)
                if cells and (square > self.reach**2 or (recall < 1 and met >= recall * totals[row])):
                    break
                cells.append(int(orders[0][row, i]) * len(self.books[1]) + int(orders[1][row, j]))
                met += p[i] * q[j]
                if j + 1 < len(right):
                    heapq.heappush(queue, (left[i] + right[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(left):
                    heapq.heappush(queue, (left[i + 1] + right[0], i + 1, 0))
            found.append(cells)
        return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The lists as rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _least_reachable(near: np.ndarray, guests: np.ndarray, members: np.ndarray, nodes: int) -> np.ndarray:
    """The least node that each node reaches over links; ``near`` links rows (``guests``) with columns (``members``)."""
    row, column = np.full(nodes, -1), np.full(nodes, -1)
    row[guests], column[members] = np.arange(len(guests)), np.arange(len(members))
    least = np.full(nodes, -1)
    for start in range(nodes):
        reached = np.array([start] if least[start] < 0 else [], dtype=np.int64)
        while len(reached):
            least[reached] = start
            rows, columns = row[reached], column[reached]
            there = members[near[rows[rows >= 0]].any(axis=0)], guests[near[:, columns[columns >= 0]].any(axis=1)]
            reached = np.unique(np.concatenate(there))
            reached = reached[least[reached] < 0]
    return least


def _compare_tile(rows: pa.Table, least: float) -> pa.Table:
    """How many others each vector of a tile is linked with, and the least vec_id that it reaches there."""
    visitor = rows.column("visitor").to_numpy()
    unit = _matrix(rows.column("unit").combine_chunks())
    keys, ids, copies, home = (rows.column(c).to_numpy() for c in ("key", "first_id", "copies", "home"))
    guests, members = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    near = np.concatenate([unit[guests[i : i + 512]] @ unit[members].T >= least for i in range(0, len(guests), 512)] or [np.zeros((0, len(members)), bool)])
    near &= keys[guests, None] != keys[members]
    linked_guests, linked_members = near.any(axis=1), near.any(axis=0)
    near, guests, members = near[linked_guests][:, linked_members], guests[linked_guests], members[linked_members]
    links = np.zeros(len(ids), dtype=np.int64)
    links[guests] = near @ copies[members]
    links[members] += copies[guests] @ (near & ~home[guests, None])  # members of the same cell visit it themselves
    linked = np.concatenate([guests, members])
    named, node = np.unique(np.rec.fromarrays([ids[linked], keys[linked]]), return_inverse=True)
    lowest = named["f0"][_least_reachable(near, node[: len(guests)], node[len(guests) :], len(named))][node]
    return pa.table({"key": keys[linked], "first_id": ids[linked], "links": links[linked], "lowest": lowest})


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    recall: float = 0.9999,
    sample_rows: int = 16_384,
    cell_rows: int = 512,
    tile_rows: int = 2048,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id: long, embedding: array, label).

    Rows are linked if they have the same label and a cosine of ``least_cosine``
    or more, in double precision. ``n_links`` counts the other rows a row is linked with;
    ``component_id`` is the smallest vec_id reachable over links, itself
    included; ``kept`` marks the rows that have this vec_id. ``recall`` 1 finds every link.

    Rows with a null vec_id or label, or whose vector is null, empty or zero or
    holds null or non-finite components, link with nothing. All other vectors must have
    the same length. Repeated rows are vectors of their own; rows that share a
    vec_id but not the vector are each judged by their own. Other columns are
    ignored. The codebooks are fitted to about ``sample_rows`` vectors; all are indexed.
    """
    doubles = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    keyed = doubles.withColumn("key", F.when(usable, F.xxhash64("label", "vector")))
    distinct = materialize(
        keyed.where("key is not null").groupBy("key").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ),
        "distinct-vectors",
    )
    size = distinct.count()
    ids = keyed.select("vec_id", "key")
    if not size:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = distinct.where(draw * size <= sample_rows).select("vector").toArrow().column(0).combine_chunks()
    sample = _unit(_matrix(sample if len(sample) else distinct.limit(1).select("vector").toArrow().column(0).combine_chunks()))
    index = MultiIndex(sample, max(1, round((size / cell_rows) ** 0.5)), least_cosine)

    @F.arrow_udf("unit array<double>, cells array<int>")
    def place(rows: pa.Array) -> pa.Array:
        units = _unit(_matrix(rows)) if len(rows) else np.zeros((0, 1))
        cells = [c for start in range(0, len(units), 1024) for c in index.visits(units[start : start + 1024], recall)]
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * units.shape[1])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(units.ravel())), pa.array(cells, pa.list_(pa.int32()))], ["unit", "cells"])

    placed = materialize(distinct.select("key", "first_id", "copies", "label", place("vector").alias("at")), "placed-vectors")
    # Of two cells only the lower one's vectors visit the other, so each pair meets once.
    own = F.element_at("at.cells", 1)
    visits = placed.select("key", "label", own.alias("own"), F.explode(F.filter("at.cells", lambda cell: cell >= own)).alias("cell"))
    crowds = materialize(
        visits.groupBy("label", "cell").agg(F.count_if(F.col("cell") == F.col("own")).alias("members"), F.count("*").alias("visitors"))
        .where("members > 0")
        .select("label", "cell", F.ceil(F.col("members") / tile_rows).alias("tiles"), F.ceil(F.col("visitors") / tile_rows).alias("blocks")),
        "cell-sizes",
    )
    rows = placed.select(
        "key", "first_id", "copies", "label", "at.unit", own.alias("own"),
        F.explode(F.concat(F.array(F.struct(F.lit(False).alias("visitor"), own.alias("cell"))), F.transform(
            F.filter("at.cells", lambda cell: cell >= own), lambda cell: F.struct(F.lit(True).alias("visitor"), cell.alias("cell"))
        ))).alias("as"),
    ).select("*", "as.*").join(crowds, ["label", "cell"])

    tiled = rows.select(
        "label", "cell", "key", "first_id", "copies", "unit", "visitor", (F.col("own") == F.col("cell")).alias("home"),
        F.when(F.col("visitor"), F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("key"), F.col("tiles")))).alias("in_tiles"),
        F.when(F.col("visitor"), F.array(F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks"))))
        .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("in_blocks"),
    ).withColumn("tile", F.explode("in_tiles")).withColumn("block", F.explode("in_blocks")).drop("in_tiles", "in_blocks")
    found = materialize(
        tiled.groupBy("label", "cell", "tile", "block").applyInArrow(
            lambda tile: _compare_tile(tile, least_cosine), "key long, first_id long, links long, lowest long"
        ),
        "vector-links",
    )
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("lowest").alias("b")))
    judged = distinct.select("key", "first_id", "copies").join(counts, "key", "left").join(components, F.col("first_id") == F.col("node"), "left")
    judged = judged.select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    return ids.join(judged, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"),
    )


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those with its label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
