"""Near-duplicate groups by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles. Fingerprints are
compared exactly, tile against tile, with numpy's exclusive-or and bit counts.
Tiles hold fingerprints with equal population counts in each of four 16-bit
blocks; two tiles are compared only if those counts differ by no more than the
radius in total, because each differing bit changes one block's count by one.

Equal fingerprints are compared once, and a pair of tiles reports a spanning
forest of its links instead of every pair, so a large group of copies costs no
more than as many unrelated texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.llm.components import connected_components, join_hubs
from yardline.sources.tables import read_table
from yardline.workspace import materialize

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned SimHash of a text; zero for a text without words.

    A-Z are lower-cased; shingles are runs of ``shingle_words`` words joined by
    a space, repeats included; a shorter text is one shingle. A bit is set if
    more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    starts = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, dtype=np.int64), 0
    shingles = zip(*starts, strict=False)
    while True:
        hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in islice(shingles, 65_536)), dtype="<u8")
        if not len(hashes):
            break
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row: a hash of the text, the fingerprint as a signed long."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = (text_fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(prints, dtype=np.uint64, count=len(texts)).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint("text").alias("fingerprint"))


def _neighbour_steps(radius: int) -> list[tuple[int, ...]]:
    """Half of the block-count differences within the radius; each pair of tiles then meets once."""
    steps = product(range(-radius, radius + 1), repeat=BLOCKS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * BLOCKS]


def _tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles: each linked value with its component's least."""
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
    a, b = at[: len(left)][a], at[len(left) :][b]
    a, b = a[a != b], b[a != b]
    root = np.arange(len(values))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def fingerprint_links(distinct: DataFrame, radius: int, tile_rows: int = 1024, row_tiles: int = 16) -> DataFrame:
    """(a, b): links whose components are those of all pairs within ``radius`` bits.

    ``distinct`` holds each fingerprint once. Cells of equal block counts are
    cut into tiles of about ``tile_rows``; there are at most 17^4 cells, so
    their sizes are a bounded table. The tiles of a crowded cell are met in
    groups of ``row_tiles``, each group in a task of its own.
    """
    counts = [
        F.bit_count(F.shiftrightunsigned("fingerprint", BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)))
        for i in range(BLOCKS)
    ]
    placed = distinct.select("fingerprint", F.array(*counts).alias("cell"))
    sizes = materialize(placed.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles")), "simhash-cells")
    tiles = materialize(
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("values")),
        "simhash-tiles",
    )
    steps = F.array(*[F.array(*map(F.lit, step)) for step in _neighbour_steps(radius)])
    reach = tiles.select(
        F.col("tile").alias("left_tile"), F.col("cell").alias("left_cell"), F.col("values").alias("left_values"),
        F.explode(steps).alias("step"),
    ).withColumn("cell", F.zip_with("left_cell", "step", lambda x, y: x + y))
    last_group = F.floor((F.col("tiles") - 1) / row_tiles)
    reach = reach.join(F.broadcast(sizes), "cell").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), last_group)))
    grouped = tiles.withColumn("group", F.floor(F.col("tile") / row_tiles))
    pairs = reach.join(grouped, ["cell", "group"]).where(
        (F.col("left_cell") != F.col("cell")) | (F.col("left_tile") <= F.col("tile"))
    ).select("left_values", "values")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            sides = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns]
            for i in range(batch.num_rows):
                left, right = (values[offsets[i] : offsets[i + 1]] for offsets, values in sides)
                found.append(_tile_links(left, right, radius))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, text_key, fingerprint, component, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``component`` is the same for all rows of a group and for no others;
    ``component_id`` is the smallest doc_id of all rows reachable over links of
    at most ``radius`` differing bits. Null and empty texts share fingerprint
    zero. Rows with a null doc_id belong to their group but never name it (a
    group of such rows only has a null component_id); a repeated doc_id gives a
    row each time. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    named = materialize(distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    ), "simhash-components")
    groups = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("size"))
    labels = materialize(join_hubs(named, groups, "component").select("fingerprint", "component", "component_id"), "simhash-labels")
    return prints.join(labels, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns.

    The row with the smallest doc_id stays; a null doc_id only in a group
    without others, and of rows repeated whole just one.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("least")
    kept = groups.groupBy("component").agg(least).select(F.col("least.doc_id").alias("kept_id"), F.col("least.text_key").alias("kept_text"))
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    joined = whole.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_text")))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("text_key"))
    return joined.withColumn("repeat", repeat).where("repeat = 1").select("doc.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and near-duplicate component."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
