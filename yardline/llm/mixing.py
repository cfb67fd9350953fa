"""Mix sources to target weights by splitting exact block quotas down a tree.

Every source's documents are dealt into blocks by a hash, and the source's
target decides how many passes over its blocks the mix takes: whole passes
first, then a permuted selection for the rest. A binary tree then divides the
drawn blocks among the output shards: at each node a multivariate
hypergeometric draw decides how many blocks of each source go left, so every
shard is a fair sample of the mix and all quotas stay exact. Each shard draws
its own run of every source's permuted blocks and is shuffled locally.

The driver handles one row per source and one count per source and shard;
blocks and documents stay in tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.samples import WORD
from yardline.sources.tables import read_table
from yardline.workspace import materialize


def capped_targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all sizes by weight, no target above ``most`` times its size.

    What a capped source can't take is shared again by weight among the others.
    """
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    targets, free, left = np.zeros(len(size)), np.ones(len(size), dtype=bool), share * size.sum()
    while free.any():
        even = left * weight / weight[free].sum()
        over = free & (even > most * size)
        if not over.any():
            targets[free] = even[free]
            break
        targets[over] = most * size[over]
        left -= targets[over].sum()
        free &= ~over
    return targets.tolist()


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's drawn blocks each shard gets: one row per shard."""
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    taken = int(quotas.sum()) * left_shards // shards
    draw = np.random.default_rng([seed, shards, taken]).multivariate_hypergeometric(quotas, taken, method="marginals")
    return np.vstack([
        split_quotas(draw, left_shards, 2 * seed + 1), split_quotas(quotas - draw, shards - left_shards, 2 * seed + 2)
    ])


def _fill(size: np.ndarray, target: float, order: np.ndarray) -> tuple[list[int], float]:
    """Blocks, taken in order while they fit, that come near a target; what they leave of it.

    The last one may pass the target if that brings the total nearer.
    """
    chosen, skipped = [], []
    for i in order:
        fits = 0 < size[i] <= target
        target -= size[i] * fits
        (chosen if fits else skipped).append(i)
    nearest = min(skipped, key=lambda i: abs(target - size[i]) if size[i] else np.inf, default=None)
    if nearest is not None and 0 < size[nearest] < 2 * target:
        chosen.append(nearest)
        target -= size[nearest]
    return chosen, target


def _draw_order(blocks: pd.DataFrame) -> pd.DataFrame:
    """One source's draws in order: whole passes over its permuted blocks, then a part of one.

    Small sources try several permutations for the part, to come near the
    target with few blocks.
    """
    blocks = blocks.sort_values("block", ignore_index=True)
    source, size, target = int(blocks["source_no"].iloc[0]), blocks["words"].to_numpy(), blocks["target"].iloc[0]
    rng = np.random.default_rng([source, len(blocks)])
    passes = int(target // size.sum()) if size.sum() else 1
    order = [rng.permutation(len(blocks)) for _ in range(passes)]
    rest = target - passes * size.sum()
    best, missed = [], rest
    for _ in range(64):
        chosen, off = _fill(size, rest, rng.permutation(len(blocks)))
        if abs(off) < missed:
            best, missed = chosen, abs(off)
        if missed <= 0.001 * target:
            break
    drawn = np.concatenate([*order, np.array(best, dtype=int)]).astype(int)
    return pd.DataFrame({"source_no": source, "block": blocks["block"].to_numpy()[drawn], "position": np.arange(len(drawn))})


@dataclass
class Mix:
    """``sources``: source, source_no, source_size, target, blocks. ``draws``: source_no, block, position, shard."""

    sources: DataFrame
    draws: DataFrame
    shards: int


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _place() -> Column:
    """A hash that places a document in its source's blocks, the same on every run."""
    return F.xxhash64("doc_id", "text")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    shard_words: int = 5_000_000,
    block_words: int = 10_000_000,
    least_blocks: int = 1024,
    seed: int = 7,
) -> tuple[DataFrame, Mix]:
    """Measure ``docs`` (doc_id, text, source, ...) and decide what the mix takes.

    Sources in code point order, null last, get ``weights`` in turn. Returns
    the measured documents (doc_id, source, size, place) and the mix. No
    documents give an empty mix.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select("doc_id", "source", _size().alias("size"), _place().alias("place")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [t["size"] for t in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], share, most)
    rows = [
        (t["source"], i, t["size"], target, max(least_blocks, -(-t["size"] // block_words)))
        for i, (t, target) in enumerate(zip(totals, targets, strict=True))
    ]
    sources = spark.createDataFrame(rows, "source string, source_no int, source_size long, target double, blocks long")
    blocks = (
        in_blocks(sized, sources, F.col("place"))
        .groupBy("source_no", "block", "target").agg(F.sum("size").alias("words"))
    )
    order = blocks.groupBy("source_no").applyInPandas(_draw_order, "source_no int, block long, position long")
    draws = materialize(order, "mix-draws")
    counts = dict(draws.groupBy("source_no").count().collect())
    shards = max(1, round(sum(targets) / shard_words))
    quotas = np.array([counts.get(i, 0) for i in range(len(rows))], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0)

    def to_shards(frames):
        for frame in frames:
            shard = [int(np.searchsorted(ends[:, s], p, side="right")) for s, p in zip(frame.source_no, frame.position)]
            yield frame.assign(shard=shard)

    placed = draws.mapInPandas(to_shards, "source_no int, block long, position long, shard int")
    return sized, Mix(sources, placed, shards)


def in_blocks(rows: DataFrame, sources: DataFrame, place: Column) -> DataFrame:
    """Add each row's source columns and block."""
    joined = rows.withColumn("_place", place).join(
        F.broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))
    )
    return joined.withColumn("block", F.pmod("_place", "blocks")).drop("_place", "_source", "blocks")


def mix_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed documents with the columns of ``docs``, shard by shard, each shuffled.

    A document appears as often as its block was drawn. Null texts count no
    words and go with their block; null and repeated doc_ids and null sources
    are mixed like others. Options are those of ``plan_mix``.
    """
    _, mix = plan_mix(docs, **options)
    whole = docs.select(F.struct("*").alias("doc"), "source", _place().alias("place"))
    placed = in_blocks(whole, mix.sources, F.col("place")).select("doc", "source_no", "block", "place")
    # At most 2 * (sources * least_blocks + words / block_words) short rows, so texts needn't move to meet them.
    drawn = placed.join(F.broadcast(mix.draws), ["source_no", "block"])
    return (
        drawn.repartitionById(mix.shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("place", "position"))
        .select("doc.*")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150% of all words takes from every document, and the shards it goes to."""
    sized, mix = plan_mix(read_table(spark, folder, "documents"))
    copies = mix.draws.groupBy("source_no", "block").agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("shard")).alias("shards"))
    placed = in_blocks(sized, mix.sources, F.col("place")).join(copies, ["source_no", "block"], "left")
    taken = F.col("size") * F.coalesce("copies", F.lit(0))
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
