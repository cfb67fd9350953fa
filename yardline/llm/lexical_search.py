"""Ranked search of texts by their words, for a set of queries at once.

The index is partitioned by term: terms have owners, from the rarest terms to
the most common. All queries travel in bundles, one bundle for each block of
documents. A bundle carries, for each query, the scores that documents have
gathered so far, and is joined with the postings of one owner after another.
As rare terms come first, few documents have a score until the last owner,
which hands on only the best of each block.

Scores follow the usual weighting of rare terms and short documents, in
integers, so they don't depend on the order in which terms are added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.sources.tables import read_table
from yardline.workspace import materialize

#: Letters in lower case and digits stay; every other ASCII character parts terms; all else belongs to a term.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: An owner has the terms of at most this share of documents that the owners before it don't have.
OWNER_SHARES = (1 / 256, 1 / 16, 1.0)

BUNDLE = "block long, item_id long, version long, terms array<long>, repeats array<long>, docs array<long>, texts array<long>, scores array<long>"


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A-Z are lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(rows: DataFrame, key: str) -> DataFrame:
    """(key, version, n_terms, term, times) for every row and each of its terms. ``version`` is a hash of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts = [Counter(text_terms(text.as_py())) for text in part.column(2)]
                offsets = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
                terms = pa.array([t for c in counts for t in c], pa.binary())
                times = pa.array([n for c in counts for n in c.values()], pa.int64())
                totals = pa.array([c.total() for c in counts], pa.int64())
                lists = [pa.ListArray.from_arrays(offsets, values) for values in (terms, times)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), totals, *lists], ["key", "version", "n_terms", "terms", "times"])

    texts = rows.select(F.col(key).cast("long").alias("key"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "key long, version long, n_terms long, terms array<binary>, times array<long>")
    return counted.select(F.col("key").alias(key), "version", "n_terms", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("times").alias("times"))))


def _corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents have a term, and how many terms all have, with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(text_terms(text.as_py())) for batch in batches for text in batch.column(0)], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(sizes)]), pa.array([sizes.sum()])], ["docs", "terms"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms"))
    return tuple(int(x or 0) for x in counted.first())


def term_weight(docs: int, holders: Column) -> Column:
    """The weight of a term that ``holders`` of ``docs`` documents have."""
    return F.floor(1000 * F.log(F.lit(2.0 * docs + 2) / (2 * holders + 1))).cast("long")


def _add_postings(bundle: pa.Table, postings: pa.Table, keep: int | None) -> pa.Table:
    """Add the postings of one owner to a bundle's scores; ``keep`` only the best documents of each query."""
    if not bundle.num_rows:
        return bundle
    term, doc, text, points = (postings.column(c).to_numpy() for c in ("term_id", "doc_id", "version", "points"))
    carried = [bundle.column(c).combine_chunks() for c in ("docs", "texts", "scores")]
    seen = np.rec.fromarrays([np.concatenate([a, b.flatten().to_numpy()]) for a, b in zip((doc, text), carried, strict=False)], names="doc,text")
    known, place = np.unique(seen, return_inverse=True)
    by_term = np.argsort(term, kind="stable")
    term, points, posted, earlier = term[by_term], points[by_term], place[: len(doc)][by_term], place[len(doc) :]
    bounds = np.concatenate([[0], np.cumsum(carried[0].value_lengths().to_numpy())])
    before = carried[2].flatten().to_numpy()
    found = []
    for i, (terms, repeats) in enumerate(zip(bundle.column("terms").to_pylist(), bundle.column("repeats").to_pylist(), strict=True)):
        scores = np.zeros(len(known), dtype=np.int64)
        scores[earlier[bounds[i] : bounds[i + 1]]] = before[bounds[i] : bounds[i + 1]]
        starts, ends = np.searchsorted(term, terms, "left"), np.searchsorted(term, terms, "right")
        for start, end, times in zip(starts, ends, repeats, strict=True):
            scores[posted[start:end]] += times * points[start:end]  # a row that is there twice counts once
        scored = np.flatnonzero(scores)
        if keep is not None and len(scored) > keep:
            least = np.partition(scores[scored], -keep)[-keep]
            scored = scored[scores[scored] >= least]
            scored = scored[np.lexsort([scored, -scores[scored]])[:keep]]  # places are in the order of doc_id
        found.append((scored, scores[scored]))
    offsets = pa.array(np.cumsum([0, *(len(rows) for rows, _ in found)]), pa.int32())
    rows = np.concatenate([rows for rows, _ in found])
    columns = [known["doc"][rows], known["text"][rows], np.concatenate([scores for _, scores in found])]
    for name, values in zip(("docs", "texts", "scores"), columns, strict=True):
        at = bundle.schema.get_field_index(name)
        bundle = bundle.set_column(at, name, pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())))
    return bundle


def _owner_stage(keep: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda bundle, postings: _add_postings(bundle, postings, keep)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_docs: int = 8192) -> DataFrame:
    """(item_id, version, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Only documents with a score above 0 are found; equal scores are ranked by
    ascending doc_id. Null and empty texts have no terms: such documents are
    never found, and such queries find nothing. Documents with a null doc_id
    count in the statistics but are not returned. A document row that is there
    twice counts twice in the statistics and is found once; rows that share a
    doc_id but not the text are ranked apart. Equal query rows are answered
    once, and queries that share an item_id by ``version``, a hash of their text.
    Other columns are ignored. Blocks hold about ``block_docs`` documents.
    """
    size, total = _corpus_size(docs)
    asked = materialize(term_counts(queries.select("item_id", "text").distinct(), "item_id"), "query-terms")
    wanted = materialize(asked.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "query-vocabulary")
    counted = term_counts(docs, "doc_id").join(wanted, "term").select("doc_id", "version", "n_terms", "term_id", "times")
    postings = materialize(counted, "postings")
    share = F.col("holders") / F.lit(float(max(size, 1)))
    owner = F.size(F.filter(F.array(*map(F.lit, OWNER_SHARES[:-1])), lambda most: most < share))
    weights = materialize(
        postings.groupBy("term_id").agg(F.count("*").alias("holders"))
        .select("term_id", term_weight(size, F.col("holders")).alias("weight"), owner.alias("owner")),
        "term-weights",
    )
    blocks = -(-size // block_docs)
    length = F.lit(25) + F.expr(f"(75 * n_terms * {size}L) div {max(total, 1)}L")
    worth = postings.join(weights.where("weight > 0"), "term_id").withColumn("length", length).where("doc_id is not null").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(blocks, 1)).cast("long")).alias("block"), "owner", "term_id", "doc_id", "version",
        (F.col("weight") * F.expr("(1000000000L * times) div (1000 * times + 8 * length)")).alias("points"),
    )
    terms = asked.join(wanted, "term").groupBy("item_id", "version").agg(F.collect_list(F.struct("term_id", "times")).alias("terms"))
    none = F.array().cast("array<long>")
    bundles = terms.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))).alias("block"), "item_id", "version",
        F.col("terms.term_id").alias("terms"), F.col("terms.times").alias("repeats"), none.alias("docs"), none.alias("texts"), none.alias("scores"),
    )
    for stage in range(len(OWNER_SHARES)):
        keep = k if stage == len(OWNER_SHARES) - 1 else None
        owned = worth.where(F.col("owner") == stage).drop("owner")
        bundles = bundles.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(_owner_stage(keep), BUNDLE)
    hits = bundles.select("item_id", "version", F.inline(F.arrays_zip(F.col("docs").alias("doc_id"), F.col("scores").alias("score"))))
    rank = F.row_number().over(Window.partitionBy("item_id", "version").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "version", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")
