"""Quality rules on words and on lines that recur across a host's documents.

A document fails the base rules if it has too few words or if most of its words
lie in three-word windows that it repeats. From the others, lines found in too
many documents of the same host are taken away; a document that is left with
too little is rejected as depleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.lines import common_lines, has_word, line_keys, text_lines
from yardline.llm.samples import replace_each, text_words
from yardline.sources.tables import read_table
from yardline.workspace import materialize

SYMBOLS = "#*$%&|<>"


def _windows(hashes: str) -> Column:
    """A hash of every three-word window, in order, from the words' hashes."""
    second, third = (F.slice(hashes, start, F.greatest(F.size(hashes) - 2, F.lit(0))) for start in (2, 3))
    pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), second, lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, third, lambda pair, c: F.xxhash64(pair, c))


def _repeated_words(windows: str, ranked: str) -> Column:
    """Words covered by windows that occur twice or more.

    ``ranked`` holds (window, position) in order, so repeats are neighbours.
    Of each repeated window, the words that the one before it doesn't cover count.
    """
    pairs = F.col(ranked)
    last = F.size(ranked) - 1
    twice = F.filter(
        pairs,
        lambda p, i: ((i > 0) & (pairs[i - 1]["window"] == p["window"]))
        | ((i < last) & (pairs[i + 1]["window"] == p["window"])),
    )
    places = F.sort_array(F.transform(twice, lambda p: p["position"]))
    none = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        places, none,
        lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document, with its lines' keys and lengths."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(text_lines("text"), has_word)
    return (
        docs.select(
            "doc_id", F.col("source").alias("host"), text.alias("text"),
            text_words(text).alias("words"), lines.alias("lines"),
            line_keys("text").alias("keys"),
        )
        .select(
            "doc_id", "host", F.size("words").alias("n_words"),
            F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            (F.length("text") - F.length(replace_each(F.col("text"), SYMBOLS))).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.filter("keys", lambda key: key.isNotNull()).alias("keys"), F.transform("lines", F.length).alias("lengths"),
        )
        .withColumn("windows", _windows("hashes"))
        .withColumn(
            "ranked",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("position")))),
            ),
        )
        .withColumn("n_repeat_words", F.coalesce(_repeated_words("windows", "ranked"), F.lit(0)))
        .drop("hashes", "windows", "ranked")
    )


def judge_documents(
    docs: DataFrame, ratio: float = 0.01, least_documents: int = 20, least_left: float = 0.3,
    least_words: int = 50, most_repeated: int = 50,
) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text, source, ...).

    Lines found in more than ``ratio`` of the documents of a host, and in
    ``least_documents`` or more, are taken away; a document keeping less than
    ``least_left`` of its characters is depleted. Every row counts, equal texts
    too. Null texts have no words and fail the base rules;
    null sources form a host of their own; null and repeated doc_ids are judged
    row by row; other columns are ignored.
    """
    measured = materialize(measure(docs), "line-rules")
    common = materialize(common_lines(measured.select("host", "keys"), least_documents, ratio), "common-lines")
    joined = measured.join(common.withColumnRenamed("host", "line_host"), F.col("host").eqNullSafe(F.col("line_host")), "left")
    total = F.aggregate("lengths", F.lit(0), lambda a, b: a + b)
    left = F.aggregate(
        F.zip_with("keys", "lengths", lambda key, size: F.when(~F.coalesce(F.array_contains("common", key), F.lit(False)), size).otherwise(0)),
        F.lit(0), lambda a, b: a + b,
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    share = F.when(total > 0, left / total).otherwise(0.0)
    return joined.select("doc_id", *counts, failed.alias("base_failed"), share.alias("share_left")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("share_left") >= least_left)
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, folder, "documents"))
