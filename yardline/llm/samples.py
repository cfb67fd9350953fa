"""Helpers shared by the corpus operators: folds, bounded samples, word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def replace_each(text: Column, characters: str, by: str = "") -> Column:
    """Replace each of a few characters; far cheaper on long texts than a pattern or ``translate``."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def text_words(text: Column) -> Column:
    """The text's words in order."""
    return F.array_remove(F.split(replace_each(text, WHITE_SPACE[1:], " "), " ", -1), "")


def fold(key: str | Column, parts: int) -> Column:
    """The fold (0 to ``parts`` - 1) of a row: CRC-32 of its key as text."""
    column = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(parts)).cast("int")


def bounded_sample(rows: DataFrame, key: str, strata: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``strata``, the same on every run.

    Rows are picked by a hash of their key, each stratum at the share that its
    size calls for, so a stratum within the bound is taken whole. Only the two
    named columns are counted.
    """
    sizes = rows.groupBy(F.col(strata).alias("_stratum")).agg(F.count("*").alias("_size"))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        rows.join(sizes, F.col(strata) == F.col("_stratum"))
        .where(draw * F.col("_size") < per_stratum)
        .drop("_stratum", "_size")
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, label, text): about ``per_class`` texts of each value of ``label``.

    The sample is drawn from the labels alone, so its size is bounded before it
    meets the documents, and no text is shuffled. Null labels and texts don't count.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    chosen = bounded_sample(known, "doc_id", label, per_class)
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
