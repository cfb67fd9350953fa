"""Drop lines that stand on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.lines import common_lines, line_keys, text_lines
from yardline.sources.tables import read_table
from yardline.workspace import materialize


def drop_boilerplate(docs: DataFrame, ratio: float = 0.05, least_pages: int = 5, merge_copies: bool = True) -> DataFrame:
    """``docs`` (text, source, ...) with boilerplate lines cut from ``text``, and how many were cut.

    A line is boilerplate if it stands on more than ``ratio`` of the pages of its
    host (``source``) and on ``least_pages`` or more. With ``merge_copies``, equal
    texts of a host count as one page, so that exact copies don't empty each
    other before one of them is chosen; without, every row is a page, and a
    notice that a site repeats word for word is cut. Lines are compared without
    regard to case and white space; blank lines stay. The result has every row
    and column of ``docs`` plus ``dropped_lines`` (long). Null texts stay null;
    null sources form a host of their own; repeated rows are each cleaned.
    """
    keys = F.filter(line_keys("text"), lambda key: key.isNotNull())
    pages = docs.select(F.col("source").alias("host"), F.xxhash64("text").alias("page"), keys.alias("keys"))
    if merge_copies:
        pages = pages.groupBy("host", "page").agg(F.first("keys").alias("keys"))
    common = materialize(common_lines(pages, least_pages, ratio), "boilerplate")
    whole = docs.select(F.struct("*").alias("doc"), F.col("source").alias("page_host"))
    marked = whole.join(common, F.col("page_host").eqNullSafe(F.col("host")), "left").select(
        "doc", "common", text_lines("doc.text").alias("lines"), line_keys("doc.text").alias("keys")
    )
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.array_contains("common", F.col("keys")[i]), F.lit(False)))
    cleaned = marked.select("doc", "lines", kept.alias("kept"))
    dropped = (F.size("lines") - F.size("kept")).cast("long")
    text = F.when(dropped == 0, F.col("doc")["text"]).otherwise(F.array_join("kept", "\n"))
    columns = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return cleaned.select(*columns, dropped.alias("dropped_lines"))


def site_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines on too many of all its source's documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, merge_copies=False)
