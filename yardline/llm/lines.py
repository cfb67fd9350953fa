"""Lines of texts and how often they occur on a site, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.samples import WORD, replace_each
from yardline.workspace import materialize


def text_lines(text: str) -> Column:
    """The text's lines; a null text has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keys(text: str) -> Column:
    """A hash of each line without regard to case and outer white space; null for a line without a word."""
    plain = F.lower(replace_each(F.coalesce(F.col(text), F.lit("")), "\t\x0b\f\r", " "))
    return F.transform(F.split(plain, "\n", -1), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def has_word(line: Column) -> Column:
    return F.rlike(line, F.lit(WORD))


def common_lines(pages: DataFrame, least_pages: int, ratio: float) -> DataFrame:
    """(host, common): the keys of lines on more than ``ratio`` of a host's pages.

    ``pages`` holds (host, keys), the keys of a page's lines; every row counts as
    a page. A line must also be on ``least_pages`` pages or more. At most (mean lines per page) / ``ratio`` lines of a host can
    qualify, so a host's list stays short however many pages it has.
    """
    keyed = pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("keys"))).alias("key"))
    counts = materialize(
        keyed.groupBy("host", "key").agg(F.count("*").alias("pages"))
        .where(F.col("key").isNull() | (F.col("pages") >= least_pages)),
        "line-counts",
    )
    # The null key stands on every page once, so its count is the host's page total.
    totals = counts.where("key is null").select(F.col("host").alias("total_host"), F.col("pages").alias("total"))
    frequent = counts.where("key is not null").join(totals, F.col("host").eqNullSafe(F.col("total_host")))
    return frequent.where(F.col("pages") > ratio * F.col("total")).groupBy("host").agg(F.collect_list("key").alias("common"))
