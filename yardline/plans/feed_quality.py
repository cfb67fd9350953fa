"""Quality of the raw feed's delivery order: repeated and late lines.

A feed that re-sends a line under a new line number double-counts a play;
a play dated before lines already delivered arrived late. Both are found by
scanning the feed in line order, distributed (see ``operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.ordered import max_before, with_previous
from yardline.plans.schema import RAW_COLUMNS
from yardline.sources.tables import read_table

_CONTENT = [c for c in RAW_COLUMNS if c != "line_no"]
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Lines whose every field (all but the line number) equals the previous
    line's, null equal to null: (row_id, previous_row_id).

    Lines are compared by a digest of their fields, so no text is shuffled."""
    content = F.unhex(F.sha2(F.to_json(F.struct(*_CONTENT)), 256)).alias("content")
    paired = with_previous(raw.select("line_no", content), "line_no", ["content"])
    return paired.where(F.col("content") == F.col("prev_content")).select(
        F.col("line_no").cast("bigint").alias("row_id"), F.col("prev_line_no").cast("bigint").alias("previous_row_id")
    )


def late_lines(raw: DataFrame) -> DataFrame:
    """Lines dated before the latest date of all earlier lines: (row_id,
    game_date, latest_before). Dates are 'YYYY-MM-DD' text, which sorts in
    time order; other values count as missing."""
    dated = raw.select("line_no", F.when(F.col("game_date").rlike(DATE_PATTERN), F.col("game_date")).alias("game_date"))
    scanned = max_before(dated, "line_no", F.col("game_date"), "latest_before")
    return scanned.where(F.col("game_date") < F.col("latest_before")).select(
        F.col("line_no").cast("bigint").alias("row_id"), "game_date", "latest_before"
    )


def repeated_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent lines of the raw feed in ``folder``."""
    return repeated_lines(read_table(spark, folder, "raw_plays"))


def late_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivered lines of the raw feed in ``folder``."""
    return late_lines(read_table(spark, folder, "raw_plays"))
