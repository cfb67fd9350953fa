"""Clean raw play files continuously as they arrive.

Raw CSV files dropped into a folder are read as a stream with a declared
all-text schema (no inference, so a stream never stalls on a type guess),
parsed and filtered exactly like the batch cleaning, and appended to a
parquet sink. The checkpoint records which files each micro-batch read and
the file sink commits each batch atomically, so a restart resumes where the
last committed batch ended: no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardline.plans.clean import complete_rows, parse_raw_plays
from yardline.plans.schema import RAW_TEXT_SCHEMA
from yardline.sources.csv import READ_OPTIONS


def raw_stream(spark: SparkSession, source_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV files of ``source_dir`` as an unbounded frame of text columns."""
    reader = spark.readStream.schema(RAW_TEXT_SCHEMA).options(**READ_OPTIONS).option("multiLine", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(source_dir)
    return raw.withColumn("line_no", F.col("line_no").cast("bigint"))


def start_clean_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the cleaning stream; ``available_now`` processes what is there
    and stops (a scheduled, restartable run), otherwise it runs continuously."""
    clean = complete_rows(parse_raw_plays(raw_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)))
    writer = (
        clean.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
