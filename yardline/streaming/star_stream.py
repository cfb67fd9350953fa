"""Load arriving play-file batches into the star continuously.

Each micro-batch of cleaned plays is merged into the star with
``append_batch``: new dimension members and fact rows get keys after the
current maxima, existing keys never move. The batch log of loaded row ids
makes a replayed micro-batch (after a failure between the load and the
checkpoint commit) append nothing, so the load is effectively exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardline.plans.jobs import append_batch
from yardline.plans.schema import FLAT_SCHEMA
from yardline.sources.csv import READ_OPTIONS
from yardline.sources.targets import FolderTarget, JdbcTarget


def play_file_stream(spark: SparkSession, source_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned play CSV files (row_id and 16 columns) as a stream, declared types."""
    reader = spark.readStream.schema(FLAT_SCHEMA).options(**READ_OPTIONS).option("multiLine", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(source_dir)


def start_star_stream(
    spark: SparkSession,
    source_dir: str,
    target: FolderTarget | JdbcTarget,
    checkpoint_dir: str,
    *,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending play-file batches from ``source_dir`` into the star in ``target``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        append_batch(target, batch)

    stream = play_file_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
