"""Shared scratch space for materialized intermediates.

Intermediate results that must not be recomputed (range-partitioned data
whose bounds come from sampling, dimensions reused by the fact) are written
as parquet under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a cluster, so a lost executor never takes a
materialized result with it, and the written table cuts the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running yardline jobs"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/yardline/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet in shared storage and read it back.

    The returned frame's lineage starts at the written files, so later actions
    never recompute (and never re-sample) the plan that produced it.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
