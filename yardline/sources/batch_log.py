"""A log of the batches appended to a table, so that none is appended twice.

A batch's row ids and the range of keys it will take are logged before its rows
are written, and its end after them. A crash in between is recognised by the
next append, which finds the key range complete, empty or torn.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "batch string, first_key bigint, last_key bigint, state string"


class LoadRefused(RuntimeError):
    """Raised before any write when loading would break keys or constraints."""


class BatchLog:
    """The batches appended to ``table``, whose gap-free key is ``key``.

    Three tables lie beside it: ``<prefix>_rows_loaded`` (row_id, batch),
    ``<prefix>_starts`` (batch, first_key, last_key) and ``<prefix>_commits``."""

    def __init__(self, target, table: str, key: str, prefix: str = "batch"):
        self.target, self.table, self.key = target, table, key
        self.rows, self.starts, self.commits = f"{prefix}_rows_loaded", f"{prefix}_starts", f"{prefix}_commits"

    def _record(self, batch: str, first: int, last: int, state: str) -> None:
        row = self.target.spark.createDataFrame([(batch, first, last, state)], _COMMIT_SCHEMA)
        self.target.write(row, self.commits, mode="append")

    def settle(self) -> None:
        """Settle every batch whose rows were logged but never committed: if its
        whole key range is in the table, its append finished (commit it); if
        none of it is, nothing was kept (abort it, its keys are free again). A
        partly written range can't be finished or reused: refuse until it is
        removed. Call this before any append, so that no pending range is reused."""
        if not self.target.exists(self.starts):
            return
        pending = self.target.read(self.starts)
        if self.target.exists(self.commits):
            pending = pending.join(self.target.read(self.commits).select("batch"), "batch", "left_anti")
        table = self.target.read(self.table)
        for r in pending.collect():  # one row per unsettled batch, normally none
            present = table.where(F.col(self.key).between(r["first_key"], r["last_key"])).count()
            complete = present == r["last_key"] - r["first_key"] + 1
            if present and not complete:
                raise LoadRefused(
                    f"batch {r['batch']} was only partly written: delete the {present} rows of {self.table} with keys "
                    f"{r['first_key']} to {r['last_key']}, then append again"
                )
            self._record(r["batch"], r["first_key"], r["last_key"], "committed" if complete else "aborted")

    def unloaded(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` that no committed batch holds, spread over tasks
        even if the batch came in a single file.

        The range of row ids reaches the log's scan, so files outside it are
        skipped by their statistics."""
        lo, hi = batch.agg(F.min("row_id"), F.max("row_id")).first()
        batch = batch.repartition("row_id")
        if lo is None or not (self.target.exists(self.rows) and self.target.exists(self.commits)):
            return batch
        committed = self.target.read(self.commits).where(F.col("state") == "committed").select("batch")
        log = self.target.read(self.rows).where(F.col("row_id").between(lo, hi))
        return batch.join(log.join(committed, "batch", "left_semi"), "row_id", "left_anti")

    def last_key(self) -> int:
        """The largest key, from the commit records. The table itself is scanned
        once, on the first append, and its maximum kept as a base record."""
        if self.target.exists(self.commits):
            done = self.target.read(self.commits)
            if done.where(F.col("batch") == "base").limit(1).count():
                return int(done.where(F.col("state") == "committed").agg(F.max("last_key")).first()[0] or 0)
        base = int(self.target.read(self.table).agg(F.max(self.key)).first()[0] or 0)
        self._record("base", 0, base, "committed")
        return base

    def append(self, batch: DataFrame, rows: DataFrame, first: int, last: int) -> None:
        """Append ``rows`` (with keys ``first`` to ``last``), made of ``batch``."""
        name = uuid.uuid4().hex
        spark = self.target.spark
        self.target.write(batch.select("row_id", F.lit(name).alias("batch")).sortWithinPartitions("row_id"), self.rows, mode="append")
        self.target.write(spark.createDataFrame([(name, first, last)], "batch string, first_key bigint, last_key bigint"), self.starts, mode="append")
        self.target.write(rows, self.table, mode="append")
        self._record(name, first, last, "committed")
