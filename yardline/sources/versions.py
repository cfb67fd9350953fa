"""A folder of tables whose changes appear all at once.

Writes go to new files that no reader looks at. Publishing adds one row to a
small table of versions, which names the files of every table; readers take
the latest. A load that stops before that leaves the last version as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.plans.schema import TableSpec


class VersionedTarget:
    """Tables under ``root`` with the verbs of the other load targets.

    Writes outside ``publishing`` are published one by one, also if threads of
    one job make them at the same time. One job writes at a time; any number read. Files of earlier versions stay until they are removed
    by whoever keeps the folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: dict[str, list[str]] | None = None
        self._alone = Lock()  # held while a write is published by itself

    def _published(self) -> tuple[int, dict[str, list[str]]]:
        """The latest version's number, and the folders that hold each table."""
        try:
            versions = self.spark.read.schema("version long, tables map<string,array<string>>").parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return 0, {}
            raise
        last = versions.agg(F.max_by(F.struct("version", "tables"), "version")).first()[0]
        return (last["version"], last["tables"]) if last else (0, {})

    def _tables(self) -> dict[str, list[str]]:
        return self._published()[1] if self._staged is None else self._staged

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Publish all writes of the block together, or none if it fails.
        Inside the block this target reads what it has written."""
        version, tables = self._published()
        self._staged = dict(tables)
        try:
            yield
            row = self.spark.createDataFrame([(version + 1, self._staged)], "version long, tables map<string,array<string>>")
            row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")  # a single file appears whole or not at all
        finally:
            self._staged = None

    def exists(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self._tables()[name])

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        with self._alone:
            if self._staged is None:
                with self.publishing():
                    self._stage(df, name, mode)
                return
        self._stage(df, name, mode)

    def _stage(self, df: DataFrame, name: str, mode: str) -> None:
        path = f"{self.root}/data/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self._staged[name] = [path] if mode == "overwrite" else [*self._staged.get(name, []), path]

    def create_if_missing(self, name: str, schema: StructType, keys: TableSpec | None = None) -> bool:
        """Create an empty table with ``schema`` unless one exists; True if created.
        Files can't declare keys."""
        if self.exists(name):
            return False
        self.write(self.spark.createDataFrame([], schema), name)
        return True
