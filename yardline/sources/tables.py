"""Named source tables stored as parquet files in one folder.

A folder holds one ``<name>.parquet`` per table. Reads are lazy; Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yardline.plans.schema import DB_TABLES, NORMALIZED


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """The operational database's seven tables and the optional play file.

    ``db`` maps normalized table names (season, game, ...) to frames with the
    declared layout; ``csv_plays`` is None when the play file is absent.
    """

    db: dict[str, DataFrame]
    csv_plays: DataFrame | None

    def table(self, name: str) -> DataFrame:
        return self.db[name]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a normalized table's declared columns with their declared types."""
    spec = NORMALIZED[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_db_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven ``db_*`` tables of a folder, keyed by their normalized names."""
    return {name: conform(read_table(spark, folder, file), name) for name, file in DB_TABLES.items()}


def read_sources(spark: SparkSession, folder: str, *, with_csv: bool = True) -> Sources:
    """All sources of a folder: the ``db_*`` tables and ``csv_plays``."""
    csv = read_table(spark, folder, "csv_plays") if with_csv else None
    return Sources(read_db_folder(spark, folder), csv)
