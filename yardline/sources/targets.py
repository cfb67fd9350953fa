"""Load targets: a folder of parquet tables, or a JDBC database.

Both offer the same few verbs the jobs need (exists, read, write with a
mode, create-if-missing), so a job can load a local warehouse folder in a
test and a production database in a deployment without changing.
"""

from __future__ import annotations

from py4j.java_gateway import is_instance_of
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from yardline.plans.schema import TableSpec

#: SQL states of a missing table: PostgreSQL, MySQL and H2, Derby.
MISSING_TABLE_STATES = {"42P01", "42S02", "42X05"}


def _sql_states(spark: SparkSession, error: Exception) -> set[str]:
    """The SQL states that a failed database call and its causes carry."""
    cause = getattr(error, "_origin", None) or getattr(error, "java_exception", None)
    states = set()
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states


class FolderTarget:
    """Each table is a parquet folder ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        df.write.mode(mode).parquet(self.path(name))

    def create_if_missing(self, name: str, schema: StructType, keys: TableSpec | None = None) -> bool:
        """Create an empty table with ``schema`` unless one exists; True if created.
        Files can't declare keys."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
        return True


class JdbcTarget:
    """Tables of a JDBC database. ``properties`` holds user, password, driver.

    Reads of large tables are split into parallel ranges of a numeric key;
    writes go out in batches from every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        *,
        batch_size: int = 10_000,
        fetch_size: int = 10_000,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batch_size = batch_size
        self.fetch_size = fetch_size

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url).option("fetchsize", str(self.fetch_size))
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` in the database and return its result as a frame."""
        return self._reader().option("query", sql).load()

    def exists(self, name: str) -> bool:
        try:
            self.query(f'SELECT * FROM {name} WHERE 1 = 0').schema
            return True
        except Exception as error:
            if _sql_states(self.spark, error) & MISSING_TABLE_STATES:
                return False
            raise

    def read(self, name: str, *, key: str | None = None, partitions: int = 1) -> DataFrame:
        """Read a table whole; with ``key`` and ``partitions`` > 1 the read is
        split into that many parallel ranges of about equally many rows.

        Keys may be uneven, so the ranges end at the key's quantiles. Those come
        from a first read of the key alone, in ranges of equal width."""
        whole = self._reader().option("dbtable", name)
        if key is None or partitions <= 1:
            return whole.load()
        lo, hi = self.query(f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {name}').first()
        if lo is None:
            return whole.load()
        keys = (
            self._reader().option("dbtable", f'(SELECT "{key}" FROM {name}) keys_only').option("partitionColumn", key)
            .option("lowerBound", str(int(lo))).option("upperBound", str(int(hi) + 1)).option("numPartitions", str(partitions)).load()
        )
        shares = [i / partitions for i in range(1, partitions)]
        ends = sorted(set(keys.agg(F.percentile_approx(key, shares, 100 * partitions)).first()[0]))
        ranges = [f'"{key}" > {a} AND "{key}" <= {b}' for a, b in zip(ends, ends[1:], strict=False)]
        predicates = [f'"{key}" <= {ends[0]} OR "{key}" IS NULL', *ranges, f'"{key}" > {ends[-1]}']
        return self.spark.read.jdbc(self.url, name, predicates=predicates, properties=self.properties | {"fetchsize": str(self.fetch_size)})

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows, such as a change of a table's definition."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        w = df.write.format("jdbc").mode(mode).option("url", self.url).option("dbtable", name)
        w = w.option("batchsize", str(self.batch_size))
        for k, v in self.properties.items():
            w = w.option(k, v)
        w.save()

    def create_if_missing(self, name: str, schema: StructType, keys: TableSpec | None = None) -> bool:
        """Create an empty table unless one exists; True if created. With ``keys``
        it declares their primary key and foreign keys; parents must exist."""
        if self.exists(name):
            return False
        if keys:
            schema = StructType([StructField(f.name, f.dataType, f.name != keys.primary_key) for f in schema])
        self.write(self.spark.createDataFrame([], schema), name, mode="ignore")
        if keys:
            self.execute(f'ALTER TABLE {name} ADD PRIMARY KEY ("{keys.primary_key}")')
            for column, parent in keys.foreign_keys:
                self.execute(f'ALTER TABLE {name} ADD FOREIGN KEY ("{column}") REFERENCES {parent}')
        return True


class CatalogTarget:
    """Tables of the session catalog, stored as parquet under ``location``.

    ``buckets`` maps a table name to (bucket count, column): such a table is
    written bucketed and sorted by that column, so later joins and
    aggregations on it read co-located data without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        database: str = "default",
        buckets: dict[str, tuple[int, str]] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self.buckets = buckets or {}

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        if mode == "append" and self.exists(name):
            # An existing table keeps its own layout (including buckets).
            df.write.insertInto(self.qualified(name))
            return
        w = df.write.mode(mode).format("parquet").option("path", f"{self.location}/{name}")
        if name in self.buckets:
            n, column = self.buckets[name]
            w = w.bucketBy(n, column).sortBy(column)
        w.saveAsTable(self.qualified(name))

    def create_if_missing(self, name: str, schema: StructType, keys: TableSpec | None = None) -> bool:
        """As for a folder; catalog tables of files can't declare keys either."""
        if self.exists(name):
            return False
        self.write(self.spark.createDataFrame([], schema), name, mode="ignore")
        return True
