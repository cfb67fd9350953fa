"""Delimited-file sources and sinks.

Files are RFC-4180 style: a header line, ``"`` as quote and as its own
escape, and no trimming of leading or trailing spaces (Spark's writer trims
by default). Null and empty text stay apart: a null is written as an empty
unquoted field, an empty string as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Never occurs in data: makes the reader keep a quoted "" as an empty string
# while an unquoted empty field still reads as null.
_NULL_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    # A file with quoted newlines can't be split, so no file may grow too large for one task.
    "maxRecordsPerFile": "1000000",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
    "enforceSchema": "false",  # a header that doesn't name the declared columns in order is an error
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with a header.

    With ``schema`` the declared types are used and no inference pass runs;
    without it types are inferred, which costs one extra scan of the input.
    ``multiline`` allows newlines inside quoted fields, at the price of one
    task per file; turn it off for large files without such newlines.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str], *, multiline: bool = True) -> DataFrame:
    """Read a CSV with every column as text, so no value is lost to inference."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return read_csv(spark, path, schema, multiline=multiline)


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header and no index column, keeping spaces."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_in_file_order(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    key: str = "row_id",
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV and number its rows 1..n in file order (files by name, then
    position inside each file), for files that carry no row identity.

    The position comes from the scan itself: the file's path, the split's
    start offset and an increasing id assigned while the split is read. The
    numbering then runs distributed, so no task ever holds the whole file."""
    from pyspark.sql import functions as F

    from yardline.operators.keys import number_rows

    df = read_csv(spark, path, schema, multiline=multiline)
    columns = df.columns
    tagged = df.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seen"),
    )
    numbered = number_rows(tagged, ["_file", "_block", "_seen"], key, label="file-order")
    return numbered.df.select(key, *columns)
