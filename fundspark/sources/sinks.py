"""Output writers. Each overwrites only its own previous output."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap their size.
_CSV_ROWS_PER_FILE = 1_000_000

# With a null marker that never occurs, unquoted empty fields read as null and quoted ones as "".
_UNUSED_NULL_MARKER = "\0null\0"

# Faster than the default level, at the cost of somewhat larger files.
_GZIP_LEVEL = {"zlib.compress.level": "FOUR"}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32


def save_csv(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Write RFC 4180 CSV with a header to `<folder>/<name>` and read it back losslessly."""
    path = f"{folder}/{name}"
    writer = rows.write.options(
        **_CSV_OPTIONS, **_GZIP_LEVEL, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite", compression=compression)
    return read_saved_csv(rows.sparkSession, path, rows.schema)


def read_saved_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `save_csv` output, preserving whitespace, line breaks and empty strings."""
    has_strings = any(isinstance(column.dataType, StringType) for column in schema)
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=_UNUSED_NULL_MARKER, multiLine=has_strings
    )
    return reader.csv(path, schema=schema)


def save_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a Parquet table to `<folder>/<name>` and read it back."""
    path = f"{folder}/{name}"
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit.

    Otherwise Spark sorts each task's rows by partition before writing, which can spill to disk.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def set_aside(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Quarantine rejected rows in `<folder>/refused/<name>` and log the row count."""
    rejected = save_table(rows, f"{folder}/refused", name)
    if log.isEnabledFor(logging.INFO):
        log.info("%d rows set aside in %s/refused/%s", rejected.count(), folder, name)
    return rejected


def record_metrics(metrics: DataFrame, folder: str, name: str) -> None:
    """Write a single row of run metrics as CSV to `<folder>/<name>` and log it."""
    saved = save_csv(metrics, folder, name)
    if log.isEnabledFor(logging.INFO):
        log.info("%s/%s: %s", folder, name, saved.first().asDict())
