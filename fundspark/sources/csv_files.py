"""Strict reader for raw CSV files with headers that tracks each row's file and record number.

Spark's reader treats the rest of a file after an unclosed quote as one field, and truncates records
with more fields than the header. Both silently lose data, so such a file fails the whole read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from fundspark.functions.parsing import to_day, to_number, to_whole_number
from fundspark.operators.joins import lookup_join, with_group_aggregates
from fundspark.operators.ordering import (
    with_running_aggregates,
    assign_range_blocks,
    sum_before,
)
from fundspark.operators.rows import evaluate_once, named
from fundspark.sources.csv_text import field_count, has_unclosed_quote
from fundspark.sources.folders import materialize
from fundspark.sources.schemas import NULL_STRINGS, SEQUENCE_COLUMN, Dataset

# Columns holding a row's source file and its 1-based record number in that file.
FILE, RECORD = "_file", "_record"

_PARSERS = {
    "bigint": to_whole_number,
    "int": to_whole_number,
    "double": to_number,
    "date": to_day,
}
_CORRUPT_RECORD_COLUMN = "_ragged"


class UnreadableFileError(ValueError):
    """A raw CSV file has no header, leaves a quote open or has a record longer than its header."""


def _raise_if_unreadable(invalid_df: DataFrame, reason: str) -> None:
    if first_file := invalid_df.agg(F.min(FILE)).first()[0]:
        raise UnreadableFileError(f"{first_file} {reason}")


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's file path, its `_split` offset and a `_row` ID that increases in a split."""
    return df.withColumns(
        {
            FILE: col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
            "_row": monotonically_increasing_id(),
        }
    )


def _check_quotes(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Raise if a file has an unclosed quote, and return whether any record is multiline.

    A line starts either inside or outside quotes. It preserves that state, toggles it, or resets it
    to a fixed value. A file's final state can therefore be derived from independent per-line checks.
    """
    lines_df = _with_file_position(spark.read.text(list(paths))).filter(
        col("value").contains('"')
    )
    transitions_df = evaluate_once(
        lines_df,
        opens=has_unclosed_quote(col("value")),
        stays_open=has_unclosed_quote(concat(lit('"'), "value")),
    )
    transitions_df = materialize(transitions_df.drop("value"))
    if transitions_df.filter("opens").isEmpty():
        return False

    line = struct("_split", "_row", "opens")
    last_reset = {"settled": F.max(when(col("opens") == col("stays_open"), line))}
    is_toggle = (
        col("opens") & ~col("stays_open") & coalesce(line > col("settled"), lit(True))
    )
    state_changes = count_if(is_toggle) + zeroifnull(F.max("settled.opens").cast("int"))
    by_file = with_group_aggregates(
        transitions_df, [FILE], last_reset, spread_by="_row"
    ).groupBy(FILE)
    unclosed_df = by_file.agg(state_changes.alias("changes")).filter("changes % 2 = 1")
    _raise_if_unreadable(unclosed_df, "leaves a quote open")
    return True


def _parse_field(header: str, headers: list[str], dataset: Dataset) -> Column:
    alias = dataset.aliases.get(header, header)
    name = header if alias in headers else alias
    dtype = dataset.types.get(name, "string")
    raw_value = when(~named(header).isin(*NULL_STRINGS), named(header))
    return (
        _PARSERS[dtype](raw_value).try_cast(dtype) if dtype in _PARSERS else raw_value
    ).alias(name)


def _number_across_partitions(
    df: DataFrame, output_col: str, partition_col: str, row_col: str, *group_cols: str
) -> DataFrame:
    """Number rows from 1 across ordered partitions. `row_col` must be gapless in each partition."""
    key_cols = [*group_cols, partition_col]
    sizes_df = df.groupBy(*key_cols).agg(
        F.min(row_col).alias("_first"), count("*").alias("_size")
    )
    sizes_df, blocks = assign_range_blocks(materialize(sizes_df), key_cols)
    cumulative_df = with_running_aggregates(
        sizes_df, {"_before": sum_before("_size")}, [partition_col], group_cols, blocks
    )
    offsets_df = cumulative_df.select(
        *key_cols, (col("_before") + 1 - col("_first")).alias("_shift")
    )
    joined_df = lookup_join(df, offsets_df, key_cols, spread_by=row_col)
    return joined_df.withColumn(output_col, col(row_col) + col("_shift")).drop("_shift")


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset
) -> DataFrame:
    """Read files or folders into typed rows with `FILE` and `RECORD`. Short records are allowed.

    File splits depend on the available executors, so rows are materialized with their positions.
    Downstream steps read that copy instead of parsing the CSV again.
    """
    # A file can be split across tasks only if there are no multiline records.
    is_multiline = _check_quotes(spark, paths)
    # Disable `enforceSchema` so that Spark validates each header instead of reusing the first one.
    options = {
        "header": True,
        "escape": '"',
        "multiLine": is_multiline,
        "enforceSchema": False,
    }
    headers = spark.read.csv(list(paths), **options).columns
    if not headers:
        raise UnreadableFileError(f"{paths[0]} has no header")

    schema = StructType(
        [StructField(name, StringType()) for name in (*headers, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = spark.read.csv(
        list(paths), schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    )
    df = materialize(_with_file_position(raw_df))
    has_extra_fields = field_count(btrim(_CORRUPT_RECORD_COLUMN, lit("\r\n"))) > len(
        headers
    )
    _raise_if_unreadable(
        df.filter(has_extra_fields), "has a record longer than its header"
    )
    fields = (_parse_field(header, headers, dataset) for header in headers)
    return _number_across_partitions(df, RECORD, "_split", "_row", FILE).select(
        *fields, FILE, RECORD
    )


def with_source_sequence(df: DataFrame, dataset: Dataset, after: int = 0) -> DataFrame:
    """Drop `FILE` and `RECORD`, adding `src_seq` from `after + 1` if it is declared but missing."""
    data_cols = [named(name) for name in df.drop(FILE, RECORD).columns]
    if SEQUENCE_COLUMN not in dataset.types or SEQUENCE_COLUMN in df.columns:
        return df.select(*data_cols)
    numbered_df = _number_across_partitions(df, SEQUENCE_COLUMN, FILE, RECORD)
    return numbered_df.select(
        (col(SEQUENCE_COLUMN) + after).alias(SEQUENCE_COLUMN), *data_cols
    )
