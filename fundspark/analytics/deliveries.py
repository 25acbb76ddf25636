"""Profiling and parsing of CSV files delivered by upstream sources."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from fundspark.analytics.cleaning import TRANSACTION_COLUMNS, clean_transactions
from fundspark.functions.parsing import to_day, to_number, to_whole_number
from fundspark.operators.rows import (
    alias_columns,
    evaluate_once,
    last_per_key,
    union_all,
)
from fundspark.sources.csv_text import explode_records, parse_files, parse_record_fields
from fundspark.sources.schemas import DATASETS

EXPECTED_FILES = tuple(dataset.file_name for dataset in DATASETS.values())

# Regex that identifies date columns by name.
DATE_COLUMN_PATTERN = "date|dt"


def _profile_files(files: DataFrame) -> DataFrame:
    file_keys = ["file_id", "delivery_id", "file_name", "column_count"]
    records = explode_records(parse_files(files), keep_empty_files=True).withColumns(
        {
            "column_count": array_size("header"),
            "nulls": array_size(F.filter("fields", lambda field: field.isNull())),
        }
    )
    distinct_records = records.groupBy(*file_keys, "fields", "nulls").agg(
        count("record_no").alias("copies")
    )
    is_readable = col("column_count").isNotNull()
    copies = col("copies")
    return distinct_records.groupBy(*file_keys).agg(
        when(is_readable, "available").otherwise("unreadable").alias("status"),
        when(is_readable, F.sum(copies)).alias("row_count"),
        when(is_readable, zeroifnull(F.sum(copies * col("nulls")))).alias("null_cells"),
        when(is_readable, F.sum(copies) - count_if(copies > 0)).alias("duplicate_rows"),
    )


def build_delivery_catalog(
    raw_files: DataFrame, expected_files: Sequence[str] = EXPECTED_FILES
) -> DataFrame:
    """Report each delivery's expected files as missing, unreadable, or available with a profile.

    If a delivery contains duplicate file names, the latest file is used.
    """
    dedup_keys = ["delivery_id", "file_name"]
    profiles = _profile_files(raw_files.filter(col("file_name").isin(*expected_files)))
    placeholders = (
        raw_files.select("delivery_id").distinct().withColumn("status", lit("missing"))
    )
    placeholders = placeholders.withColumn(
        "file_name", explode(lit(list(expected_files)))
    )
    # Placeholders have a null file id, which sorts first in a struct, so real files take priority.
    candidates = union_all(profiles, placeholders).withColumn(
        "landing", struct("file_id")
    )
    return last_per_key(candidates, dedup_keys, "landing").select(
        *dedup_keys,
        "status",
        "row_count",
        "column_count",
        "null_cells",
        "duplicate_rows",
    )


def profile_date_columns(raw_files: DataFrame) -> DataFrame:
    """Profile the columns with date-like names in each readable file.

    Reports whether all non-null values parse as dates and, if so, the date range.
    """
    header_columns = transform(
        "header",
        lambda name, index: struct(
            (index + 1).alias("column_position"), name.alias("column_name")
        ),
    )
    candidates = F.filter(
        header_columns,
        lambda column: lower(column["column_name"]).rlike(DATE_COLUMN_PATTERN),
    )
    files = evaluate_once(parse_files(raw_files), candidates=candidates)
    records = explode_records(
        files.filter(size("candidates") > 0), keep_empty_files=True
    )
    value = get("fields", col("column_position") - 1)
    cells = records.select("file_id", "fields", inline("candidates")).withColumns(
        {"value": value, "day": to_day(value)}
    )
    bad_count = count("value") - count("day")
    return cells.groupBy("file_id", "column_position", "column_name").agg(
        count("value").alias("value_count"),
        bad_count.alias("bad_count"),
        (bad_count == 0).alias("converted"),
        when(bad_count == 0, F.min("day")).alias("min_date"),
        when(bad_count == 0, F.max("day")).alias("max_date"),
    )


def parse_file_fields(raw_files: DataFrame) -> DataFrame:
    """Explode readable files into one row per field, with a `date_value` or `text_value`.

    Date columns are those that `profile_date_columns` marks as converted. Types are inferred
    within each file's own row, so no shuffle is needed.
    """

    def is_date_column(name: Column, index: Column) -> Column:
        def is_null_or_date(fields: Column) -> Column:
            return fields[index].isNull() | to_day(fields[index]).isNotNull()

        return lower(name).rlike(DATE_COLUMN_PATTERN) & forall("table", is_null_or_date)

    table = transform(
        "records", lambda record: parse_record_fields(record, size("header"))
    )
    files = evaluate_once(parse_files(raw_files), table=table)
    typed_files = evaluate_once(files, converted=transform("header", is_date_column))
    records = typed_files.select("*", posexplode("table").alias("record", "fields"))
    fields = records.select("*", posexplode("fields").alias("column", "field"))
    is_date = get("converted", "column")
    return fields.select(
        "file_id",
        (col("record").cast("bigint") + 1).alias("record_no"),
        (col("column") + 1).alias("column_position"),
        get("header", "column").alias("column_name"),
        when(is_date, "date").otherwise("string").alias("data_type"),
        when(is_date, to_day("field")).alias("date_value"),
        when(~is_date, col("field")).alias("text_value"),
    )


def file_as_table(raw_files: DataFrame, file_id: int) -> DataFrame:
    """Read one file as string columns named by its header. Raises ValueError if unreadable."""
    parsed_file = parse_files(raw_files.filter(col("file_id") == file_id))
    header, error = parsed_file.select("header", "problem").first() or (
        None,
        "no such file",
    )
    if error:
        raise ValueError(f"File {file_id} can't be read: {error}")
    columns = (col("fields")[index].alias(name) for index, name in enumerate(header))
    return explode_records(parsed_file).select(*columns)


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Convert each string column with a date-like name to dates if all non-null values parse."""
    # Headers may contain duplicate names, so temporarily rename the columns by position.
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    date_exprs = {
        str(position): to_day(str(position))
        for position, (name, dtype) in enumerate(df.dtypes)
        if dtype == "string" and re.search(DATE_COLUMN_PATTERN, name.lower())
    }
    if not date_exprs:
        return df
    failures = positional_df.agg(
        *(count(column) - count(expr) for column, expr in date_exprs.items())
    )
    converted = {
        column: date_exprs[column]
        for column, failed in zip(date_exprs, failures.first())
        if not failed
    }
    return positional_df.withColumns(converted).toDF(*df.columns)


def _get_field(name: str) -> Column:
    """Return the field for the first header column matching `name`, or null if there is none."""
    return get("fields", (array_position("header", name) - 1).cast("int"))


def parse_delivered_transactions(parsed_files: DataFrame) -> DataFrame:
    """Extract valid transactions from parsed ledger files, resolving columns by name."""
    raw_transactions = explode_records(parsed_files).select(
        "file_id",
        "record_no",
        *alias_columns({name: _get_field(name) for name in TRANSACTION_COLUMNS}),
    )
    typed_transactions = evaluate_once(
        raw_transactions,
        amfi_code=to_whole_number("amfi_code"),
        annual_income_lakh=to_number("annual_income_lakh"),
    )
    return clean_transactions(typed_transactions)
