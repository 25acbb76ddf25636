"""Parser for landed CSV files stored one per row, with the full contents in `file_text`.

Spark's CSV reader needs one schema for all files and can't parse a column with multiple records.
Here each file has its own header and may be malformed independently, so records and fields are
extracted with regexes. Possessive quantifiers keep matching linear and avoid stack growth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    concat,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from fundspark.operators.rows import evaluate_once, repartition_if_small
from fundspark.sources.schemas import NULL_STRINGS

_QUOTED = r'"(?:[^"]++|"")*+"'
_QUOTED_PARTS = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote is special only at the start of a field.
_FIELD = rf'(?:{_QUOTED}|(?!")){_PLAIN}'
_LINE_END = r"(?:\r?\n|\z)"
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+){_LINE_END}"
_ALL_QUOTES_CLOSED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_BYTE_ORDER_MARK = "\\A\ufeff"


def _split_raw_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD}),")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the CSV text ends inside a quoted field."""
    return ~text.rlike(_ALL_QUOTES_CLOSED)


def field_count(record: Column) -> Column:
    """Return the number of fields in a record."""
    return size(_split_raw_fields(record))


def parse_record_fields(record: Column, num_fields: Column) -> Column:
    """Parse `num_fields` unquoted fields. Missing values and absent trailing fields are null."""
    fields = transform(_split_raw_fields(record), _unquote)
    values = transform(fields, lambda text: when(~text.isin(*NULL_STRINGS), text))
    return F.slice(
        concat(values, array_repeat(lit(None).cast("string"), num_fields)),
        1,
        num_fields,
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace `file_text` with the file's `header`, its raw `records` and any error in `problem`.

    A file that fails validation has a null header and null records. Empty lines are skipped. A
    record may have fewer fields than the header, but not more.
    """
    text, lines = col("file_text"), col("_lines")
    split_df = evaluate_once(
        repartition_if_small(files_df).withColumn(
            "file_text", regexp_replace(text, _BYTE_ORDER_MARK, "")
        ),
        _lines=regexp_extract_all(text, lit(_RECORD)),
        _open=has_unclosed_quote(text),
    )
    header = _split_raw_fields(get(lines, 0))
    max_field_count = array_max(transform(lines, field_count))
    validated_df = evaluate_once(
        split_df,
        problem=when(lines.isNull(), "no content")
        .when(col("_open"), "quote left open")
        .when(size(lines) == 0, "no header")
        .when(max_field_count > size(header), "record longer than header"),
    )
    is_readable = col("problem").isNull()
    return validated_df.withColumns(
        {
            "header": when(is_readable, transform(header, _unquote)),
            "records": when(is_readable, F.slice(lines, 2, size(lines))),
        }
    ).drop("file_text", "_lines", "_open")


def explode_records(parsed_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode parsed files into one row per record, with a 1-based `record_no` and its `fields`.

    `fields` has the same length as the header; missing values and absent trailing fields are null.
    With `keep_empty_files`, a file without records produces one row with a null `record_no`.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    records_df = parsed_df.select(
        "*", explode("records").alias("_index", "_record")
    ).drop("records")
    numbered_df = records_df.withColumn("record_no", col("_index").cast("bigint") + 1)
    fields = parse_record_fields(col("_record"), size("header"))
    return evaluate_once(numbered_df, fields=fields).drop("_index", "_record")
