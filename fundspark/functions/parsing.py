"""Strict string parsing: malformed dates and numbers become null.

Spark's casts alone are too lenient (`2024-1-5`, `12d` and `NaN` all pass), so each cast is guarded
by a regex. Every job parses every row and the regex costs more than the cast, so a fast path skips
it for common formats on which the cast is already strict.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    locate,
    nullif,
    octet_length,
    regexp_replace,
    trim,
    when,
)

_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
_DAY_FIRST_DATE_PATTERN = r"^ *(\d\d)-(\d\d)-(?!0000)(\d{4}) *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def _as_string(value: Column | str) -> Column:
    return as_column(value).cast("string")


def _has_digit_boundaries(text: Column) -> Column:
    """Check that the text starts with 1-9 and ends with a digit (no padding, prefix or suffix)."""
    return (text >= "1") & (text < ":") & lit("0123456789").contains(text.substr(-1, 1))


def to_day(value: Column | str) -> Column:
    """Parse a valid `yyyy-MM-dd` date, ignoring surrounding spaces."""
    text = _as_string(value)
    has_iso_separators = (locate("-", text) == 5) & (locate("-", text, 6) == 8)
    use_fast_path = (
        (octet_length(text) == 10) & has_iso_separators & _has_digit_boundaries(text)
    )
    return when(use_fast_path | text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_first_to_day(value: Column | str) -> Column:
    """Parse a valid `dd-MM-yyyy` date, ignoring surrounding spaces."""
    text = _as_string(value)
    iso_text = regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_text.try_cast("date"))


def to_month(value: Column | str) -> Column:
    """Parse a valid `yyyy-MM` month to its first day, ignoring surrounding spaces."""
    return to_day(concat(trim(_as_string(value)), lit("-01")))


def to_number(value: Column | str) -> Column:
    """Parse a finite number with optional sign and exponent, ignoring surrounding spaces."""
    text = _as_string(value)
    number = when(
        _has_digit_boundaries(text) | text.rlike(_NUMBER_PATTERN),
        text.try_cast("double"),
    )
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def to_whole_number(value: Column | str) -> Column:
    """Parse a number and truncate it to a bigint (`7.9` gives 7); null on 64-bit overflow."""
    text = _as_string(value)
    # Casting to decimal would round a long fraction up, so truncate non-exponent values first.
    truncated = regexp_replace(trim(text), r"\.\d*\z", ".0")
    return when(
        text.rlike(_NUMBER_PATTERN),
        truncated.try_cast("decimal(38,18)").try_cast("bigint"),
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    number = as_column(value)
    return when(F.abs(number) < math.inf, number)
