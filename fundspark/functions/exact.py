"""Order-independent sums and means of monetary amounts and prices.

The last digits of a plain floating-point sum vary with partitioning, which is enough to break a
ranking tie or round a halfway value the wrong way. These aggregates sum integer millionths, split
into high and low parts that each stay within a double's exact integer range; this is cheaper than
high-precision decimals. Remainders beyond six decimals and values too large to scale are summed
unscaled, which avoids truncation and overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, when

from fundspark.functions.parsing import as_column

_SCALE = 1e6
_MAX_SCALABLE_VALUE = 2**53 / _SCALE
_HIGH_UNIT = 2.0**24


def _divide_exact_sum(value: Column, divisor: Column) -> Column:
    scaled_value = when(
        F.abs(value) < _MAX_SCALABLE_VALUE, rint(value * _SCALE)
    ).otherwise(0.0)
    high_part = rint(scaled_value / _HIGH_UNIT) * _HIGH_UNIT
    scaled_sum = F.sum(high_part) + F.sum(scaled_value - high_part)
    remainder = F.sum(value - scaled_value / _SCALE)
    return try_divide(scaled_sum, divisor * _SCALE) + try_divide(remainder, divisor)


def exact_sum(value: Column | str) -> Column:
    """Aggregate to the decimal sum as a double, or null if there are no non-null values."""
    return _divide_exact_sum(as_column(value), lit(1.0))


def exact_mean(value: Column | str, count: Column | None = None) -> Column:
    """Aggregate to the decimal mean as a double, or null if there are no non-null values.

    For pre-aggregated sums, pass an aggregate giving the number of underlying values as `count`.
    """
    return _divide_exact_sum(
        as_column(value), F.count(value) if count is None else count
    )


def round_money(total: Column) -> Column:
    """Round a sum to 2 decimals, first removing floating-point error that could misround a half."""
    return F.round(rint(total * _SCALE) / _SCALE, 2)


def percent_change(before: Column, after: Column) -> Column:
    """Return the percentage change between two sums, rounded half away from zero to 2 decimals.

    Uses decimal arithmetic when both sums fit the decimal type, so halfway values are exact.
    """
    old, new = (total.try_cast("decimal(24,6)") for total in (before, after))
    fits_decimal = (old.cast("double") == before) & (new.cast("double") == after)
    exact_change = F.round(try_divide(new - old, old), 4) * 100
    return when(fits_decimal, exact_change).otherwise(
        F.round(try_divide(after - before, before) * 100, 2)
    )
