"""Mergeable summary statistics: count, mean and variance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)


class Moments(NamedTuple):
    """A sample's size, mean and population variance. An empty sample may have null moments."""

    size: Column
    mean: Column
    variance: Column

    @classmethod
    def of(cls, value: Column | str) -> Moments:
        """Build aggregate expressions for the moments of a column's non-null values."""
        return cls(count(value), avg(value), var_pop(value))

    @classmethod
    def zeros(cls, size: Column) -> Moments:
        """Return the moments of a sample of `size` zeros."""
        return cls(size, lit(0.0), lit(0.0))

    def merge(self, other: Moments) -> Moments:
        """Merge two samples' moments using the update formula of Chan, Golub and LeVeque (1979).

        This avoids subtracting sums of squares, so a constant series keeps a variance of exactly 0.
        """
        left, right = (Moments(*map(zeroifnull, sample)) for sample in (self, other))
        size = left.size + right.size
        weight = try_divide(right.size, size)
        delta = right.mean - left.mean
        variance = (1 - weight) * (
            left.variance + weight * delta * delta
        ) + weight * right.variance
        return Moments(size, left.mean + weight * delta, variance)

    def deviation(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return when(self.size > 1, sqrt(self.variance * self.size / (self.size - 1)))
