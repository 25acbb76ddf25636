"""Exact box plot statistics for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module instead
counts each value, computes a distributed cumulative count, and selects quantiles by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from fundspark.operators.joins import with_group_aggregates
from fundspark.operators.ordering import with_cumulative_counts
from fundspark.sources.folders import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_FACTOR = 1.5


def _quantile(value: Column, probability: float) -> Column:
    position = (col("size") - 1) * probability
    lower = F.max(when(col("smaller") <= floor(position), value))
    upper = F.max(when(col("smaller") <= ceil(position), value))
    return lower + F.max(position % 1) * (upper - lower)


def compute_box_plot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's `size`, interpolated quartiles, 1.5 IQR whiskers and `outlier_count`."""
    value = col(value_col)
    counts = materialize(
        df.filter(value.isNotNull()).groupBy(group_col, value_col).count()
    )
    cumulative_counts = with_cumulative_counts(counts, value_col, [group_col])
    counts_with_size = with_group_aggregates(
        cumulative_counts, [group_col], {"size": F.sum("count")}, spread_by=value_col
    )
    quartiles = {
        name: _quantile(value, probability) for name, probability in _QUARTILES.items()
    }
    max_whisker_length = (col("q3") - col("q1")) * _WHISKER_IQR_FACTOR
    is_inlier = value.between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    return (
        with_group_aggregates(
            materialize(counts_with_size), [group_col], quartiles, spread_by=value_col
        )
        .groupBy(group_col, "size", *_QUARTILES)
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outlier_count"),
        )
    )
