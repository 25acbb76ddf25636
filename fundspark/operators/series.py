"""Forward filling for sparse series. A series has one row per key and step, such as a day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode_outer, lead, sequence


def with_last_step(
    series: DataFrame, key: str, step_col: str, end: Column | None = None
) -> DataFrame:
    """Add `last_step`, the inclusive end of each row's validity interval.

    The interval ends one step before the key's next row. A key's final row is valid through `end`
    if given, and otherwise only for its own step.
    """
    next_step = lead(step_col).over(Window.partitionBy(key).orderBy(step_col))
    final_step = col(step_col) if end is None else end
    return series.withColumn("last_step", coalesce(next_step - 1, final_step))


def expand_steps(intervals: DataFrame, step_col: str, origin: str) -> DataFrame:
    """Explode each row into one per step through `last_step`; `origin` keeps its original step."""
    return (
        intervals.withColumnRenamed(step_col, origin)
        .withColumn(step_col, explode_outer(sequence(origin, "last_step")))
        .drop("last_step")
    )


def forward_fill(
    series: DataFrame, key: str, step_col: str, origin: str, end: Column | None = None
) -> DataFrame:
    """Forward-fill to one row per key and step, recording the source row's step in `origin`.

    Missing steps are generated from the rows themselves, so no calendar join is needed.
    """
    return expand_steps(with_last_step(series, key, step_col, end), step_col, origin)
