"""DataFrame helpers for projection, unions, deduplication and size checks."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but avoids re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by inlining the expressions, which would parse
    every value two or three times. It can't push a filter below the generator of its input, so the
    values come from a single-row generator. Predicate pushdown still applies to other columns.
    """
    computed = {f"_computed_{name}": column for name, column in columns.items()}
    generated = rows.select("*", inline(array(struct(*alias_columns(computed)))))
    return generated.withColumns(dict(zip(columns, map(col, computed)))).drop(*computed)


def unpack_struct(
    struct_col: str, field_names: Sequence[str], **results: Column
) -> list[Column]:
    """Return the given fields of `struct_col` as top-level columns, along with `results`.

    The struct protects the caller's columns from name collisions with temporary columns. A result
    replaces any field with the same name.
    """
    # Spark resolves column names case-insensitively.
    fields = {
        name.lower() if name.lower() in results else name: col(struct_col)[name]
        for name in field_names
    }
    return alias_columns(fields | results)


def with_missing_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry in `column_types` that is missing from `rows`."""
    existing_cols = set(rows.columns)
    return rows.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in existing_cols
        }
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, agg_func: Callable
) -> DataFrame:
    # Partial aggregation reduces hot keys before the shuffle, and using one aggregate per column
    # lets Catalyst prune unused columns.
    aggregates = {
        name: agg_func(name, order_by) for name in rows.columns if name not in keys
    }
    return rows.groupBy(*keys).agg(*alias_columns(aggregates))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "src_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` (must be unique per key)."""
    return _deduplicate_by_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "src_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` (must be unique per key)."""
    return _deduplicate_by_key(rows, keys, order_by, max_by)


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The bytes of `spark.sql.autoBroadcastJoinThreshold` in the session of `rows`."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark puts the size of `rows` within `spark.sql.autoBroadcastJoinThreshold`.

    Operators ask this before they broadcast rows or sort them in one task, and otherwise take a
    route that works at any size. Setting the threshold to -1 forces that route everywhere.
    """
    threshold = get_broadcast_threshold(rows)
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A few MB of compressed documents form a single file split; large inputs already have enough.
    """
    if rows.isStreaming or not is_broadcastable(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
