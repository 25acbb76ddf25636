"""Row numbers, ranks and running totals that never sort a large input in one task.

Rows are partitioned into ordered blocks. Running aggregates are computed within each block and then
combined with an offset from the preceding blocks. Only the block totals go through a wider window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from fundspark.functions.parsing import as_column
from fundspark.operators.joins import join_group_aggregates
from fundspark.operators.parts import needs_repartition
from fundspark.operators.rows import (
    alias_columns,
    get_broadcast_threshold,
    is_broadcastable,
    union_all,
)
from fundspark.sources.folders import materialize, get_shared_folder

Order = Sequence[Column | str]

# Block hierarchy for a 64-bit key: 2**16 keys per block, 2**24 blocks per span, and 2**24 spans.
_KEY_BLOCK_BITS = {"_key_span": 40, "_key_block": 16}

# Each bitmap page covers 2**10 keys and tracks which are present in 16 bitmasks.
_PAGE_BITS = 10
_MASK_COLUMNS = tuple(f"_mask_{i}" for i in range(2**_PAGE_BITS // 64))
_PAGE_BYTES = 8 * (len(_MASK_COLUMNS) + 4)
# The broadcast threshold assumes compressed files, which expand by this factor in memory.
_IN_MEMORY_FACTOR = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A value to accumulate, its aggregate function, and a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum of `value` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum of `value` over the preceding rows; null for the first row."""
    return RunningAggregate(as_column(value), F.max, greatest)


def assign_range_blocks(df: DataFrame, order_by: Order) -> tuple[DataFrame, list[str]]:
    """Range-partition rows into similarly sized blocks; return the DataFrame and block columns.

    Spark samples the range boundaries nondeterministically, so the result is materialized. Tied
    rows stay in the same block, so `order_by` should end with a unique column.
    """
    # Fail fast if the cluster has no shared folder, even while the input is still small.
    get_shared_folder(df.sparkSession)
    if is_broadcastable(df):
        return df, []
    blocked_df = df.repartitionByRange(*order_by).withColumn(
        "_block", spark_partition_id()
    )
    return materialize(blocked_df), ["_block"]


def assign_key_blocks(df: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    """Assign blocks from the high bits of a unique integer key.

    Like `assign_range_blocks`, but needs no sampling or materialization.
    """
    if is_broadcastable(df):
        return df, []
    blocks = {
        name: shiftright(zeroifnull(key).cast("bigint"), bits)
        for name, bits in _KEY_BLOCK_BITS.items()
    }
    return df.withColumns(blocks), list(blocks)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Order,
    within: Sequence[str] = (),
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Add a column per running aggregate, ordered by `order_by` in each `within` group.

    `blocks` lists columns, coarse to fine, that increase with the sort order and split a group
    into partitions small enough for one task. Group and block columns must not be null.
    """
    partition_cols = [*within, *blocks]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
    if not blocks:
        return partial_df.withColumns(
            {
                name: agg.combine(col(name), lit(None))
                for name, agg in aggregates.items()
            }
        )

    block_totals = df.groupBy(*partition_cols).agg(
        *alias_columns(
            {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
        )
    )
    offset_aggs = {
        f"_carried_{name}": replace(agg, value=col(name))
        for name, agg in aggregates.items()
    }
    offsets = with_running_aggregates(
        block_totals, offset_aggs, blocks[-1:], within, blocks[:-1]
    ).drop(*aggregates)
    combined = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        partial_df.join(offsets, partition_cols)
        .withColumns(combined)
        .drop(*offset_aggs)
    )


def _number_rows_in_blocks(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    within: Sequence[str],
    blocks: Sequence[str],
) -> DataFrame:
    indexed = with_running_aggregates(
        df, {output_col: sum_before(lit(1))}, order_by, within, blocks
    )
    return indexed.withColumn(output_col, col(output_col) + 1).drop(*blocks)


def number_rows(
    df: DataFrame, output_col: str, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based bigint row numbers to each `within` group."""
    blocked_df, blocks = assign_range_blocks(df, [*within, *order_by])
    return _number_rows_in_blocks(blocked_df, output_col, order_by, within, blocks)


def number_by_key(df: DataFrame, output_col: str, key: str) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by a unique integer key, shuffling `df` once."""
    blocked_df, blocks = assign_key_blocks(df, key)
    return _number_rows_in_blocks(blocked_df, output_col, [key], (), blocks)


def number_without_shuffle(df: DataFrame, output_col: str, key: str) -> DataFrame:
    """Like `number_by_key`, but avoids shuffling `df`, which is faster for large, wide inputs.

    A row's number is the count of keys up to and including its own, read from a broadcast bitmap.
    Falls back to a shuffle if keys are duplicated, null, or too numerous or sparse to broadcast.
    """
    key_value = col(key).cast("bigint")
    paged_df = df.withColumn("_page", shiftright(key_value, _PAGE_BITS))
    bit_offset = key_value.bitwiseAND(2**_PAGE_BITS - 1).cast("int")
    bitmap_index = (
        _build_bitmap_index(paged_df, bit_offset) if needs_repartition(df) else None
    )
    if bitmap_index is None:
        return number_by_key(df, output_col, key)

    def count_keys_through_offset(mask_index: int, mask: str) -> Column:
        shift = greatest(64 * mask_index + 63 - bit_offset, lit(0))
        return when(shift < 64, bit_count(_shift_left(col(mask), shift))).otherwise(0)

    row_number = sum(
        (count_keys_through_offset(*item) for item in enumerate(_MASK_COLUMNS)),
        col("_before"),
    )
    return (
        paged_df.join(broadcast(bitmap_index), "_page")
        .withColumn(output_col, row_number)
        .drop(*bitmap_index.columns)
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), num_bits)


def _build_bitmap_index(paged_df: DataFrame, bit_offset: Column) -> DataFrame | None:
    """Build each page's bitmasks and count of preceding rows (`_before`).

    Return None if the index is too large to broadcast or any key is duplicated or null.
    """
    estimated_bytes = (
        paged_df.agg(approx_count_distinct("_page")).first()[0] * _PAGE_BYTES
    )
    if estimated_bytes > _IN_MEMORY_FACTOR * get_broadcast_threshold(paged_df):
        return None
    key_bit = _shift_left(lit(1), bit_offset % 64)
    masks = {
        mask: bit_or(when(shiftright(bit_offset, 6) == i, key_bit).otherwise(0))
        for i, mask in enumerate(_MASK_COLUMNS)
    }
    pages = materialize(
        paged_df.groupBy("_page").agg(count("*").alias("_rows"), *alias_columns(masks))
    )
    if not pages.filter(col("_rows") != sum(map(bit_count, _MASK_COLUMNS))).isEmpty():
        return None
    pages, blocks = assign_key_blocks(pages, "_page")
    bitmap_index = with_running_aggregates(
        pages, {"_before": sum_before("_rows")}, ["_page"], blocks=blocks
    )
    return bitmap_index.select("_page", "_before", *_MASK_COLUMNS)


def with_cumulative_counts(
    counts: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    """Given a `count` per distinct value, add `smaller`, the group's row count below that value."""
    blocked_df, blocks = assign_range_blocks(counts, [*within, value_col])
    cumulative_counts = with_running_aggregates(
        blocked_df, {"smaller": sum_before("count")}, [value_col], within, blocks
    )
    return cumulative_counts.drop(*blocks)


def with_average_rank(
    df: DataFrame, output_col: str, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank by ascending `value_col`, averaging ties and leaving nulls unranked."""
    non_null_df = df.filter(col(value_col).isNotNull())
    counts = non_null_df.groupBy(*within, value_col).count()
    rank = col("smaller") + (col("count") + 1) / 2
    ranks = with_cumulative_counts(counts, value_col, within).select(
        *within, value_col, rank.alias(output_col)
    )
    # Most values may be null, so those rows bypass the join to avoid skew on the null key.
    return union_all(
        join_group_aggregates(non_null_df, ranks, [*within, value_col]),
        df.filter(col(value_col).isNull()),
    )


def top_rows(df: DataFrame, limit: int, order_by: Order) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a 1-based `position` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
