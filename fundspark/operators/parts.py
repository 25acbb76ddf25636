"""Repartitioning helpers that keep partition size stable as the input grows.

Spark sizes tasks by compressed bytes, but narrow rows take about twenty times as much memory in a
sort or hash table. Aggregating on nearly unique keys is the worst case: each task holds a whole
file split in memory, spills it, and shuffles as many rows as it read.
"""

import math

from pyspark.sql import Column, DataFrame

# Target on-disk input size per partition: about half a million narrow rows.
PART_BYTES = 5 * 2**20
# Above this count, scheduling overhead outweighs the benefit of smaller partitions.
_MAX_PARTITIONS = 2**15


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`, skipping any of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def needs_repartition(rows: DataFrame) -> bool:
    """Return whether `rows` is a batch input known to be too large for one task."""
    return not rows.isStreaming and _estimate_source_bytes(rows) > 2 * PART_BYTES


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count for `rows`, never below `spark.sql.shuffle.partitions`."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        min(math.ceil(_estimate_source_bytes(rows) / PART_BYTES), _MAX_PARTITIONS),
    )


def repartition_by_key(
    rows: DataFrame, *key: Column | str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Hash-partition a large input by `key`; the next aggregation or window reuses the shuffle.

    All rows for a key go to one task, so the key should have high cardinality. Pass `sized_like`
    to estimate the size from another DataFrame when `rows` scans its source more than once.
    """
    source = rows if sized_like is None else sized_like
    return (
        rows.repartition(estimate_partition_count(source), *key)
        if needs_repartition(source)
        else rows
    )


def repartition_by_range(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition `rows` by `order_by`, scaling the partition count with input size."""
    if needs_repartition(rows):
        return rows.repartitionByRange(estimate_partition_count(rows), *order_by)
    return rows.repartitionByRange(*order_by)
