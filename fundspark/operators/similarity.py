"""Pairwise similarity of sparse vectors within a group, such as the funds of one fund house.

A self-join would shuffle one row per pair and date. Instead, each member is packed into one row,
each group is split into blocks of members, and each task multiplies a pair of blocks (a tile) as
matrices. A task therefore holds at most two blocks, and large groups are spread over many tasks.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fundspark.operators import tile_math
from fundspark.operators.joins import join_group_aggregates

# Pickle tile_math by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tile_math)

BLOCK_SIZE = 128

_PAIR_SCHEMA = "a bigint, b bigint, shared bigint, score double"


def pack_vectors(
    df: DataFrame, member_col: str, slot: Column, value_col: str
) -> DataFrame:
    """Collect each member's rows into a sparse vector in the `entries` column.

    A member's slots (vector indices) must be distinct integers within a bounded range.
    """
    entry = struct(slot.alias("slot"), col(value_col).alias("value"))
    vectors = df.groupBy(member_col).agg(collect_list(entry).alias("entries"))
    return vectors.withColumnRenamed(member_col, "member")


def assign_tiles(
    vectors: DataFrame, members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Replicate each vector to the tiles that pair its block with every block in its group.

    `members` has one row per `member` with its `group`. Blocks hold about `block_size` members.
    """
    block_counts = members.groupBy("group").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    replicated = vectors.join(
        join_group_aggregates(members, block_counts, ["group"]), "member"
    ).select(
        "*",
        pmod(xxhash64("member"), "blocks").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("partner"),
    )
    tile_id = least("block", "partner") * col("blocks") + greatest("block", "partner")
    return replicated.select(
        "group", tile_id.alias("tile"), "block", "partner", "member", "entries"
    )


def _apply_per_tile(
    tiles: DataFrame, tile_func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        result = tile_func(tile)
        return result.append_column("group", pa.repeat(tile["group"][0], len(result)))

    return tiles.groupBy("group", "tile").applyInArrow(
        process_tile, f"{schema}, group string"
    )


def compute_correlations(tiles: DataFrame) -> DataFrame:
    """Score each pair `a < b` in a group by its Pearson correlation over shared slots."""
    return _apply_per_tile(tiles, tile_math.correlations, _PAIR_SCHEMA)


def compute_overlaps(tiles: DataFrame) -> DataFrame:
    """Score each pair `a < b` in a group by its sum of element-wise minima over shared slots."""
    return _apply_per_tile(tiles, tile_math.overlaps, _PAIR_SCHEMA)


def build_correlation_edges(
    tiles: DataFrame, min_shared: int, min_correlation: float
) -> DataFrame:
    """Build edges `(a, b)` that preserve the connected components of the correlation graph.

    Emits at most one edge per member and tile.
    """
    build_edges = partial(
        tile_math.correlation_links,
        min_shared=min_shared,
        min_correlation=min_correlation,
    )
    return _apply_per_tile(tiles, build_edges, "a bigint, b bigint")
