"""Stable, weighted sharding using rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the
highest-scoring shard. Scores are independent of the other shards, so adding a shard only moves
records into it, and removing one (by setting its weight to 0) only moves the records it held.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from fundspark.operators.ordering import with_running_aggregates, sum_before
from fundspark.operators.rows import evaluate_once, named, unpack_struct

# Either a number of equally weighted shards, or weights indexed by shard ID.
Shards = int | Sequence[float]

_FRACTION_BITS = 52
# Slots are assigned in 2**10 blocks per shard, so no single task has to sort a whole shard.
_BLOCK_BITS = 10


def _get_shard_weights(shards: Shards) -> list[float]:
    weights = [1.0] * shards if isinstance(shards, int) else list(map(float, shards))
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    return weights


def shard_for_key(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard ID for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is a valid key.
    """

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_value = xxhash64(lit(seed), key.cast("string"), shard)
        uniform = (
            shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(transform(lit(_get_shard_weights(shards)), score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    shards: Shards,
    *,
    tiebreak: Sequence[str] = (),
    seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, replacing any existing ones.

    Slots are contiguous from 0, in a pseudorandom order determined by `seed` and the keys. Records
    with the same key share a shard. Pass `tiebreak` columns to order them deterministically and to
    spread a hot key across tasks; records that still tie get consecutive slots.
    """
    identity_cols = [named(name) for name in (key, *tiebreak)]
    sharded = records.select(
        struct("*").alias("record"),
        shard_for_key(named(key), shards, seed).alias("shard"),
        xxhash64(lit(seed), *identity_cols).alias("draw"),
        struct(*identity_cols).alias("identity"),
    )
    with_blocks = evaluate_once(
        sharded, shard=col("shard"), block=shiftright("draw", 64 - _BLOCK_BITS)
    )
    slot_agg = {"slot": sum_before(lit(1))}
    numbered = with_running_aggregates(
        with_blocks, slot_agg, ["draw", "identity"], ["shard"], ["block"]
    )
    assignment_cols = {name: col(name) for name in ("shard", "slot")}
    return numbered.select(*unpack_struct("record", records.columns, **assignment_cols))


def find_moved_records(
    records: DataFrame,
    key: str,
    old_shards: Shards,
    new_shards: Shards,
    *,
    seed: int = 0
) -> DataFrame:
    """Return the records that move when resharding, with `from_shard` and `to_shard` columns."""
    layouts = {"from_shard": old_shards, "to_shard": new_shards}
    shard_cols = {
        name: shard_for_key(named(key), shards, seed)
        for name, shards in layouts.items()
    }
    return evaluate_once(records, **shard_cols).filter("from_shard != to_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to the new directory `path` as Parquet partitioned by `shard`.

    Large shards are written by multiple tasks. Each file holds a sorted, contiguous range of slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
