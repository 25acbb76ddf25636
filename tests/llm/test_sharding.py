import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from fundspark.llm import queries
from fundspark.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import assert_extra_columns_preserved, make_documents
from tests.support import assert_rows, read_raw, collect_rows


def reference_shard(key, weights):
    def rendezvous_score(shard):
        hash_value = 42
        for part in (struct.pack("<i", 0), str(key).encode(), struct.pack("<i", shard)):
            hash_value = xxh64_intdigest(part, hash_value)
        return weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=rendezvous_score)


def assert_contiguous_positions(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_document_shards_matches_reference_rendezvous_hashing(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_raw(small_dir, "documents")
    }
    shards = {
        key: [reference_shard(key, [1] * count) for count in (16, 17)] for key in texts
    }
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "key", *shards[key])
        for key, text in texts.items()
    ]
    result = queries.document_shards(spark, small_dir)
    assert_rows(result.drop("slot"), expected)
    assert_contiguous_positions(result)


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_counts = Counter(
        collect_rows(spark.range(20_000).select(shard_for_key(col("id"), [1, 0, 3, 6])))
    )
    fractions = [shard_counts[shard,] / 20_000 for shard in range(4)]
    assert fractions == pytest.approx([0.1, 0, 0.3, 0.6], rel=0.05)


def test_resharding_moves_only_necessary_records(spark):
    df = spark.range(17_000)
    target_shards = collect_rows(
        find_moved_records(df, "id", 16, 17).select("to_shard")
    )
    assert set(target_shards) == {(16,)} and len(target_shards) == pytest.approx(
        1000, rel=0.1
    )
    moved_df = find_moved_records(df, "id", [1, 2, 1], [1, 0, 1])
    assert set(collect_rows(moved_df.select("from_shard"))) == {(1,)}


@pytest.mark.parametrize("tiebreak", [(), ("text", "a.b")])
def test_null_and_duplicate_keys_are_colocated_with_distinct_slots(
    spark, large_scale, tiebreak
):
    rows = [
        (None, None),
        (None, ""),
        (1, "x" * 10**6),
        *[(2, "same")] * 5,
        *enumerate("abcdefgh"),
    ]
    df = make_documents(spark, rows)
    sharded_df = assign_shards(
        df.withColumn("slot", df.text), "doc_id", 3, tiebreak=tiebreak
    )
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 9
    assert_contiguous_positions(sharded_df)
    assert_extra_columns_preserved(sharded_df)


def test_slots_are_independent_of_partitioning_and_written_in_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500), "id", 2)
    write_shards(
        assign_shards(spark.range(500).repartition(7), "id", 2), f"{tmp_path}/shards"
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(written_df.select(sharded_df.columns), collect_rows(sharded_df))
    slots = [
        slot
        for (slot,) in collect_rows(
            spark.read.parquet(written_df.inputFiles()[0]).select("slot")
        )
    ]
    assert slots == list(range(slots[0], slots[-1] + 1))


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), "doc_id", 4).isEmpty()


@pytest.mark.parametrize("shards", [0, [0, 0], [1, -1], [1, math.nan]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="Weights"):
        shard_for_key(lit(1), shards)
