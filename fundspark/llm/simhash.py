"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs by at most one bit. Each distinct segment value is therefore indexed by its single-bit
wildcard variants, and an equi-join on the variants finds values one bit apart. The fingerprints
with one value, or with two such values, form a candidate group that is verified by a single task.

Identical fingerprints are deduplicated first. Groups too large for one task are split recursively
on their remaining bits, so no group is truncated and no match is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fundspark.llm.batches import make_row_udf
from fundspark.llm.row_keys import row_key, drop_rows_by_key
from fundspark.llm.text import as_bytes
from fundspark.operators.components import connected_components
from fundspark.operators.joins import salted_join, with_group_aggregates
from fundspark.operators.rows import union_all
from fundspark.sources.folders import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_EDGE_LIST_TYPE = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the full text's SimHash as a bigint: the bitwise majority of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle.
    Null text and text with no words have fingerprint 0.
    """
    return make_row_udf(
        partial(_compute_simhash, shingle_words=shingle_words), pa.int64()
    )(as_bytes(text))


def _low_bits(value: Column, num_bits: int) -> Column:
    return (
        value
        if num_bits >= _FINGERPRINT_BITS
        else value.bitwiseAND(lit((1 << num_bits) - 1))
    )


def _high_bits(value: Column, start: int) -> Column:
    return (
        shiftrightunsigned(value, start)
        if start < _FINGERPRINT_BITS
        else lit(0).cast("bigint")
    )


def _explode_segments(
    members: DataFrame, num_segments: int, segment_bits: int
) -> DataFrame:
    """Explode `rest` into one row per segment, with the segment `value` and the remaining bits."""
    rest = col("rest")

    def build_segment(index: int) -> Column:
        start = index * segment_bits
        remaining = shiftleft(_high_bits(rest, start + segment_bits), start).bitwiseOR(
            _low_bits(rest, start)
        )
        return struct(
            xxhash64("group", lit(index)).alias("segment"),
            _low_bits(_high_bits(rest, start), segment_bits).alias("value"),
            remaining.alias("rest"),
        )

    return members.select(
        "fingerprint", inline(array(*map(build_segment, range(num_segments))))
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join on `df` should be a sort-merge join.

    Spark estimates the size of exploded rows from the compressed source fingerprints, and would
    otherwise build a broadcast many times that size on the driver.
    """
    return df.hint("merge")


def _build_candidate_groups(
    members: DataFrame, num_segments: int, segment_bits: int
) -> DataFrame:
    """Split each group into candidate groups whose segment values are equal or one bit apart."""
    segments = _force_shuffle_join(
        _explode_segments(members, num_segments, segment_bits)
    )
    value_counts = segments.groupBy("value", "segment").agg(count("*").alias("size"))
    wildcard_bit = expr("shiftleft(1L, wildcard)")
    variants = value_counts.select(
        "*", explode(lit(list(range(segment_bits)))).alias("wildcard")
    ).select(
        col("value").bitwiseAND(bitwise_not(wildcard_bit)).alias("variant"),
        "wildcard",
        "segment",
        "size",
        bit_get("value", "wildcard").alias("hidden"),
    )
    # Each variant matches at most two values, so this join has no hot keys.
    zeros, ones = (
        variants.filter(col("hidden") == bit).drop("hidden") for bit in (0, 1)
    )
    ones = _force_shuffle_join(ones.withColumnRenamed("size", "other_size"))
    one_bit_apart = zeros.join(ones, ["variant", "wildcard", "segment"]).select(
        "segment",
        array("variant", col("variant").bitwiseOR(wildcard_bit)).alias("values"),
        (col("size") + col("other_size")).alias("size"),
    )
    exact_matches = value_counts.filter("size > 1").select(
        "segment", array("value").alias("values"), "size"
    )
    groups = union_all(one_bit_apart, exact_matches).select(
        xxhash64("segment", "values").alias("group"),
        "size",
        "segment",
        explode("values").alias("value"),
    )
    join_keys = ["value", "segment"]
    candidates = salted_join(
        segments, groups, join_keys, spread_by="fingerprint", may_broadcast=False
    )
    return candidates.select("group", "size", "fingerprint", "rest")


def _find_spanning_edges(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return at most one edge per fingerprint, preserving the near-duplicate graph's components."""
    unvisited = np.sort(np.array(fingerprints, np.int64))
    edges = []
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            reached = (distances <= max_distance).any(axis=0)
            frontier = unvisited[reached]
            unvisited = unvisited[~reached]
            edges += zip(frontier.tolist(), repeat(root))
    return edges


def _iter_verified_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield the verified edges `(a, b)` at each split level until no oversized groups remain."""
    verify_udf = make_row_udf(
        partial(_find_spanning_edges, max_distance=max_distance), _EDGE_LIST_TYPE
    )
    num_segments = max_distance // 2 + 1
    remaining_bits = _FINGERPRINT_BITS
    pending = distinct_fingerprints.withColumns(
        {"group": lit(0), "rest": col("fingerprint")}
    )
    while True:
        segment_bits = remaining_bits // num_segments
        remaining_bits -= segment_bits
        members = materialize(
            _build_candidate_groups(pending, num_segments, segment_bits)
        )
        # Fingerprints are distinct, so the number of remaining bits also bounds the group size.
        within_limit = (col("size") <= max_group) | lit(
            remaining_bits < num_segments or 2**remaining_bits <= max_group
        )
        groups = members.filter(within_limit).groupBy("group")
        fingerprint_sets = groups.agg(collect_set("fingerprint").alias("fingerprints"))
        yield fingerprint_sets.select(inline(verify_udf("fingerprints")))
        pending = members.filter(~within_limit)
        if pending.isEmpty():
            return


def group_fingerprints(
    fingerprints: DataFrame,
    *passthrough_cols: str,
    max_distance: int = 3,
    max_group: int = 2048,
) -> DataFrame:
    """Add `component_id`, the connected component's smallest ID, to `(doc_id, fingerprint)` rows.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `max_group`
    limits how many fingerprints one task compares and does not affect the result.
    `passthrough_cols` are preserved in the output.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BITS - 1}")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    edges = union_all(
        *_iter_verified_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, max_group
        )
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(
        _force_shuffle_join(roots), "fingerprint", "left"
    )
    components = with_group_aggregates(
        _force_shuffle_join(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        ),
        ["root"],
        {"component_id": F.min("first_id")},
        spread_by="fingerprint",
    ).select("fingerprint", "component_id")
    hinted = _force_shuffle_join(fingerprints)
    grouped = salted_join(hinted, components, ["fingerprint"], spread_by="doc_id")
    return grouped.select("doc_id", *passthrough_cols, "fingerprint", "component_id")


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one `(doc_id, fingerprint, component_id)` row per `(doc_id, text)` input row.

    Null and empty texts have fingerprint 0 and are matched like any other. Each row is
    fingerprinted independently, so duplicate input rows produce duplicate output rows. Null IDs are
    ignored when choosing `component_id`, which is null only if all IDs in the component are null.
    Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance=max_distance)


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, with all its columns.

    Rows with the same ID and text are deduplicated, while different texts with the same ID are
    evaluated independently. Rows with a null ID are never dropped as near-duplicates.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", row_key().alias("key"), fingerprint_col)
    )
    groups = group_fingerprints(fingerprints, "key", max_distance=max_distance)
    duplicate_keys = materialize(groups.filter("doc_id != component_id").select("key"))
    return drop_rows_by_key(
        documents, _force_shuffle_join(duplicate_keys), distinct=True
    )
