"""Detect benchmark contamination, including reordered text, with greedy string tiling.

Texts are compared as lowercased terms without punctuation. A seed is an n-gram of `min_match`
terms, the minimum tile length. Documents and benchmark items are joined on shared seeds, each
candidate pair is tiled, and a document is contaminated if its tiles cover enough of any item.

The corpus is scanned once and its text is never shuffled. A fixed-size Bloom filter selects the
seeds that may occur in the benchmark, and only the terms they cover are passed downstream.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from fundspark.llm.batches import make_row_udf
from fundspark.llm.row_keys import row_key, drop_rows_by_key
from fundspark.llm.string_tiling import greedy_string_tiling
from fundspark.llm.terms import Terms
from fundspark.llm.text import coverage_mask, rolling_hashes
from fundspark.operators.joins import (
    salted_join,
    join_group_aggregates,
    lookup_join,
    with_group_aggregates,
)
from fundspark.operators.rows import evaluate_once
from fundspark.sources.folders import materialize

# The Bloom filter has 2**21 64-bit slots (16 MB), giving about 1% false positives at ten million
# seeds. More seeds raise that rate, which increases runtime but does not affect the results.
_SLOT_BITS = 21
_HASHES = pa.list_(pa.int64())


def _bloom_entries(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter slot and the mask of its three bits in that slot."""
    one = np.uint64(1)
    bit1, bit2, bit3 = (one << (seeds >> shift & 63) for shift in (24, 30, 36))
    return (seeds >> 64 - _SLOT_BITS).view(np.int64), (bit1 | bit2 | bit3).view(
        np.int64
    )


def _extract_item_seeds(text: str | None, min_match: int) -> tuple[np.ndarray, ...]:
    tokens = Terms(text).hashes()
    seeds = rolling_hashes(tokens, min_match)
    return tokens.view(np.int64), seeds.view(np.int64), *_bloom_entries(seeds)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate items that have at least one seed, keeping the smallest id and adding a `key`."""
    extract_seeds_udf = make_row_udf(
        partial(_extract_item_seeds, min_match=min_match),
        pa.struct(dict.fromkeys(["item", "seeds", "slot", "bits"], _HASHES)),
    )
    with_seeds = benchmark.select("item_id", inline(array(extract_seeds_udf("text"))))
    grouped = with_seeds.filter(size("seeds") > 0).groupBy(
        "item", "seeds", "slot", "bits"
    )
    return grouped.agg(F.min("item_id").alias("item_id")).withColumn(
        "key", xxhash64("item")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    entries = items.select(inline(arrays_zip("slot", "bits")))
    slot_masks = entries.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    slots = np.zeros(1 << _SLOT_BITS, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _prefilter_text(
    text: str | None, bloom: np.ndarray, min_match: int
) -> list[dict[str, np.ndarray]]:
    """Return the seeds that pass the Bloom filter and the terms they cover (`residue`), if any."""
    tokens = Terms(text).hashes()
    seeds = rolling_hashes(tokens, min_match)
    slot, bits = _bloom_entries(seeds)
    hits = np.flatnonzero(bloom[slot] & bits == bits)
    if not len(hits):
        return []
    covered = coverage_mask(hits, hits + min_match, len(tokens))
    # Mark each gap with a zero separator so that no tile can span it.
    residue = np.where(covered, tokens, 0)[covered | np.append(False, covered[:-1])]
    return [
        {
            "residue": residue.view(np.int64),
            "seeds": np.unique(seeds[hits]).view(np.int64),
        }
    ]


def _find_candidate_documents(
    documents: DataFrame, bloom: np.ndarray, min_match: int
) -> DataFrame:
    prefilter_udf = make_row_udf(
        partial(_prefilter_text, bloom=bloom, min_match=min_match),
        pa.list_(pa.struct({"residue": _HASHES, "seeds": _HASHES})),
    )
    return documents.select("doc_id", inline(prefilter_udf("text")))


def _select_required_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds, pruning the most frequent ones where recall is unaffected.

    A common benchmark phrase would pair every document containing it with every item containing
    it. If an item's most frequent seeds together cover less than `min_coverage` of it, they are
    safe to drop, because a contaminated document must also contain one of its other seeds.
    """
    seeds = items.selectExpr(
        "key", "size(item) AS size", "posexplode(seeds) AS (at, seed)"
    )
    seed_counts = with_group_aggregates(
        seeds, ["seed"], {"uses": count("*")}, spread_by="key"
    )
    term_pos = explode(sequence("at", col("at") + min_match - 1)).alias("term")
    per_term = seed_counts.select("key", "size", "uses", term_pos).groupBy(
        "key", "size", "term"
    )
    coverage = row_number().over(Window.partitionBy("key").orderBy(desc("uses"))) / col(
        "size"
    )
    cutoffs = (
        per_term.agg(F.max("uses").alias("uses"))
        .withColumn("share", coverage)
        .filter(col("share") >= min_coverage)
        .groupBy("key")
        .agg(F.max("uses").alias("most_uses"))
    )
    return (
        seed_counts.join(cutoffs, "key")
        .filter("uses <= most_uses")
        .select("seed", "key")
        .distinct()
    )


def _coverage(item: list[int], residue: list[int], min_match: int) -> float:
    hashes = (np.array(tokens, np.int64).view(np.uint64) for tokens in (item, residue))
    return sum(tile.length for tile in greedy_string_tiling(*hashes, min_match)) / len(
        item
    )


def find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return the documents whose tiles cover at least `min_coverage` of a benchmark item's terms.

    `documents` needs `(doc_id, text)` and `benchmark` needs `(item_id, text)`; other columns are
    ignored. The result has one row per `doc_id`, with the highest-coverage `item_id` (ties go to
    the smallest), its `coverage`, and `n_items`, the number of distinct item texts matched. Texts
    that are null, empty or shorter than `min_match` terms never match. Rows with the same id,
    including null, are tiled separately and aggregated into one result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    candidates = _find_candidate_documents(
        documents, _build_bloom_filter(items), min_match
    )
    candidates = materialize(candidates.withColumn("case", xxhash64("residue")))

    # Deduplicate by residue (hashed as `case`) so that copies of a document are tiled only once.
    distinct_candidates = candidates.select("case", "residue", "seeds").distinct()
    seeds = distinct_candidates.select("case", explode("seeds").alias("seed"))
    index = materialize(_select_required_seeds(items, min_match, min_coverage))
    pairs = (
        lookup_join(seeds, index, ["seed"], spread_by="case")
        .select("case", "key")
        .distinct()
    )
    pairs = lookup_join(
        pairs, items.select("key", "item_id", "item"), ["key"], spread_by="case"
    )
    coverage_udf = make_row_udf(partial(_coverage, min_match=min_match), pa.float64())
    scored = evaluate_once(
        pairs.join(distinct_candidates, "case"),
        coverage=coverage_udf("item", "residue"),
    )

    matches = scored.filter(col("coverage") >= min_coverage).drop(
        "item", "residue", "seeds"
    )
    contaminated = salted_join(
        candidates, materialize(matches), ["case"], spread_by="doc_id"
    )
    return contaminated.groupBy("doc_id").agg(
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
        count_distinct("key").alias("n_items"),
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return each input row's `doc_id`, a `contaminated` flag and its match details.

    The detail columns come from `find_contaminated_documents`. Clean documents have a null
    `item_id`, and 0 for `coverage` and `n_items`.
    """
    contaminated = find_contaminated_documents(
        documents, benchmark, min_match=min_match, min_coverage=min_coverage
    )
    return join_group_aggregates(
        documents.select("doc_id"), contaminated, ["doc_id"], "left"
    ).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        "item_id",
        zeroifnull("coverage").alias("coverage"),
        zeroifnull("n_items").alias("n_items"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the rows flagged by `find_contaminated_documents`, preserving all columns.

    Each row is evaluated on its own text, so a clean row is kept even if its id is null or shared
    with a contaminated row.
    """
    keyed = documents.select(row_key().alias("doc_id"), "text")
    contaminated = find_contaminated_documents(
        keyed, benchmark, min_match=min_match, min_coverage=min_coverage
    )
    return drop_rows_by_key(
        documents, materialize(contaminated.select(col("doc_id").alias("key")))
    )
