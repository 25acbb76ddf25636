"""Remove passages that appear in an earlier document, using sharded Aho-Corasick automata.

The set of duplicate passages grows with the corpus, so it can't be broadcast, and running every
document through every automaton would be quadratic. Instead, text and automata are co-partitioned:

1. Scan all documents and assign each window an anchor: its n-gram with the smallest hash.
   Identical windows have the same anchor, and adjacent windows usually do too.
2. Discard windows whose anchor appears in no other document, as they can't be duplicates. Extract
   the rest as excerpts and route them to the shard of the anchor's home, one page containing it.
3. Each shard verifies its duplicate passages, compiles them into automata and scans its text with
   them (`passage_automata`). Only these exact word matches cause text to be removed.

A home with too much text for one shard is salted across several lanes (sub-partitions). Text that
is unique within one lane may still appear in another, so it gets a second pass with whole windows
as anchors. That pass is conclusive, as each anchor's first document is replicated to all its lanes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fundspark.llm.batches import make_row_udf
from fundspark.llm.passage_automata import scan_shard
from fundspark.llm.text import (
    WHITE_SPACE,
    as_bytes,
    rolling_hashes,
    normalize_whitespace,
    split_words_with_whitespace,
    hash_tokens,
    word_count,
)
from fundspark.operators.joins import with_group_aggregates
from fundspark.operators.rows import evaluate_once, union_all, unpack_struct
from fundspark.sources.folders import materialize

# Rows are keyed by ID and `version`, a hash that distinguishes different texts with the same ID.
# Text chunks are additionally keyed by the `offset` of their first word.
_ROW_KEY_COLUMNS = ["doc_id", "version"]
_CHUNK_KEY_COLUMNS = [*_ROW_KEY_COLUMNS, "offset"]
_PAGE_WINDOWS = 4096


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _compute_anchors(
    text: bytes, window_words: int, anchor_words: int
) -> dict[str, np.ndarray] | None:
    """Return the `anchors` and `bounds` of the runs of consecutive windows that share an anchor."""
    tokens = text.split()
    if len(tokens) < window_words:
        return None
    ngram_hashes = rolling_hashes(hash_tokens(tokens), anchor_words)
    anchors = _sliding_minimum(ngram_hashes, window_words - anchor_words + 1)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[::_PAGE_WINDOWS] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    return {"anchors": anchors[bounds[:-1]].view(np.int64), "bounds": bounds}


def _split_by_anchor(
    chunks: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Split each chunk into window ranges `[first, end)` that share an `anchor`."""
    anchors_udf = make_row_udf(
        partial(_compute_anchors, window_words=window_words, anchor_words=anchor_words),
        pa.struct({"anchors": pa.list_(pa.int64()), "bounds": pa.list_(pa.int32())}),
    )
    with_anchors = chunks.select(
        *_CHUNK_KEY_COLUMNS, inline(array(anchors_udf(as_bytes("text"))))
    )
    num_anchors = size("anchors")
    anchor_ranges = arrays_zip(
        col("anchors").alias("anchor"),
        F.slice("bounds", 1, num_anchors).alias("first"),
        F.slice("bounds", 2, num_anchors).alias("end"),
    )
    return with_anchors.select(*_CHUNK_KEY_COLUMNS, inline(anchor_ranges))


def _merge_adjacent_ranges(ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent `[first, end)` ranges within each `group_cols` group."""
    window_spec = Window.partitionBy(*group_cols).orderBy("first", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", coalesce(col("first") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        *group_cols, "run"
    )
    return runs.agg(F.min("first").alias("first"), F.max("end").alias("end")).drop(
        "run"
    )


def _find_shared_ranges(anchor_ranges: DataFrame, last_pass: bool) -> DataFrame:
    """Return the window ranges whose anchor appears in multiple documents, with their `home`."""
    with_pages = anchor_ranges.withColumn("page", expr(f"first div {_PAGE_WINDOWS}"))
    shared = with_group_aggregates(
        with_pages,
        ["anchor"],
        {
            "first_id": F.min("doc_id"),
            "last_id": F.max("doc_id"),
            "home": F.min(xxhash64(*_CHUNK_KEY_COLUMNS, "page")),
        },
        spread_by="doc_id",
        having=col("first_id") < col("last_id"),
    )
    should_replicate = lit(last_pass) & (col("doc_id") == col("first_id"))
    flagged = shared.withColumn("in_all_lanes", should_replicate)
    return _merge_adjacent_ranges(
        flagged, [*_CHUNK_KEY_COLUMNS, "page", "home", "in_all_lanes"]
    )


def _build_routes(ranges: DataFrame, num_shards: int, shard_words: int) -> DataFrame:
    """Build each chunk's `routes`, which map its word ranges to a home shard and lanes."""
    lane_count_agg = {"lanes": ceil(F.sum("words") / shard_words)}
    with_lanes = with_group_aggregates(
        ranges, ["home"], lane_count_agg, spread_by="doc_id"
    )
    assigned_lane = pmod(xxhash64(*_CHUNK_KEY_COLUMNS, "first"), "lanes")
    in_all_lanes = col("in_all_lanes")
    route = struct(
        "first",
        "words",
        pmod("home", lit(num_shards)).alias("home_shard"),
        when(in_all_lanes, 0).otherwise(assigned_lane).alias("first_lane"),
        when(in_all_lanes, col("lanes") - 1)
        .otherwise(assigned_lane)
        .alias("last_lane"),
        (col("lanes") > 1).alias("undecided"),
    )
    return with_lanes.groupBy(*_CHUNK_KEY_COLUMNS).agg(
        collect_list(route).alias("routes")
    )


def _shuffle_hash_join(
    texts: DataFrame, annotations: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join texts to their annotations with a shuffle hash join, to avoid sorting the texts.

    Annotations grow with the corpus and Spark underestimates their size, so never broadcast them.
    """
    return texts.join(annotations.hint("shuffle_hash"), join_keys, how)


def _extract_excerpts(
    chunks: DataFrame, routes: DataFrame, num_shards: int
) -> DataFrame:
    """Extract each route's words from its chunk. A home's lanes map to consecutive shards."""

    def build_excerpt(route: Column) -> Column:
        text = array_join(F.slice("words", route["first"] + 1, route["words"]), " ")
        return route.withField("text", text).dropFields("words")

    routed = _shuffle_hash_join(chunks, routes, _CHUNK_KEY_COLUMNS, "inner")
    tokenized = routed.withColumn("words", split(normalize_whitespace("text"), " "))
    excerpts = tokenized.select(
        *_CHUNK_KEY_COLUMNS, inline(transform("routes", build_excerpt))
    )
    replicated = excerpts.withColumn(
        "lane", explode(sequence("first_lane", "last_lane"))
    )
    shard = pmod(col("home_shard") + col("lane"), lit(num_shards))
    return replicated.select(
        *_CHUNK_KEY_COLUMNS, "first", "text", "undecided", shard.alias("shard")
    )


def _scan(excerpts: DataFrame, window_words: int) -> DataFrame:
    """Scan each shard for duplicate window ranges. Undecided ranges are returned with `text`."""

    def scan_group(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        results = scan_shard(
            shard["text"].cast(pa.binary()).to_pylist(),
            pc.rank(shard["doc_id"], tiebreaker="dense").to_numpy().astype(np.int64),
            shard["undecided"].to_numpy(),
            window_words,
        )
        rows = shard.select([*_CHUNK_KEY_COLUMNS, "first"]).take(results["excerpt"])
        first = pc.add(rows["first"], results["first"])
        ranges = {
            "first": first,
            "end": pc.add(first, results["windows"]),
            "text": results["text"],
        }
        return pa.table({name: rows[name] for name in _CHUNK_KEY_COLUMNS} | ranges)

    id_type = excerpts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, version int, offset int, first int, end int, text string"
    )
    return excerpts.groupBy("shard").applyInArrow(scan_group, schema)


def _find_duplicate_ranges(
    chunks: DataFrame, window_words: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Run one anchor, route and scan pass. Returned ranges are relative to the start of the row."""
    anchor_ranges = materialize(_split_by_anchor(chunks, window_words, anchor_words))
    ranges = materialize(
        _find_shared_ranges(anchor_ranges, last_pass=anchor_words == window_words)
    )
    with_sizes = ranges.withColumn(
        "words", col("end") - col("first") + window_words - 1
    )
    num_shards = (
        with_sizes.agg(zeroifnull(F.sum("words"))).first()[0] // shard_words + 1
    )
    results = _scan(
        _extract_excerpts(
            chunks, _build_routes(with_sizes, num_shards, shard_words), num_shards
        ),
        window_words,
    )
    absolute_bounds = {name: col("offset") + col(name) for name in ("first", "end")}
    return materialize(results.withColumns(absolute_bounds).drop("offset"))


def find_repeated_spans(
    documents: DataFrame, *, window_words: int = 50, shard_words: int = 200_000
) -> DataFrame:
    """Return the maximal word spans `[first, end)` covered by windows seen in an earlier document.

    A window is `window_words` consecutive words, and earlier means a smaller `doc_id`. Word offsets
    are zero-based. `shard_words` controls the work per scan task and does not affect the result.
    """
    if window_words < 1 or shard_words < 1:
        raise ValueError("window_words and shard_words must be positive")
    chunks = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", F.hash("text").alias("version"), lit(0).alias("offset"), "text"
    )
    # Shorter anchors are shared by more adjacent windows, but also by more unrelated texts.
    anchor_words = max(1, window_words * 2 // 5)
    ranges = _find_duplicate_ranges(chunks, window_words, anchor_words, shard_words)
    undecided = ranges.filter(col("text").isNotNull()).withColumnRenamed(
        "first", "offset"
    )
    if anchor_words < window_words and not undecided.isEmpty():
        ranges = union_all(
            ranges,
            _find_duplicate_ranges(undecided, window_words, window_words, shard_words),
        )
    duplicates = ranges.filter(col("text").isNull())
    return _merge_adjacent_ranges(
        duplicates.withColumn("end", col("end") + window_words - 1), _ROW_KEY_COLUMNS
    )


def remove_repeated_passages(
    documents: DataFrame, *, window_words: int = 50, shard_words: int = 200_000
) -> DataFrame:
    """Remove the spans that `find_repeated_spans` finds in the input from each row's `text`.

    The remaining text is not rescanned. All rows and other columns are preserved. Adds or replaces
    `n_words` (before removal), `n_removed` and `removed_spans`. Retained words keep their trailing
    whitespace. Texts without duplicates are unchanged, as are null, empty and short texts.
    Duplicates within a document or between rows with the same ID are ignored, and rows with a null
    ID are excluded from matching.
    """
    spans = find_repeated_spans(
        documents, window_words=window_words, shard_words=shard_words
    )
    spans_by_row = spans.groupBy(*_ROW_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("first", "end")))
    )
    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    packed = documents.select(
        struct("*").alias("row"), "doc_id", F.hash("text").alias("version")
    )
    with_spans = _shuffle_hash_join(
        packed, spans_by_row.toDF(*_ROW_KEY_COLUMNS, "spans"), _ROW_KEY_COLUMNS, "left"
    )

    text = col("row.text")
    has_duplicates = col("spans").isNotNull()
    tokenized = evaluate_once(
        with_spans, spaced=when(has_duplicates, split_words_with_whitespace(text))
    )
    retained_slices = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.first", size("spaced")),
        lambda first, end: F.slice("spaced", first + 1, end - first),
    )
    deduplicated_text = rtrim(
        array_join(flatten(retained_slices), ""), lit(WHITE_SPACE)
    )
    removed_spans = coalesce("spans", array())
    lengths = transform(removed_spans, lambda span: span["end"] - span["first"])
    output_cols = {
        "text": when(has_duplicates, deduplicated_text).otherwise(text),
        "n_words": word_count(text),
        "n_removed": aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x),
        "removed_spans": removed_spans,
    }
    return tokenized.select(*unpack_struct("row", documents.columns, **output_cols))
