"""Approximate nearest neighbour search by Euclidean distance over sharded robust-pruned graphs.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates can't
cause skew. Each shard's graph is built in a single task (see `pruned_graph`). The index is a plain
table with one row per node, which can be saved and searched later. Query blocks are replicated to
every shard, and the per-shard results are merged for each query.

Vectors that are null, empty or all zero, or that contain a null or non-finite value, are ignored,
as are rows with a null id. Only vectors of the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundspark.llm.batches import to_list_array
from fundspark.llm.pruned_graph import build_graph, find_nearest_nodes
from fundspark.operators.joins import lookup_join
from fundspark.operators.rows import evaluate_once
from fundspark.sources.folders import materialize

_INDEX_SCHEMA = (
    "dimensions int, shard bigint, node int, "
    "vec_ids array<bigint>, vector array<double>, neighbours array<int>"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite & exists("vector", lambda x: x != 0) & col("vec_id").isNotNull()
    )
    return evaluate_once(df.filter(is_valid), dimensions=size("vector"))


def _assign_partitions(
    vectors: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with a hash-based `partition_col`, and the `parts` count per dimension."""
    num_partitions = ceil(F.count("*") / partition_size).alias("parts")
    counts = materialize(vectors.groupBy("dimensions").agg(num_partitions))
    with_counts = lookup_join(vectors, counts, ["dimensions"], spread_by="vec_id")
    return (
        with_counts.withColumn(partition_col, pmod(xxhash64("vec_id"), "parts")).drop(
            "parts"
        ),
        counts,
    )


def _replicate_to_partitions(
    df: DataFrame, counts: DataFrame, partition_col: str, salt_col: str
) -> DataFrame:
    with_counts = lookup_join(df, counts, ["dimensions"], spread_by=salt_col)
    partition_ids = explode(sequence(lit(0).cast("bigint"), col("parts") - 1))
    return with_counts.withColumn(partition_col, partition_ids).drop("parts")


def _repartition_and_group(df: DataFrame, *key_cols: str) -> GroupedData:
    """Group with a fixed partition count, so AQE can't coalesce small but CPU-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *key_cols).groupBy(*key_cols)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _index_shard(
    shard: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share one node, with ids in ascending order."""
    points, inverse = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    node_ids = np.random.default_rng(0).permutation(len(points))
    points = points[np.argsort(node_ids)]
    ids = shard["vec_id"].to_numpy()
    node_columns = {
        "node": np.arange(len(points), dtype=np.int32),
        "vec_ids": to_list_array(
            ids[np.lexsort((ids, node_ids[inverse]))], np.bincount(node_ids[inverse])
        ),
        "vector": _matrix_to_list_array(points),
        "neighbours": _matrix_to_list_array(
            build_graph(points, degree, beam_width, alpha)
        ),
    }
    key_columns = {
        name: pa.repeat(shard[name][0], len(points)) for name in ("dimensions", "shard")
    }
    return pa.table(key_columns | node_columns)


def build_index(
    vectors: DataFrame,
    *,
    shard_size: int = 4096,
    degree: int = 32,
    build_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index every valid `(vec_id, embedding)` row, ignoring other columns and duplicate rows.

    Each shard holds about `shard_size` vectors. Larger shards take longer to build but make
    searches cheaper. A greedy search with beam width `build_width` finds each node's candidate
    neighbours, and robust pruning with relaxation factor `alpha` keeps up to `degree` of them.
    """
    sharded, _ = _assign_partitions(_filter_valid_vectors(vectors), "shard", shard_size)

    def index_shard(shard: pa.Table) -> pa.Table:
        return _index_shard(shard, degree, build_width, alpha)

    return _repartition_and_group(
        sharded.distinct(), "dimensions", "shard"
    ).applyInArrow(index_shard, _INDEX_SCHEMA)


def _select_nearest_pairs(
    query_idx: np.ndarray, vec_ids: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's `count` nearest distinct ids, each at minimum distance."""
    order = np.lexsort((vec_ids, distances, query_idx))
    _, first_idx = np.unique(
        np.column_stack((query_idx, vec_ids))[order], axis=0, return_index=True
    )
    order = order[np.sort(first_idx)]
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam_width: int
) -> pa.Table:
    """Return the `count` nearest distinct ids found for each query, excluding self-matches."""
    if not len(nodes) or not len(queries):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    query_ids = queries["vec_id"].to_numpy()
    # Ties go to the smaller id, so only a node's first `count + 1` ids can appear in the results.
    leading_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, count + 1)
    points, graph, query_vectors = map(
        _to_matrix, (nodes["vector"], nodes["neighbours"], queries["vector"])
    )

    def select_top_hits(
        query_idx: np.ndarray, node_ids: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, pa.Table]:
        ids = leading_ids.take(node_ids)
        hit_idx = pc.list_parent_indices(ids).to_numpy()
        vec_ids = ids.flatten().to_numpy()
        not_self = vec_ids != query_ids[query_idx[hit_idx]]
        query_idx = query_idx[hit_idx[not_self]]
        vec_ids = vec_ids[not_self]
        distances = distances[hit_idx[not_self]]
        top_idx = _select_nearest_pairs(query_idx, vec_ids, distances, count)
        hits = pa.table(
            [query_ids[query_idx], vec_ids, distances], schema=_SEARCH_RESULT_SCHEMA
        )
        return query_idx[top_idx], hits.take(top_idx)

    results = []
    is_complete = np.zeros(len(query_vectors), bool)
    for beams in find_nearest_nodes(points, graph, query_vectors, beam_width):
        query_idx, hits = select_top_hits(*beams)
        is_complete |= np.bincount(query_idx, minlength=len(query_vectors)) == count
        results.append(hits.filter(is_complete[query_idx]))
    # A few ids with many vectors each can fill a beam. Fall back to brute force for those queries.
    all_nodes = np.arange(len(points))
    for i in np.flatnonzero(~is_complete):
        distances = np.linalg.norm(points - query_vectors[i], axis=1)
        results.append(
            select_top_hits(np.full(len(points), i), all_nodes, distances)[1]
        )
    return pa.concat_tables(results).combine_chunks()


def search_index(
    index: DataFrame,
    queries: DataFrame,
    *,
    count: int = 10,
    beam_width: int = 96,
    block_size: int = 16384,
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each valid `(vec_id, embedding)` query.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact distance in double
    precision. Self-matches are excluded, ties go to the smaller id, and a query with fewer than
    `count` candidates gets them all. Queries are deduplicated, and each id pair appears once, at
    its minimum distance. A wider beam improves recall. Each task searches one shard with about
    `block_size` queries.

    The index is read twice, so materialize it first.
    """
    shard_counts = materialize(
        index.groupBy("dimensions").agg((F.max("shard") + 1).alias("parts"))
    )
    query_blocks, block_counts = _assign_partitions(
        _filter_valid_vectors(queries).distinct(), "block", block_size
    )
    key_cols = ("dimensions", "shard", "block")
    grouped_nodes = _repartition_and_group(
        _replicate_to_partitions(index, block_counts, "block", "node"), *key_cols
    )
    grouped_queries = _repartition_and_group(
        _replicate_to_partitions(query_blocks, shard_counts, "shard", "vec_id"),
        *key_cols,
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, count, max(beam_width, count + 1))

    hits = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_shard, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= count)
