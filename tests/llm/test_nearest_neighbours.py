import math

import numpy as np
import pyarrow as pa
import pytest

from fundspark.llm import queries
from fundspark.llm.nearest_neighbours import build_index, search_index
from fundspark.llm.pruned_graph import NO_NODE, build_graph, robust_prune
from fundspark.sources.folders import materialize
from tests.llm.corpus import make_df
from tests.support import assert_rows, read_raw, collect_rows


def create_embeddings_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def validate_and_compute_recall(result, ids, points, query_ids):
    """Validate scores and rank order, then return recall@10 against brute-force search."""
    rows = sorted(collect_rows(result))
    position_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[position_by_id[query_id]], axis=1)
        true_neighbours = [
            ids[i] for i in np.lexsort((ids, distances)) if ids[i] != query_id
        ][:10]
        _, ranks, neighbours, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[position_by_id[vec_id]] for vec_id in neighbours], rel=1e-12
        )
        hits += len(set(neighbours) & set(true_neighbours))
    assert len(rows) == 10 * len(query_ids)
    return hits / len(rows)


def test_embedding_neighbours_recall_against_brute_force(spark, medium_dir):
    rows = read_raw(medium_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    points = np.array([row["embedding"] for row in rows])
    result = queries.embedding_neighbours(spark, medium_dir)
    assert (
        validate_and_compute_recall(
            result, ids, points, [vec_id for vec_id in ids if vec_id % 100 == 0]
        )
        >= 0.95
    )


def test_recall_with_duplicates_and_dense_cluster_across_shards_and_blocks(
    spark, large_scale
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 24))
    points[0::3] = points[0]
    points[1::3] = points[1] + rng.normal(scale=0.01, size=(500, 24))
    df = create_embeddings_df(spark, enumerate(points.tolist()))
    index = materialize(build_index(df, shard_size=400))
    assert_rows(index.selectExpr("explode(vec_ids)"), [(i,) for i in range(1500)])
    result = search_index(index, df.filter("vec_id % 50 = 0"), block_size=12)
    assert (
        validate_and_compute_recall(
            result, list(range(1500)), points, range(0, 1500, 50)
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [1, 3]),
        (3, [1, -3]),
        (2, [1, 0]),
        (None, [1, 1]),
    ]
    rows += [(5, [1, 2, 3]), *enumerate(invalid_vectors, start=10)]
    df = create_embeddings_df(spark, rows)
    result = search_index(
        materialize(build_index(df)), df.filter("vec_id NOT IN (2, 3)")
    )
    first_query_rows = [(1, 1, 2, 0.0), (1, 2, 3, 3.0), (1, 3, 4, 3.0)]
    assert_rows(
        result, [*first_query_rows, (4, 1, 1, 3.0), (4, 2, 2, 3.0), (4, 3, 3, 6.0)]
    )


@pytest.mark.parametrize(("busy_id", "vectors"), [(1, 5), (1, 300), (0, 300)])
def test_id_with_many_vectors_is_returned_at_most_once(spark, busy_id, vectors):
    rows = [(i, [1, i]) for i in range(1, 15)]
    rows += [(busy_id, [1, 1 + i / 1000]) for i in range(vectors)]
    index = materialize(build_index(create_embeddings_df(spark, rows)))
    result = search_index(index, create_embeddings_df(spark, [(0, [1, 0])]))
    assert_rows(result, [(0, i, i, float(i)) for i in range(1, 11)])


def test_multi_vector_query_returns_ten_distinct_neighbours(spark):
    index = materialize(
        build_index(create_embeddings_df(spark, [(i, [1, i]) for i in range(1, 15)]))
    )
    result = search_index(
        index, create_embeddings_df(spark, [(0, [1, 0]), (0, [1, 0.25])])
    )
    assert_rows(result, [(0, i, i, i - 0.25) for i in range(1, 11)])


def test_handles_empty_input(spark):
    df = create_embeddings_df(spark, [])
    assert search_index(build_index(df), df).isEmpty()


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3, NO_NODE]), (2.5, [1, 2, 3])])
def test_pruning_drops_occluded_neighbour_unless_alpha_is_relaxed(alpha, kept):
    points = np.array([[0.0, 0], [1, 0], [2, 0], [0, 3]])
    candidates = np.array([[3, NO_NODE, 2, 1]])
    assert robust_prune(points, np.array([0]), candidates, 3, alpha).tolist() == [kept]


@pytest.mark.parametrize("size", [1, 2, 300])
def test_graph_has_bounded_degree_and_no_self_loops_or_duplicate_edges(size):
    graph = build_graph(np.random.default_rng(0).normal(size=(size, 8)), 6, 12, 1.2)
    for node, row in enumerate(graph.tolist()):
        neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
        assert len({node, *neighbours}) == len(neighbours) + 1 <= 8
