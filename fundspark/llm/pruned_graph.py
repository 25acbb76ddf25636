"""Build and search one shard's robust-pruned neighbour graph (Subramanya et al., 2019) in NumPy.

Searches are vectorized over a batch of queries, and points are inserted in batches that double in
size. Node lists are padded with `NO_NODE`, and distances are squared internally.
"""

from collections.abc import Iterator

import numpy as np

NO_NODE = -1
# Searches start from the first nodes, which are random points. Multiple entry points keep a search
# from getting stuck in a dense cluster whose nodes mostly link to each other.
_ENTRY_NODES = 16
# Maximum total elements in a batch's candidate vectors, which bounds memory at any dimension.
_MAX_BATCH_ELEMENTS = 4_000_000


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    # Clamp overflows so they still sort before the padding, whose distance is infinite.
    return np.minimum(
        np.einsum("...d,...d->...", vectors, vectors), np.finfo(vectors.dtype).max
    )


def _iter_batch_slices(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    batch_size = max(1, _MAX_BATCH_ELEMENTS // elements_per_row)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `beam_width` best nodes, nearest first, and all its expanded nodes."""
    beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
    distances = np.full(beam.shape, np.inf)
    in_frontier = np.zeros(beam.shape, bool)
    # `NO_NODE` indexes the extra last column, so padding always counts as seen.
    seen = np.zeros((len(queries), len(graph) + 1), bool)
    seen[:, NO_NODE] = True
    active, expanded = np.arange(len(queries)), []
    candidates = np.tile(
        np.arange(min(_ENTRY_NODES, len(graph)), dtype=np.int32), (len(queries), 1)
    )

    while len(active):
        is_new = ~seen[active[:, None], candidates]
        query_idx = active[np.nonzero(is_new)[0]]
        node_ids = candidates[is_new]
        seen[query_idx, node_ids] = True
        candidate_distances = np.full(candidates.shape, np.inf)
        candidate_distances[is_new] = _squared_norms(
            points[node_ids] - queries[query_idx]
        )

        additions = (np.where(is_new, candidates, NO_NODE), candidate_distances, is_new)
        current = (beam[active], distances[active], in_frontier[active])
        merged = [np.hstack(pair) for pair in zip(current, additions)]
        nearest = np.argsort(merged[1], axis=1, kind="stable")[:, :beam_width]
        nearest += np.arange(len(active))[:, None] * merged[1].shape[1]
        beam[active], distances[active], in_frontier[active] = (
            arr.take(nearest) for arr in merged
        )

        active = active[in_frontier[active].any(axis=1)]
        slots = in_frontier[active].argmax(axis=1)
        in_frontier[active, slots] = False
        next_nodes = np.full(len(queries), NO_NODE, np.int32)
        next_nodes[active] = beam[active, slots]
        expanded.append(next_nodes)
        candidates = graph[next_nodes[active]]
    return beam, np.stack(expanded, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its distinct candidates.

    Repeatedly selects the nearest remaining candidate, then prunes the candidates that are at least
    `alpha` times closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
    num_candidates = candidates.shape[1]
    for batch in _iter_batch_slices(
        len(nodes), num_candidates * max(num_candidates, points.shape[1])
    ):
        batch_candidates = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        offsets = points[batch_candidates] - points[nodes[batch], None]
        dist_to_node = _squared_norms(offsets)
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        remaining = batch_candidates != NO_NODE
        for slot in range(degree):
            nearest = np.where(remaining, dist_to_node, np.inf).argmin(axis=1)
            neighbours[batch, slot] = np.where(
                remaining[rows, nearest], batch_candidates[rows, nearest], NO_NODE
            )
            dist_to_nearest = (
                dist_to_node
                + dist_to_node[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            remaining &= alpha**2 * dist_to_nearest > dist_to_node
            remaining[rows, nearest] = False
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
):
    """Add reverse edges for `new_nodes` in place, pruning nodes whose adjacency lists overflow."""
    rows, slots = np.nonzero(graph[new_nodes] != NO_NODE)
    order = np.argsort(graph[new_nodes[rows], slots], kind="stable")
    src = new_nodes[rows][order]
    dst = graph[new_nodes[rows], slots][order]
    nodes, first_idx, inverse = np.unique(dst, return_index=True, return_inverse=True)
    insert_slots = (
        np.count_nonzero(graph[dst] != NO_NODE, axis=1)
        + np.arange(len(dst))
        - first_idx[inverse]
    )

    capacity = graph.shape[1]
    extended = np.full(
        (len(nodes), max(capacity, insert_slots.max()) + 1), NO_NODE, np.int32
    )
    extended[:, :capacity] = graph[nodes]
    extended[inverse, insert_slots] = src
    graph[nodes] = extended[:, :capacity]
    overflows = extended[:, capacity] != NO_NODE
    graph[nodes[overflows], :degree] = robust_prune(
        points, nodes[overflows], extended[overflows], degree, alpha
    )
    graph[nodes[overflows], degree:] = NO_NODE


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build each point's adjacency list: up to `degree` pruned neighbours, plus the next point.

    The points must be distinct and in random order. The edges to the next point form a ring, which
    guarantees that every point is reachable.
    """
    # Spare slots buffer reverse edges, so a node isn't re-pruned on every insertion.
    graph = np.full((len(points), degree + degree // 2 + 1), NO_NODE, np.int32)
    num_inserted = 1
    max_batch_size = min(512, len(points) // 16 + 1)
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(len(points), 2 * num_inserted, num_inserted + max_batch_size),
        )
        _, candidates = _beam_search(
            points, graph[:num_inserted], points[new_nodes], beam_width
        )
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, graph, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)

    nodes = np.arange(len(points), dtype=np.int32)
    graph = robust_prune(points, nodes, graph, degree, alpha)
    successors = np.roll(nodes, -1)[:, None]
    has_ring_edge = (graph == successors).any(axis=1, keepdims=True) | (
        len(points) == 1
    )
    return np.hstack([graph, np.where(has_ring_edge, NO_NODE, successors)])


def find_nearest_nodes(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of `(query index, node, Euclidean distance)` for each query's final beam."""
    for batch in _iter_batch_slices(
        len(queries), max(len(points) // 8, beam_width * points.shape[1])
    ):
        beam, _ = _beam_search(points, graph, queries[batch], beam_width)
        rows, slots = np.nonzero(beam != NO_NODE)
        query_idx = rows + batch.start
        node_ids = beam[rows, slots]
        yield query_idx, node_ids, np.linalg.norm(
            points[node_ids] - queries[query_idx], axis=1
        )
