"""Build a single-layer proximity graph over a block of unit vectors and run range searches on it.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node" (2019).
A graph is stored as a matrix with one row of neighbours per node, padded with the node's own index.
"""

from __future__ import annotations

import numpy as np

from loadlens.llm.hashing import mix64

MAX_DEGREE = 20
NEAR_CANDIDATES = 32
FAR_CANDIDATES = 4
ALPHA = 1.2
BEAM_WIDTH = 8
_MAX_GATHER_ELEMENTS = 1 << 17


def _robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``ALPHA`` times closer to it than to the node."""
    nodes = np.arange(len(distances))[:, None]
    candidates = np.take_along_axis(
        candidates, np.argsort(distances[nodes, candidates], axis=1, kind="stable"), 1
    )
    node_distances = distances[nodes, candidates]
    remaining = candidates != nodes
    selected = []
    for _ in range(degree):
        nearest = np.take_along_axis(
            candidates, remaining.argmax(axis=1, keepdims=True), 1
        )
        selected.append(np.where(remaining.any(axis=1, keepdims=True), nearest, nodes))
        remaining &= ALPHA * distances[selected[-1], candidates] > node_distances
    return np.hstack(selected)


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Build the graph by pruning nearest neighbours for local edges and random nodes for long inter-cluster edges."""
    num_nodes = len(vectors)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    np.fill_diagonal(distances, 0)
    near = np.argpartition(distances, min(NEAR_CANDIDATES, num_nodes - 1), axis=1)[
        :, : NEAR_CANDIDATES + 1
    ]
    far = (
        (mix64(np.arange(num_nodes * FAR_CANDIDATES)) % num_nodes)
        .astype(np.int64)
        .reshape(num_nodes, -1)
    )
    return np.hstack(
        [
            _robust_prune(distances, near, MAX_DEGREE),
            _robust_prune(distances, far, FAR_CANDIDATES),
        ]
    )


def cosine_similarities(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of ``queries[rows[i]]`` and ``vectors[nodes[i]]`` for each ``i``."""
    result = np.empty(len(rows), vectors.dtype)
    batch_size = max(1, _MAX_GATHER_ELEMENTS // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], vectors[nodes[batch]]
        )
    return result


def range_search(
    queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return a boolean query-by-node matrix of matches found with cosine similarity of at least ``min_similarity``.

    Each query runs a narrow greedy beam search from the medoid. The search then expands breadth-first from every
    match, following edges in both directions, until it finds no new nodes within range.
    """
    visited, matches = (np.zeros((len(queries), len(vectors)), bool) for _ in range(2))

    def visit(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = cosine_similarities(queries, vectors, rows, nodes)
        visited[rows, nodes], matches[rows, nodes] = (
            True,
            similarities >= min_similarity,
        )
        return similarities

    active = np.arange(len(queries))
    beam = np.full((len(queries), BEAM_WIDTH), (vectors @ vectors.sum(axis=0)).argmax())
    scores, pending = np.full(beam.shape, -np.inf, vectors.dtype), np.zeros(
        beam.shape, bool
    )
    scores[:, 0], pending[:, 0] = visit(active, beam[:, 0]), True
    while len(active):
        best = np.arange(len(active)), pending.argmax(axis=1)
        pending[best] = False
        neighbours = graph[beam[best]]
        unvisited = ~visited[active[:, None], neighbours]
        similarities = np.full(neighbours.shape, -np.inf, vectors.dtype)
        similarities[unvisited] = visit(
            active[np.nonzero(unvisited)[0]], neighbours[unvisited]
        )
        merged = [
            np.hstack(pair)
            for pair in (
                (beam, neighbours),
                (scores, similarities),
                (pending, unvisited),
            )
        ]
        order = np.argsort(-merged[1], axis=1)[:, :BEAM_WIDTH]
        beam, scores, pending = (
            np.take_along_axis(values, order, 1) for values in merged
        )
        has_pending = pending.any(axis=1)
        active, beam, scores, pending = (
            active[has_pending],
            beam[has_pending],
            scores[has_pending],
            pending[has_pending],
        )

    if queries is vectors:
        visit(*np.diag_indices(len(vectors)))
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[np.arange(len(vectors))[:, None], graph] = True
    adjacency = np.packbits(adjacency | adjacency.T, axis=1)
    rows, nodes = np.nonzero(matches)
    while len(rows):
        frontier = np.zeros((len(queries), adjacency.shape[1]), np.uint8)
        for batch in np.array_split(
            np.arange(len(rows)), 1 + len(rows) // _MAX_GATHER_ELEMENTS
        ):
            query_indices, starts = np.unique(rows[batch], return_index=True)
            frontier[query_indices] |= np.bitwise_or.reduceat(
                adjacency[nodes[batch]], starts
            )
        rows, nodes = np.nonzero(
            np.unpackbits(frontier, axis=1, count=len(vectors)).view(bool) & ~visited
        )
        in_range = visit(rows, nodes) >= min_similarity
        rows, nodes = rows[in_range], nodes[in_range]
    return matches
