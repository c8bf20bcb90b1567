"""Proximity graph for approximate nearest neighbour search over one shard of vectors.

Based on Subramanya et al., "DiskANN" (NeurIPS 2019). A greedy search finds candidate neighbours for each point, and
robust pruning keeps an edge only if no previously selected neighbour is much closer to its target. Search and
pruning are vectorised over batches of points.
"""

from typing import NamedTuple

import numpy as np

POINTS_PER_BATCH = 256
ENTRY_POINTS = 64
# A beam entry packs distance, node ID and an "expanded" bit into an int64, high to low. This sentinel sorts last.
EMPTY_SLOT = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """Adjacency lists (``edges``, one row per node, padded with the node count) and search entry points."""

    edges: np.ndarray
    entries: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors and cast them to float32."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def scale_and_pad(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors uniformly to a maximum norm of 1 and append a zero row for the sentinel node."""
    vectors = vectors / np.abs(vectors).max()
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1).max(), ((0, 1), (0, 0))
    ).astype(np.float32)


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> Graph:
    """Build the graph in two passes, the first with strict pruning and the second relaxed by ``alpha``.

    Pruning requires a distance metric, which the inner product is not. The graph is therefore built on normalised
    vectors, and magnitudes only matter at search time.
    """
    points = scale_and_pad(normalize_vectors(vectors))
    num_nodes = len(points) - 1
    order = np.random.default_rng(0).permutation(num_nodes)
    # Allow twice the degree during construction to avoid pruning a node on every new edge.
    edges = np.full((num_nodes + 1, 2 * degree), num_nodes, np.int32)
    num_inserted = 1
    for pass_alpha in (1.0, alpha):
        offset = 0
        while offset < num_nodes:
            nodes = order[offset : offset + min(num_inserted, POINTS_PER_BATCH)]
            _, expanded = beam_search(
                points,
                Graph(edges, order[: min(num_inserted, ENTRY_POINTS)]),
                points[nodes],
                beam_width,
            )
            neighbours = robust_prune(
                points, nodes, np.hstack([expanded, edges[nodes]]), degree, pass_alpha
            )
            edges[nodes, :degree], edges[nodes, degree:] = neighbours, num_nodes
            _add_reverse_edges(points, edges, nodes, degree, pass_alpha)
            offset += len(nodes)
            num_inserted = max(num_inserted, offset)
    batches = np.array_split(np.arange(num_nodes), num_nodes // POINTS_PER_BATCH + 1)
    edges = np.vstack(
        [robust_prune(points, nodes, edges[nodes], degree, alpha) for nodes in batches]
    )
    # High-norm vectors dominate inner product search, so always include them as entry points.
    high_norm_nodes = np.argsort(
        -np.linalg.norm(scale_and_pad(vectors)[:num_nodes], axis=1), kind="stable"
    )[:ENTRY_POINTS]
    entry_points = np.union1d(order[:ENTRY_POINTS], high_norm_nodes)
    return Graph(
        edges,
        np.union1d(entry_points, _find_unreachable(edges, entry_points)).astype(
            np.int32
        ),
    )


def beam_search(
    points: np.ndarray, graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``beam_width`` nodes found and the nodes expanded for each query, padded with the sentinel."""
    sentinel = len(points) - 1
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = visited[:, graph.entries] = True
    initial_entries = _encode_beam_entries(
        queries @ points[graph.entries].T, graph.entries
    )
    beams = np.sort(
        np.hstack([initial_entries, np.full((len(queries), beam_width), EMPTY_SLOT)])
    )[:, :beam_width]
    active, expanded = np.arange(len(queries)), []
    while len(active):
        best = (beams[active] & 1).argmin(axis=1)
        nodes = (beams[active, best] & 0xFFFFFFFF) >> 1
        beams[active, best] |= 1
        expanded.append(np.full(len(queries), sentinel))
        expanded[-1][active] = nodes
        neighbours = graph.edges[nodes]
        entries = _encode_beam_entries(
            (points.take(neighbours, axis=0) @ queries[active, :, None])[..., 0],
            neighbours,
        )
        flat_indices = active[:, None] * (sentinel + 1) + neighbours
        entries[visited.ravel()[flat_indices]] = EMPTY_SLOT
        visited.ravel()[flat_indices] = True
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]))[
            :, :beam_width
        ]
        active = active[(merged & 1).min(axis=1) == 0]
    return np.minimum((beams & 0xFFFFFFFF) >> 1, sentinel), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of ``candidates``, nearest first.

    A candidate is pruned once a selected neighbour is ``alpha`` times closer to it than the node is. A candidate
    occluded by a smaller margin is deferred until all unoccluded ones, including long-range edges, are selected.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    candidates = _distinct_per_row(
        np.where(candidates == nodes[:, None], sentinel, candidates), sentinel
    )
    vectors = points.take(candidates, axis=0)
    node_dist = np.where(
        candidates == sentinel, np.inf, 1 - (vectors @ points[nodes, :, None])[..., 0]
    )
    inner_products = vectors @ vectors.transpose(0, 2, 1).copy()
    priority = node_dist.copy()
    neighbours = np.full((len(nodes), degree), sentinel, np.int32)
    for slot in range(degree):
        best = priority.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(priority[rows, best]), candidates[rows, best], sentinel
        )
        neighbour_dist = 1 - inner_products[rows, best]
        np.maximum(
            priority,
            node_dist + np.float32(4) * (neighbour_dist <= node_dist),
            out=priority,
        )
        priority[alpha**2 * neighbour_dist <= node_dist] = priority[rows, best] = np.inf
    return neighbours


def _encode_beam_entries(inner_products: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack distances and node IDs into int64 sort keys. Positive floats sort in the same order as their bits."""
    return (2 - inner_products).view(np.int32).astype(np.int64) << 32 | nodes.astype(
        np.int64
    ) << 1


def _distinct_per_row(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Deduplicate the nodes in each row and trim the padding to fit the longest row."""
    nodes = np.sort(nodes)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    return np.sort(nodes)[:, : (nodes != sentinel).sum(axis=1).max(initial=1)]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add reverse edges for ``nodes`` in place, pruning adjacency lists that exceed their capacity."""
    sentinel = len(points) - 1
    capacity = edges.shape[1]
    rows, slots = np.nonzero(edges[nodes] != sentinel)
    edge_targets = edges[nodes[rows], slots]
    order = np.argsort(edge_targets, kind="stable")
    targets, offsets, counts = np.unique(
        edge_targets[order], return_index=True, return_counts=True
    )
    incoming = np.full((len(targets), counts.max(initial=0)), sentinel, np.int32)
    target_idx = np.repeat(np.arange(len(targets)), counts)
    incoming[target_idx, np.arange(len(order)) - offsets[target_idx]] = nodes[
        rows[order]
    ]
    merged = _distinct_per_row(np.hstack([edges[targets], incoming]), sentinel)
    edges[targets, : merged.shape[1]] = merged[:, :capacity]
    overflow_rows = np.flatnonzero((merged[:, capacity:] != sentinel).any(axis=1))
    for start in range(0, len(overflow_rows), POINTS_PER_BATCH):
        batch = overflow_rows[start : start + POINTS_PER_BATCH]
        edges[targets[batch], :degree] = robust_prune(
            points, targets[batch], merged[batch], degree, alpha
        )
        edges[targets[batch], degree:] = sentinel


def _find_unreachable(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return np.flatnonzero(~visited)
