"""Vantage-point trees over distinct 64-bit fingerprints, using Hamming distance (Yianilos, SODA 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

VANTAGE_TRIALS = 8
TRIAL_POINTS = 512


class Branch(NamedTuple):
    """Internal node. ``inner`` holds the points within ``radius`` of the vantage point. Leaves are stored as indices."""

    vantage: np.uint64
    radius: int
    inner: "Branch | int"
    outer: "Branch | int"


def hamming_distances(points: np.ndarray, others: np.ndarray | np.uint64) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count(points ^ others)


def build_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[Branch | int, list[np.ndarray]]:
    """Build a tree over distinct points and return its root and the points in each leaf."""
    leaves = []

    def build_subtree(members: np.ndarray) -> Branch | int:
        if len(members) <= leaf_size:
            leaves.append(members)
            return len(leaves) - 1
        # Pick the candidate with the highest distance variance, so fewer points lie near the boundary.
        candidates = members[:: max(len(members) // VANTAGE_TRIALS, 1)]
        variances = hamming_distances(
            candidates[:, None], members[:: max(len(members) // TRIAL_POINTS, 1)]
        ).var(axis=1)
        vantage = candidates[variances.argmax()]
        distances = hamming_distances(members, vantage)
        radius = int(
            np.abs(np.cumsum(np.bincount(distances))[:-1] - len(members) / 2).argmin()
        )
        return Branch(
            vantage,
            radius,
            build_subtree(members[distances <= radius]),
            build_subtree(members[distances > radius]),
        )

    return build_subtree(np.sort(points)), leaves


def route_to_leaves(
    root: Branch | int, points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf reached, yield its index, the ``points`` assigned to it, and the query points that must search it.

    By the triangle inequality, a point can match across a boundary only if it lies within ``max_distance`` of it.
    Queries cross in both directions. ``points`` cross only outwards, as queries, so each close pair is compared once.
    """
    stack = [(root, points, queries)]
    while stack:
        node, points, queries = stack.pop()
        if not len(points) and not len(queries):
            continue
        if isinstance(node, int):
            yield node, points, queries
            continue
        point_dists = hamming_distances(points, node.vantage)
        query_dists = hamming_distances(queries, node.vantage)
        is_inner = point_dists <= node.radius
        min_outer_dist = max(node.radius + 1 - max_distance, 0)
        outer_queries = np.append(
            points[is_inner & (point_dists >= min_outer_dist)],
            queries[query_dists >= min_outer_dist],
        )
        stack.append((node.outer, points[~is_inner], outer_queries))
        stack.append(
            (
                node.inner,
                points[is_inner],
                queries[query_dists <= node.radius + max_distance],
            )
        )
