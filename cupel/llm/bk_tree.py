"""Burkhard-Keller (BK) trees over 64-bit values, with many trees stored in shared flat arrays.

Each edge is labelled with the Hamming distance between parent and child, and a parent has at most
one child per distance. If a query is ``d`` bits from a node, the triangle inequality limits matches
within ``radius`` to the edges from ``d - radius`` to ``d + radius``, so all others are pruned.
"""

from typing import NamedTuple

import numpy as np

from cupel.llm.arrays import expand_ranges

BITS = 64


class BKForest(NamedTuple):
    """A forest of BK-trees. Tree ``n`` spans nodes ``offsets[n]:offsets[n + 1]``, root first.

    ``parents`` are relative to the root, so each tree can be stored and moved independently.
    """

    values: np.ndarray
    offsets: np.ndarray
    parents: np.ndarray
    distances: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(values: np.ndarray, offsets: np.ndarray) -> BKForest:
    """Build one tree per run of distinct values, inserting all values one level at a time."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots.copy()
    distances = np.zeros(len(values), np.int8)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    while len(pending):
        distances[pending] = hamming_distance(values[pending], values[parents[pending]])
        edge_keys = _edge_key(parents[pending], distances[pending])
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return BKForest(values, offsets, parents - roots, distances)


def search_forest(
    forest: BKForest, queries: np.ndarray, tree_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with every value in its tree within Hamming distance ``radius``."""
    roots = np.repeat(forest.offsets[:-1], np.diff(forest.offsets))
    edge_keys = _edge_key(roots + forest.parents, forest.distances)
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    matches = [(queries[:0], queries[:0])]
    nodes = forest.offsets[tree_ids]
    while len(nodes):
        distance = hamming_distance(queries, forest.values[nodes])
        is_match = distance <= radius
        matches.append((queries[is_match], forest.values[nodes[is_match]]))
        low = np.searchsorted(
            edge_keys, _edge_key(nodes, np.maximum(distance - radius, 1))
        )
        high = np.searchsorted(
            edge_keys, _edge_key(nodes, np.minimum(distance + radius, BITS)), "right"
        )
        queries = np.repeat(queries, high - low)
        nodes = children[expand_ranges(low, high - low)]
    matched_queries, matched_values = map(np.concatenate, zip(*matches))
    return matched_queries, matched_values


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (BITS + 1) + distances
