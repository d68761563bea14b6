"""Vectorized tree ensemble inference on an Arrow batch of encoded rows.

An ensemble has thousands to millions of nodes, far too many for a generated ``CASE`` expression,
so the trees are traversed with array lookups inside the scoring task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Process trees and rows in blocks small enough for their nodes and (row, tree) cursors to fit in
# the CPU cache. A full deep forest is far too large to fit.
_GROUP_NODES = 75_000
_CURSORS = 12_800
# Number of levels to traverse before filtering out cursors that have reached a leaf.
_LEVELS_PER_SWEEP = 7


class Trees(NamedTuple):
    """All nodes of an ensemble as flat arrays in level order, roots first.

    ``low`` is the index of a node's left child, and the right child directly follows it. A leaf is
    its own left child and has an infinite threshold, so a cursor that reaches it stays there.
    """

    boosted: bool
    tree_count: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    leaf: np.ndarray


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert the non-null entries of an ``array<double>`` column to a rows-by-features matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def probabilities(trees: Trees, matrix: np.ndarray) -> np.ndarray:
    """Predict fraud probabilities: a forest's mean leaf value, or the sigmoid of a boosted sum."""
    chunk_sums = [
        leaf_values.sum(axis=1) for leaf_values in _iter_leaf_values(trees, matrix)
    ]
    total = np.concatenate(chunk_sums) if chunk_sums else np.empty(0)
    if trees.boosted:
        return 1 / (1 + np.exp(-np.maximum(total, -700)))
    return total / trees.tree_count


def cumulative_margins(trees: Trees, matrix: np.ndarray) -> np.ndarray:
    """Return each row's cumulative leaf values; column ``t`` sums the first ``t + 1`` trees."""
    chunk_sums = [
        leaf_values.cumsum(axis=1) for leaf_values in _iter_leaf_values(trees, matrix)
    ]
    return np.concatenate(chunk_sums) if chunk_sums else np.empty((0, trees.tree_count))


def _iter_leaf_values(trees: Trees, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a rows-by-trees matrix of leaf values for each chunk of rows."""
    num_trees = trees.tree_count
    width = matrix.shape[1]
    tree_groups = np.array_split(
        np.arange(num_trees), max(1, min(num_trees, len(trees.low) // _GROUP_NODES))
    )
    chunk_size = max(1, _CURSORS // max(1, len(tree_groups[0])))
    initial_cursors = [
        (
            np.tile(tree_ids, chunk_size),
            np.repeat(np.arange(chunk_size) * width, len(tree_ids)),
        )
        for tree_ids in tree_groups
    ]
    for start in range(0, len(matrix), chunk_size):
        chunk = matrix[start : start + chunk_size]
        values, leaf_values = chunk.ravel(), []
        for group, (roots, row_starts) in zip(tree_groups, initial_cursors):
            num_cursors = len(chunk) * len(group)
            nodes = _descend(
                trees,
                values,
                roots[:num_cursors],
                row_starts[:num_cursors],
                trees.depth,
            )
            leaf_values.append(
                _take_unchecked(trees.leaf, nodes).reshape(len(chunk), len(group))
            )
        yield np.concatenate(leaf_values, axis=1)


def _descend(
    trees: Trees,
    values: np.ndarray,
    nodes: np.ndarray,
    row_starts: np.ndarray,
    levels: int,
) -> np.ndarray:
    for _ in range(min(levels, _LEVELS_PER_SWEEP)):
        feature_values = _take_unchecked(
            values, row_starts + _take_unchecked(trees.feature, nodes)
        )
        nodes = _take_unchecked(trees.low, nodes) + (
            feature_values > _take_unchecked(trees.threshold, nodes)
        )
    if levels > _LEVELS_PER_SWEEP:
        active_idx = np.flatnonzero(_take_unchecked(trees.low, nodes) != nodes)
        remaining_levels = levels - _LEVELS_PER_SWEEP
        nodes[active_idx] = _descend(
            trees, values, nodes[active_idx], row_starts[active_idx], remaining_levels
        )
    return nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for in-range indices; wrap mode is twice as fast as bounds checks."""
    return values.take(indices, mode="wrap")


# Pickle this module by value with scoring tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
