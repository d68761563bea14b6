"""Tests for traversing a tree ensemble that is too large for the CPU cache."""

import numpy as np
import pytest

from riskflow.functions import trees

TREES, DEPTH, WIDTH = 41, 12, 5


@pytest.fixture(scope="module")
def forest() -> trees.Trees:
    """Build a forest of complete binary trees with random splits and leaf values."""
    rng = np.random.default_rng(0)
    nodes = np.arange(TREES * (2 ** (DEPTH + 1) - 1))
    is_internal = nodes < TREES * (2**DEPTH - 1)
    return trees.Trees(
        boosted=False,
        tree_count=TREES,
        depth=DEPTH,
        feature=rng.integers(WIDTH, size=len(nodes)),
        threshold=np.where(is_internal, rng.random(len(nodes)), np.inf),
        low=np.where(is_internal, TREES + 2 * nodes, nodes),
        leaf=rng.random(len(nodes)),
    )


def test_large_forest_is_traversed_in_tree_batches(forest, monkeypatch):
    root_batches = []
    original_descend = trees._descend

    def record_roots(ensemble, values, nodes, row_starts, levels):
        if levels == DEPTH:
            root_batches.append(np.unique(nodes))
        return original_descend(ensemble, values, nodes, row_starts, levels)

    monkeypatch.setattr(trees, "_descend", record_roots)
    trees.probabilities(forest, np.zeros((100, WIDTH)))
    assert np.concatenate(root_batches).tolist() == list(range(TREES))
    assert max(map(len, root_batches)) <= TREES // 3


@pytest.mark.parametrize("rows", [0, 1, 3000])
def test_batched_traversal_exactly_matches_naive_traversal(forest, rows):
    features = np.random.default_rng(1).random((rows, WIDTH))
    nodes = np.tile(np.arange(TREES), (rows, 1))
    for _ in range(DEPTH):
        feature_values = np.take_along_axis(features, forest.feature[nodes], axis=1)
        nodes = forest.low[nodes] + (feature_values > forest.threshold[nodes])
    leaf_values = forest.leaf[nodes]
    assert np.array_equal(
        trees.probabilities(forest, features), leaf_values.sum(axis=1) / TREES
    )
    assert np.array_equal(
        trees.cumulative_margins(forest, features), leaf_values.cumsum(axis=1)
    )
