"""Decision tree training on a bounded sample, local to the task that holds the sample."""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Bins per feature, matching the default for Spark ML's tree learners.
BINS = 32


def compute_bin_edges(matrix: np.ndarray) -> np.ndarray:
    """Compute the upper edges of ``BINS`` quantile bins per feature; unused edges are inf.

    Each edge is the midpoint of two adjacent values. Features with at most ``BINS`` distinct
    values get one bin per value.
    """
    if not np.isfinite(matrix).all():
        raise ValueError("cannot learn from features that are not finite")
    bin_edges = np.full((matrix.shape[1], BINS), np.inf)
    for feature_idx, column in enumerate(matrix.T):
        values, counts = np.unique(column, return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > BINS:
            quantile_idx = np.searchsorted(
                counts.cumsum(), np.arange(1, BINS) * len(column) / BINS
            )
            lower_idx = np.unique(np.minimum(quantile_idx, lower_idx[-1]))
        bin_edges[feature_idx, : len(lower_idx)] = (
            values[lower_idx] + values[lower_idx + 1]
        ) / 2
    return bin_edges


def bin_features(matrix: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Map each feature value to its bin index."""
    columns = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, matrix.T)
    ]
    return np.stack(columns, axis=1, dtype=np.uint8, casting="unsafe")


def fit_random_tree(
    bins: np.ndarray,
    labels: np.ndarray,
    bin_edges: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a tree on 0/1 labels and return its feature indices and node values in level order.

    Internal nodes hold a feature index and a threshold; leaves hold -1 and the fraud rate.

    Each node samples sqrt(num_features) features and picks the split that most reduces Gini
    impurity, or becomes a leaf if no split reduces it. The result is independent of row order.
    A node's feature sample depends only on its path, so changing one branch does not affect others.
    """
    num_features = len(bin_edges)
    max_features = math.ceil(math.sqrt(len(bin_edges)))
    row_idx = np.arange(len(labels))
    node_ids = np.zeros(len(labels), np.intp)
    level_features = []
    level_values = []
    random_keys = rng.random((1, num_features))
    while num_nodes := len(random_keys):
        sampled_features = np.sort(random_keys.argsort(axis=1)[:, :max_features])
        candidate_bins = bins[row_idx[:, None], sampled_features[node_ids]]
        best_col, split_bin, gain, fraud_rate = _find_best_splits(
            candidate_bins, labels[row_idx], node_ids, num_nodes
        )
        feature_idx = sampled_features[np.arange(num_nodes), best_col]
        is_split = (gain > 0) & (len(level_features) < max_depth)
        level_features.append(np.where(is_split, feature_idx, -1))
        level_values.append(
            np.where(is_split, bin_edges[feature_idx, split_bin], fraud_rate)
        )
        row_idx = row_idx[is_split[node_ids]]
        node_ids = node_ids[is_split[node_ids]]
        node_ids = 2 * (is_split.cumsum() - 1)[node_ids] + (
            bins[row_idx, feature_idx[node_ids]] > split_bin[node_ids]
        )
        random_keys = (
            random_keys[is_split][:, None] + rng.random((2, num_features))
        ).reshape(-1, num_features) % 1
    return np.concatenate(level_features, dtype=np.int32), np.concatenate(level_values)


def _find_best_splits(
    bins: np.ndarray, labels: np.ndarray, node_ids: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best column of ``bins``, split bin, gain and fraud rate."""
    num_features = bins.shape[1]
    histogram_idx = (
        (labels * num_nodes + node_ids)[:, None] * num_features
        + np.arange(num_features)
    ) * BINS + bins
    histogram = np.bincount(
        histogram_idx.ravel(), minlength=2 * num_nodes * num_features * BINS
    )
    left_non_fraud, left_fraud = (
        histogram.reshape(-1, BINS).cumsum(axis=1).reshape(2, num_nodes, -1)
    )
    left_total = (left_non_fraud + left_fraud).astype(np.float64)
    node_fraud = left_fraud[:, -1:]
    node_total = left_total[:, -1:]
    # Within a node, this is proportional to the impurity decrease.
    gains = (left_fraud * node_total - node_fraud * left_total) ** 2 / (
        left_total * (node_total - left_total)
    ).clip(1)
    return (
        *np.divmod(gains.argmax(axis=1), BINS),
        gains.max(axis=1),
        (node_fraud / node_total).ravel(),
    )


# Pickle this module by value with training tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
