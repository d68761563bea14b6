"""A trained tree ensemble stored as a node table, with UDFs for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingColumnsError
from riskflow.functions.trees import Trees, as_matrix, probabilities, cumulative_margins
from riskflow.models.families import BOOSTED

# Maximum nodes per model that can be broadcast to the executors (about 130 MB of arrays).
MAX_NODES = 4_000_000

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "low_no": pa.int32(),
        "high_no": pa.int32(),
        "leaf": pa.float64(),
    }
)


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble from one model family.

    ``nodes`` follows ``NODE_SCHEMA``. Node 0 is the root of each tree, and nodes without a feature
    are leaves. A row takes the low branch if its encoded feature is at most the threshold.
    """

    family: str
    nodes: pa.Table
    _broadcasts: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def shared(self, spark: SparkSession, features: Sequence[str]) -> Broadcast:
        """Broadcast the ``compiled`` arrays, caching the broadcast so they are sent only once."""
        cache_key = spark.sparkContext.applicationId, *features
        if cache_key not in self._broadcasts:
            self._broadcasts[cache_key] = spark.sparkContext.broadcast(
                tuple(self.compiled(features))
            )
        return self._broadcasts[cache_key]

    def compiled(self, features: Sequence[str]) -> Trees:
        """Compile the nodes into flat arrays for scoring vectors ordered as in ``features``."""
        missing = set(pc.unique(self.nodes["feature"]).drop_null().to_pylist()) - set(
            features
        )
        if missing:
            raise MissingColumnsError(
                f"the model needs absent features: {', '.join(sorted(missing))}"
            )
        nodes = self.nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        feature_index = pc.index_in(nodes["feature"], pa.array(features, pa.string()))
        is_leaf = feature_index.is_null().to_numpy()

        def get_values(name: str) -> np.ndarray:
            return nodes[name].fill_null(0).to_numpy()

        def build_node_keys(name: str) -> np.ndarray:
            return (get_values("tree_no").astype(np.int64) << 32) + get_values(name)

        child_keys = np.stack(
            [build_node_keys("low_no"), build_node_keys("high_no")], axis=1
        )
        children = np.searchsorted(build_node_keys("node_no"), child_keys)
        levels = [np.flatnonzero(get_values("node_no") == 0)]
        while (internal_nodes := levels[-1][~is_leaf[levels[-1]]]).size:
            levels.append(children[internal_nodes].ravel())
            if sum(map(len, levels)) > len(nodes):
                raise ValueError("the model's nodes do not form trees")
        bfs_order = np.concatenate(levels)
        leaf_mask = is_leaf[bfs_order]
        first_child = len(levels[0]) + 2 * (np.cumsum(~leaf_mask) - 1)
        return Trees(
            boosted=self.family == BOOSTED.name,
            tree_count=len(levels[0]),
            depth=len(levels) - 1,
            feature=feature_index.fill_null(0).to_numpy()[bfs_order].astype(np.intp),
            threshold=np.where(leaf_mask, np.inf, get_values("threshold")[bfs_order]),
            low=np.where(leaf_mask, np.arange(len(bfs_order)), first_child),
            leaf=get_values("leaf")[bfs_order],
        )

    def probability(
        self, spark: SparkSession, vector: Column, features: Sequence[str]
    ) -> Column:
        """Return the fraud probability for an encoded feature array, or null for a null array."""
        broadcast_trees = self.shared(spark, features)
        num_features = len(features)

        @F.arrow_udf("double")
        def fraud_probability(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros(len(vectors))
            scores[is_valid] = probabilities(
                Trees(*broadcast_trees.value), as_matrix(vectors, num_features)
            )
            return pa.array(scores, mask=~is_valid)

        # Mark the UDF nondeterministic so the optimiser never copies it into a pushed-down filter.
        return fraud_probability.asNondeterministic()(vector)

    def margins(
        self, spark: SparkSession, vector: Column, features: Sequence[str]
    ) -> Column:
        """Return the cumulative sum of leaf values after each tree for an encoded feature array."""
        broadcast_trees = self.shared(spark, features)
        num_features = len(features)

        @F.arrow_udf("array<double>")
        def margins_by_tree(vectors: pa.Array) -> pa.Array:
            margin_matrix = cumulative_margins(
                Trees(*broadcast_trees.value), as_matrix(vectors, num_features)
            )
            offsets = (
                np.arange(len(margin_matrix) + 1, dtype=np.int32)
                * margin_matrix.shape[1]
            )
            return pa.ListArray.from_arrays(offsets, margin_matrix.ravel())

        return margins_by_tree.asNondeterministic()(vector)


def probability_by_model(
    spark: SparkSession,
    ensembles: Mapping[str, Ensemble],
    uri: Column,
    vector: Column,
    features: Sequence[str],
) -> Column:
    """Score each row with the ensemble identified by its ``uri``; return null for a null array."""
    broadcasts = {
        model_uri: ensemble.shared(spark, features)
        for model_uri, ensemble in ensembles.items()
    }
    num_features = len(features)

    @F.arrow_udf("double")
    def fraud_probability(uris: pa.Array, vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid()
        scores = np.zeros(len(vectors))
        for model_uri in uris.filter(is_valid).unique().to_pylist():
            model_mask = pc.and_kleene(is_valid, pc.equal(uris, model_uri)).to_numpy(
                zero_copy_only=False
            )
            matrix = as_matrix(vectors.filter(model_mask), num_features)
            scores[model_mask] = probabilities(
                Trees(*broadcasts[model_uri].value), matrix
            )
        return pa.array(scores, mask=~is_valid.to_numpy(zero_copy_only=False))

    return fraud_probability.asNondeterministic()(uri, vector)
