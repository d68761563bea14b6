"""Load and process any number of stored models in size-limited groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.models import stored
from riskflow.models.ensemble import MAX_NODES
from riskflow.models.stored import Model
from riskflow.operators.joins import lookup
from riskflow.sources.scratch import materialize

# Limits on the models held in memory at once. A group accepts its first model regardless of size.
GROUP_MODELS = 16
GROUP_NODES = 2 * MAX_NODES


class ModelCache:
    """Lazily loads and caches models from a ``stored_models`` table.

    The latest group stays cached, since a URI always identifies the same model. A stream that
    replaces ``table`` for every batch therefore broadcasts each model only once.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self._loaded: dict[str, Model] = {}

    def sizes(self) -> DataFrame:
        """Return the ``model_uri`` and ``node_count`` of every stored model."""
        return self.table.select(
            "model_uri", F.size("nodes.node_no").alias("node_count")
        )

    def groups(self, requested_df: DataFrame) -> list[list[str]]:
        """Group the requested URIs that have a stored model; return one empty group if none do."""
        sizes = lookup(
            requested_df.select("model_uri").distinct(),
            self.sizes(),
            ["model_uri"],
            "inner",
        )
        return group_models_by_size(sizes.collect())

    def load(self, uris: Sequence[str]) -> dict[str, Model]:
        """Return a group's models by URI, skipping any that are not stored."""
        uncached_uris = [uri for uri in uris if uri not in self._loaded]
        if uncached_uris:
            models = self._loaded | stored.load(self.table, uncached_uris)
            sizes = [(uri, len(model.ensemble.nodes)) for uri, model in models.items()]
            retained_uris = (
                models
                if len(group_models_by_size(sizes)) == 1
                else models.keys() & uris
            )
            self._loaded = {uri: models[uri] for uri in retained_uris}
        return {uri: self._loaded[uri] for uri in uris if uri in self._loaded}


def group_models_by_size(sizes: Iterable[tuple[str, int]]) -> list[list[str]]:
    """Split (URI, node count) pairs into groups of URIs within the model and node limits."""
    groups: list[list[str]] = [[]]
    total_nodes = 0
    for uri, node_count in sorted(sizes):
        if groups[-1] and (
            len(groups[-1]) == GROUP_MODELS or total_nodes + node_count > GROUP_NODES
        ):
            groups.append([])
            total_nodes = 0
        groups[-1].append(uri)
        total_nodes += node_count
    return groups


def process_model_groups(
    groups: list[list[str]], process_group: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Union the results of all groups, materializing each before the next group is loaded."""
    if len(groups) == 1:
        return process_group(groups[0])
    return reduce(
        DataFrame.unionByName, (materialize(process_group(uris)) for uris in groups)
    )
