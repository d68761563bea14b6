"""Connected components of a graph stored as an edge table.

Large-star and small-star steps alternate, as in Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), but each step contracts a whole batch of neighbourhoods at once, which needs
far fewer iterations. High-degree nodes are salted across several batches to avoid skew.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.arrays import component_minima
from riskflow.llm.tasks import map_batches, numbers
from riskflow.operators.joins import lookup_summary
from riskflow.sources.scratch import Stored, store

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: Stored, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node in its component.

    Nodes that are themselves the minimum of their component are omitted. ``edges`` must match
    ``EDGE_SCHEMA``, with ``parent`` as the smaller endpoint of each edge.
    """
    while True:
        num_partitions = max(1, math.ceil(edges.row_count / links_per_task))
        edges = store(_small_star(edges.rows, num_partitions))
        if num_partitions == 1 or _is_star_forest(edges.rows):
            return edges.rows.withColumnRenamed("parent", "component_id")
        edges = store(_large_star(edges.rows, 2 * num_partitions, links_per_task))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    return dict(zip(("node", "parent"), component_minima(left, right)))


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Co-locate each node's parent edges and contract them so only the smallest parent remains."""

    def contract_edges(batches):
        endpoints = [
            (numbers(batch, "node"), numbers(batch, "parent")) for batch in batches
        ]
        if endpoints:
            yield to_star_edges(*map(np.concatenate, zip(*endpoints)))

    partitioned_df = edges.repartition(num_partitions, "node").select("node", "parent")
    return map_batches(partitioned_df, contract_edges, EDGE_SCHEMA)


def _large_star(
    edges: DataFrame, num_partitions: int, links_per_task: int
) -> DataFrame:
    """Co-locate each node's child and parent edges and reattach the children to an ancestor."""
    hubs_df = (
        edges.groupBy(F.col("parent").alias("at"))
        .agg(F.ceil(2 * F.count("*") / links_per_task).alias("salts"))
        .filter("salts > 1")
    )
    endpoints_df = edges.select("*", F.explode(F.array("node", "parent")).alias("at"))
    num_salts = F.coalesce("salts", F.lit(1))
    hashed_salt = F.array(F.pmod(F.xxhash64("node"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salt = F.when(F.col("at") == F.col("parent"), hashed_salt).otherwise(all_salts)
    salted_df = lookup_summary(endpoints_df, hubs_df, ["at"]).withColumn(
        "salt", F.explode(salt)
    )

    def compress_paths(batches):
        columns = [
            [numbers(batch, name) for name in batch.schema.names] for batch in batches
        ]
        if columns:
            node, parent, endpoint = map(np.concatenate, zip(*columns))
            star_edges = to_star_edges(node, parent)
            # The parent's partition owns each edge; other copies are only used to find ancestors.
            is_owned = np.isin(
                star_edges["node"],
                [node[endpoint == parent], parent[endpoint == parent]],
            )
            yield {name: values[is_owned] for name, values in star_edges.items()}

    partitioned_df = salted_df.repartition(num_partitions, "at", "salt").select(
        "node", "parent", "at"
    )
    return map_batches(partitioned_df, compress_paths, EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints_df = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_child = 1 AND links > 1").isEmpty()
