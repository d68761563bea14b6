"""Exact top-k maximum inner product search using dual cover trees.

A top-level cover tree is built from a bounded sample. Its leaves are the cells that partition both
data and queries. Oversized cells are hash-partitioned into several blocks, and each block gets its
own tree. Each query block first probes one data block in its own cell, which gives a lower bound
on each query's k-th best score. It is then sent only to cells whose score upper bound, derived
from the covering radius, reaches the lowest of those bounds. A dual-tree traversal runs there.

Pruning effectiveness depends on the data. With unclustered, high-dimensional data, every query
block has to be compared with every data block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.literals import create_small_df
from riskflow.llm import arrays
from riskflow.llm.cover_tree import Balls, CoverTree, TopKSearch
from riskflow.llm.tasks import grouped, map_batches, numbers, rebatch_by_group
from riskflow.llm.vectors import is_finite, to_matrix, vec_id
from riskflow.sources.scratch import Stored, materialize, store

DEFAULT_K = 20

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_BLOCK_KEYS = ("cell", "part")
_BLOCKS_PER_TASK = 16
_PROBES_PER_TASK = 256


@dataclass(frozen=True)
class SearchSettings:
    """Index sizing parameters. None of them affects the result.

    The shared top-level tree is built from at most ``sample_components`` vector components. Each
    block holds about ``block_components`` components, with ``leaf_size`` vectors per tree leaf.
    """

    sample_components: int = 2**19
    block_components: int = 2**19
    leaf_size: int = 256


def search(
    queries: DataFrame,
    data: DataFrame,
    k: int = DEFAULT_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are double-precision inner products, so for integer vectors they are exact up to 2 ** 53.
    Ties go to the smaller id. A query's candidates are the vectors with the same dimension and a
    different id; if there are fewer than ``k``, all are returned.

    Rows are dropped if the id is null, or the vector is null, empty or has a null or non-finite
    component. For duplicate ids, the greatest vector is kept. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, data = _get_valid_vectors(queries), _get_valid_vectors(data)
    dim_col = F.size("vector").alias("length")
    dim_counts = (
        data.groupBy(dim_col)
        .count()
        .join(queries.select(dim_col).distinct(), "length")
        .collect()
    )
    candidates = [
        _find_candidates(
            queries.filter(dim_col == dim),
            data.filter(dim_col == dim),
            dim,
            n_rows,
            k,
            settings,
        )
        for dim, n_rows in dim_counts
    ]
    matches = reduce(
        DataFrame.union,
        candidates or [create_small_df(data.sparkSession, [], _MATCH_SCHEMA)],
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Keep only finite vectors and quantize each component ``x`` to ``floor(scale * x)``."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = embeddings.filter(is_finite(F.col("embedding")))
    return finite.select(vec_id(), quantized.alias("embedding"))


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        vec_id(), F.col("embedding").cast("array<double>").alias("vector")
    )
    df = df.filter(F.col("vec_id").isNotNull() & is_finite(F.col("vector")))
    return materialize(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _find_candidates(
    queries: DataFrame,
    data: DataFrame,
    dim: int,
    n_rows: int,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return a superset of the top-k matches among ``n_rows`` vectors of dimension ``dim``."""
    sc = data.sparkSession.sparkContext
    block_rows = max(1, settings.block_components // dim)
    sample_rows = max(1, settings.sample_components // dim)
    sample = data.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    points = to_matrix(sample["vector"].combine_chunks())
    cell_size = max(4, len(points) * block_rows // n_rows)
    top_tree = sc.broadcast(
        CoverTree.build(sample["vec_id"].to_numpy(), points, cell_size)
    )
    data_blocks, cells = _build_blocks(data, top_tree, block_rows, settings.leaf_size)
    query_blocks, _ = _build_blocks(queries, top_tree, block_rows, settings.leaf_size)

    def probe(batches):
        cell_ids = numbers(cells.value, "cell")
        n_parts = numbers(cells.value, "parts")
        cell_balls = Balls(
            top_tree.value.balls(cell_ids).centre, numbers(cells.value, "radius")
        )
        for block in _rows(batches):
            searcher = TopKSearch(CoverTree.from_bytes(block["queries"]), k)
            if block["tree"] is not None:
                searcher.add(CoverTree.from_bytes(block["tree"]))
            is_candidate = ~(
                cell_balls.best_score(*searcher.queries.balls(0)) < searcher.floor.min()
            )
            counts = n_parts[is_candidate]
            block_keys = cell_ids[is_candidate].repeat(counts), arrays.concat_ranges(
                np.zeros_like(counts), counts
            )
            targets = pa.StructArray.from_arrays(block_keys, _BLOCK_KEYS)
            yield {
                "queries": [block["queries"]],
                "floor": [searcher.floor.tobytes()],
                "targets": arrays.build_list_array(
                    targets, np.array([0, len(targets)])
                ),
            }

    def traverse(batches):
        tree_bytes = tree = None
        for block_pair in _rows(batches):
            if block_pair["tree"] != tree_bytes:
                tree_bytes = block_pair["tree"]
                tree = CoverTree.from_bytes(block_pair["tree"])
            lower_bounds = np.frombuffer(block_pair["floor"])
            searcher = TopKSearch(
                CoverTree.from_bytes(block_pair["queries"]), k, lower_bounds
            )
            searcher.add(tree)
            yield dict(zip(("query_id", "vec_id", "score"), searcher.results()))

    part_counts = data_blocks.rows.groupBy("cell").agg(F.count("*").alias("parts"))
    initial_probes = query_blocks.rows.join(
        F.broadcast(part_counts), "cell", "left"
    ).select(
        "cell",
        (F.col("part") % F.col("parts")).alias("part"),
        F.col("tree").alias("queries"),
    )
    probe_results = map_batches(
        _join_queries_to_blocks(
            initial_probes,
            data_blocks.rows,
            query_blocks.row_count / _BLOCKS_PER_TASK,
            "left",
        ),
        probe,
        "queries binary, floor binary, targets array<struct<cell: long, part: long>>",
    )
    routed_queries = probe_results.select("queries", "floor", F.inline("targets"))
    n_tasks = query_blocks.row_count * data_blocks.row_count / _PROBES_PER_TASK
    block_pairs = _join_queries_to_blocks(
        routed_queries, data_blocks.rows, min(n_tasks, data_blocks.row_count), "inner"
    )
    return map_batches(block_pairs, traverse, _MATCH_SCHEMA)


def _build_blocks(
    vectors: DataFrame, top_tree: Broadcast[CoverTree], block_rows: int, leaf_size: int
) -> tuple[Stored, Broadcast[pa.RecordBatch]]:
    """Return each block's ``tree`` and a broadcast of each cell's ``parts`` and ``radius``."""

    def assign_cells(batches):
        for batch in batches:
            points = to_matrix(batch["vector"])
            cell = top_tree.value.leaf_of(points)
            distance = np.linalg.norm(
                points - top_tree.value.balls(cell).centre, axis=1
            )
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "cell": cell,
                "away": distance,
            }

    def build_trees(batches):
        for block in rebatch_by_group(batches, _BLOCK_KEYS, 1):
            tree = CoverTree.build(
                numbers(block, "vec_id"), to_matrix(block["vector"]), leaf_size
            )
            yield {
                "cell": block["cell"][:1],
                "part": block["part"][:1],
                "tree": [tree.to_bytes()],
            }

    schema = "vec_id long, vector array<double>, cell long, away double"
    assignments, n_rows = store(map_batches(vectors, assign_cells, schema))
    parts = F.ceil(F.count("*") / block_rows).alias("parts")
    radius = F.max("away").alias("radius")
    # The number of cells is bounded by the sample size, so they are safe to broadcast.
    cells = materialize(assignments.groupBy("cell").agg(parts, radius))
    partitioned = assignments.join(F.broadcast(cells), "cell").select(
        "vec_id",
        "vector",
        "cell",
        F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"),
    )
    partitioned = grouped(
        partitioned, _BLOCK_KEYS, n_rows / block_rows / _BLOCKS_PER_TASK, "vec_id"
    )
    blocks = store(
        map_batches(partitioned, build_trees, "cell long, part long, tree binary")
    )
    sc = vectors.sparkSession.sparkContext
    return blocks, sc.broadcast(pa.concat_batches(cells.toArrow().to_batches()))


def _join_queries_to_blocks(
    queries: DataFrame, blocks: DataFrame, n_tasks: float, how: str
) -> DataFrame:
    sides = (grouped(side, _BLOCK_KEYS, n_tasks) for side in (queries, blocks))
    return next(sides).join(next(sides).hint("merge"), list(_BLOCK_KEYS), how)


def _rows(batches):
    """Yield rows as dicts, converting one at a time because each row is large."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
