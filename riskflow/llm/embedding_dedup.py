"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity at least ``t`` lie within squared distance ``2 - 2t``. After
rotating them and splitting their coordinates into blocks, at least one block must be within its
proportional share of that distance budget. Each block is therefore range-joined independently, and
the union of the candidate pairs is verified.

Each range join uses a grid that is finer for labels with more rows. A vector is assigned to one
home cell and replicated to the higher-numbered cells within its search radius. Skewed cells are
split into tiles, and replicas are compared only with the cell's home vectors. A candidate pair is
counted only in the first block that matches it, so tasks can return link counts and spanning
forests instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm import arrays
from riskflow.llm.components import connected_components
from riskflow.llm.tasks import (
    Columns,
    grouped,
    map_batches,
    numbers,
    slice_batches,
    rebatch_by_group,
)
from riskflow.llm.tiles import TILE_KEYS, replicate_to_tiles
from riskflow.llm.vectors import is_finite, to_matrix, squared_distances, vec_id
from riskflow.operators.joins import lookup, lookup_summary
from riskflow.settings import SEED
from riskflow.sources.scratch import materialize, store

# Rotated coordinates are quantized to multiples of 1 / _SCALE. This makes their distances exact
# even in single precision, so all tasks agree on which block matches a pair first.
_SCALE = 1024
_CELL_KEYS = ("grid", "block", "cell")
_COMPONENTS_PER_BATCH = 2**17
_VECTORS_PER_TASK = 20_000


@dataclass(frozen=True)
class EmbeddingSettings:
    """Join settings. Only ``threshold`` affects results; the rest size blocks, cells and tiles."""

    threshold: float = 0.93
    block_dimensions: int = 8
    cell_rows: int = 1536

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or self.block_dimensions < 1
            or self.cell_rows < 1
        ):
            raise ValueError(
                "threshold must lie between 0 and 1, and the sizes be positive"
            )

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return each block's slice and squared-distance budget, allowing for rounding error."""
        radius = _SCALE * math.sqrt(2 - 2 * self.threshold) + math.sqrt(dimensions) + 1
        starts = range(0, dimensions, self.block_dimensions)
        spans = (
            slice(start, min(start + self.block_dimensions, dimensions))
            for start in starts
        )
        return [
            (s, math.ceil(radius**2 * (s.stop - s.start) / dimensions)) for s in spans
        ]


def find_near_duplicates(
    embeddings: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    label_col: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if they have the same label (unless ``label_col`` is ``None``) and vector
    length, and their double-precision cosine similarity meets the threshold. The component id is
    the smallest id in the connected component, and the row with that id is kept.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Duplicate rows link to each other, and rows that share an id form a
    single graph node. Other columns are ignored.
    """
    vector = F.col("embedding")
    label = F.col(label_col) if label_col else F.lit(0)
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    is_valid &= label.isNotNull() & F.col("vec_id").isNotNull()
    # Exact duplicates share a digest and enter the join once, weighted by their count.
    digest = F.unhex(F.sha2(F.to_json(F.struct(label.alias("label"), vector)), 256))
    group_key = F.unhex(
        F.md5(F.to_json(F.struct(label.alias("label"), F.size(vector))))
    )
    digest = F.when(is_valid, digest).alias("digest")
    hashed_df = materialize(
        embeddings.select(vec_id(), digest, group_key.alias("peers"), vector)
    )
    distinct_df, distinct_count = store(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            *(F.first(name).alias(name) for name in ("peers", "embedding")),
        )
    )
    matches_df = materialize(_similarity_join(distinct_df, distinct_count, settings))
    neighbor_counts_df = matches_df.groupBy("digest").agg(
        F.sum("partners").alias("partners")
    )
    link_counts_df = distinct_df.join(neighbor_counts_df, "digest", "left").select(
        "digest",
        "node",
        (F.col("weight") - 1 + F.zeroifnull("partners")).alias("n_links"),
    )
    nodes_df = materialize(
        lookup_summary(hashed_df.select("vec_id", "digest"), link_counts_df, ["digest"])
    )
    edges_df = matches_df.select("node", "parent").union(
        nodes_df.select("vec_id", "node")
    )
    components_df = connected_components(
        store(edges_df.filter("parent < node").distinct())
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        nodes_df, components_df.withColumnRenamed("node", "vec_id"), ["vec_id"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _similarity_join(
    distinct_df: DataFrame, row_count: int, settings: EmbeddingSettings
) -> DataFrame:
    """Return each linked vector's ``parent`` and total neighbor weight (``partners``) per tile."""

    def quantize_and_assign_cells(batches):
        for batch in slice_batches(batches, "embedding", _COMPONENTS_PER_BATCH):
            shapes = np.stack(
                [batch["embedding"].value_lengths(), batch["splits"]], axis=1
            )
            for shape in np.unique(shapes, axis=0):
                shape_batch = batch.filter((shapes == shape).all(axis=1))
                vectors = _rescale_vectors(to_matrix(shape_batch["embedding"]))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = np.rint(
                    _SCALE * vectors @ _random_rotation(vectors.shape[1])
                ).astype(np.int16)
                yield dict(zip(shape_batch.schema.names, shape_batch.columns)) | {
                    "code": arrays.build_list_array(
                        codes.ravel(), shape[0] * np.arange(len(codes) + 1)
                    ),
                    "cells": _assign_cells(codes, int(shape[1]), settings),
                }

    def join_tiles(batches):
        for tile in rebatch_by_group(batches, [*_CELL_KEYS, *TILE_KEYS], 1):
            yield from _join_tile(tile, settings)

    splits = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / settings.cell_rows)))
    grids_df = distinct_df.groupBy("peers").agg(splits.alias("splits"))
    with_splits_df = lookup_summary(distinct_df, grids_df, ["peers"])
    schema = (
        "code array<short>, cells array<struct<block: int, cell: long, home: boolean>>"
    )
    assigned_df = materialize(
        map_batches(
            with_splits_df,
            quantize_and_assign_cells,
            f"{_schema_ddl(distinct_df)}, {schema}",
        )
    )
    exploded_df = assigned_df.select(
        "*", F.xxhash64("peers").alias("grid"), F.inline("cells")
    ).drop("cells")
    tiles_df = replicate_to_tiles(
        exploded_df, _CELL_KEYS, "digest", 2 * settings.cell_rows, host="home"
    )
    tiles_df = grouped(
        tiles_df, [*_CELL_KEYS, *TILE_KEYS], row_count / _VECTORS_PER_TASK
    )
    return map_batches(
        tiles_df, join_tiles, "digest binary, partners long, node long, parent long"
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two so squares cannot overflow. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int) -> np.ndarray:
    """Return a seeded random rotation matrix that spreads variance across the blocks."""
    return np.linalg.qr(
        np.random.RandomState(SEED).normal(size=(dimensions, dimensions))
    ).Q


def _assign_cells(
    codes: np.ndarray, splits: int, settings: EmbeddingSettings
) -> pa.Array:
    """Return each vector's home cell and the higher-numbered cells within range, per block.

    Each block's grid has ``2 ** splits`` cells.
    """
    num_vectors, dimensions = codes.shape
    distribution = NormalDist(0, _SCALE / math.sqrt(dimensions))
    block_assignments = []
    for block, (coordinates, budget) in enumerate(settings.blocks(dimensions)):
        axes = codes[:, coordinates].T.astype(np.float64)
        row = np.arange(num_vectors)
        remaining_budget = np.full(num_vectors, budget + 1.0)
        cell, home_cell = np.zeros((2, num_vectors), np.int64)
        for axis, values in enumerate(axes[:splits]):
            num_bins = 2 ** len(range(axis, splits, len(axes)))
            quantiles = np.array(
                [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
            )
            home_cell = home_cell * num_bins + np.searchsorted(quantiles, values)
            radius = np.sqrt(remaining_budget)
            low, high = np.searchsorted(
                quantiles, [values[row] - radius, values[row] + radius]
            )
            source_idx = arrays.segment_ids(high - low + 1)
            bin_idx = arrays.concat_ranges(low, high - low + 1)
            row = row[source_idx]
            cell = cell[source_idx] * num_bins + bin_idx
            bin_edges = np.concatenate([[-np.inf], quantiles, [np.inf]])
            gap = values[row] - np.clip(
                values[row], bin_edges[bin_idx], bin_edges[bin_idx + 1]
            )
            remaining_budget = np.maximum(remaining_budget[source_idx] - gap**2, 0)
        assignments = np.stack(
            [row, np.full_like(row, block), cell, cell == home_cell[row]]
        )
        block_assignments.append(assignments[:, cell >= home_cell[row]])
    assignments = np.concatenate(block_assignments, axis=1)
    row, block, cell, is_home = assignments[
        :, np.argsort(assignments[0], kind="stable")
    ]
    fields = pa.StructArray.from_arrays(
        [block, cell, is_home == 1], ["block", "cell", "home"]
    )
    return arrays.build_list_array(fields, arrays.lengths_to_offsets(np.bincount(row)))


def _join_tile(tile: pa.RecordBatch, settings: EmbeddingSettings) -> Iterator[Columns]:
    vectors = _rescale_vectors(to_matrix(tile["embedding"]))
    codes = to_matrix(tile["code"], np.float32)
    norms = np.linalg.norm(vectors, axis=1)
    weight = numbers(tile, "weight")
    group_ids = tile["peers"].dictionary_encode().indices.to_numpy()
    *earlier_blocks, (coordinates, budget) = settings.blocks(codes.shape[1])[
        : tile["block"][0].as_py() + 1
    ]
    neighbor_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for left, right in _range_join(
        tile, np.ascontiguousarray(codes[:, coordinates]), budget
    ):
        for block_slice, block_budget in earlier_blocks:
            difference = codes[left, block_slice] - codes[right, block_slice]
            unmatched = np.vecdot(difference, difference) > block_budget
            left, right = left[unmatched], right[unmatched]
        cosine = np.vecdot(vectors[left], vectors[right]) / (norms[left] * norms[right])
        linked = (cosine >= settings.threshold) & (group_ids[left] == group_ids[right])
        left, right = left[linked], right[linked]
        np.add.at(neighbor_counts, left, weight[right])
        np.add.at(neighbor_counts, right, weight[left])
        root_mapping = np.arange(len(tile))
        old_roots, new_roots = arrays.component_minima(root[left], root[right])
        root_mapping[old_roots] = new_roots
        root = root_mapping[root]
    node = numbers(tile, "node")
    parent = node.copy()
    np.minimum.at(parent, root, node)
    linked = np.flatnonzero(neighbor_counts)
    yield {
        "digest": tile["digest"].take(linked),
        "partners": neighbor_counts[linked],
        "node": node[linked],
        "parent": parent[root[linked]],
    }


def _range_join(
    tile: pa.RecordBatch, points: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield this tile's pairs within the squared-distance budget, once each, in bounded batches."""
    is_home = numbers(tile, "home")
    part = numbers(tile, "part")
    low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    for left_part, right_part in {(low, high), (high, low)}:
        left_rows = np.flatnonzero(is_home & (part == left_part))
        right_rows = np.flatnonzero(part == right_part)
        right_points = points[right_rows]
        batch_size = max(1, 4 * _COMPONENTS_PER_BATCH // max(1, len(right_rows)))
        for start in range(0, len(left_rows), batch_size):
            rows = left_rows[start : start + batch_size]
            matches = np.flatnonzero(
                squared_distances(points[rows], right_points) <= budget
            )
            left = rows[matches // len(right_rows)]
            right = right_rows[matches % len(right_rows)]
            unique_idx = np.flatnonzero(~is_home[right] | (left < right))
            for chunk in np.array_split(
                unique_idx, 1 + 16 * len(unique_idx) // _COMPONENTS_PER_BATCH
            ):
                yield left[chunk], right[chunk]
