"""Near-duplicate detection with SimHash and an inverted index on (byte position, byte value).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. Pairs that
co-occur in that many posting lists become candidates, which are then verified by computing their
exact Hamming distance.

A full posting list would hold 1/256 of the corpus. The index is therefore partitioned into cells,
each the intersection of the posting lists for a few anchor positions, chosen so that every pair
with enough matching bytes shares a cell. Fingerprints are deduplicated before indexing, skewed
cells are split into tiles, and each task returns a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskflow.llm import arrays
from riskflow.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from riskflow.llm.documents import doc_id, texts, row_as_struct
from riskflow.llm.tasks import (
    grouped,
    map_batches,
    numbers,
    slice_batches,
    rebatch_by_group,
)
from riskflow.llm.tiles import TILE_KEYS, replicate_to_tiles
from riskflow.llm.words import split_words
from riskflow.operators.joins import lookup
from riskflow.sources.scratch import Stored, materialize, store

HASH_SEED = 42
_PLACES = 8
_SHINGLES_PER_BATCH = 2**17
_BATCH_ROWS = 1024
_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``cell_rows`` sizes index cells and tiles without affecting results."""

    shingle_words: int = 4
    max_distance: int = 4
    cell_rows: int = 384

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _PLACES:
            raise ValueError(
                "shingle_words must be positive, and max_distance from 0 to 7"
            )


def near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest connected id) per row.

    Null texts and texts with no words get fingerprint 0 and are matched like any other. Rows with
    a null id are never matched and get a null component. Rows with the same id form a single graph
    node. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(documents, settings.shingle_words))
    with_ids = fingerprints.filter("doc_id IS NOT NULL")
    distinct = store(with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    duplicates = lookup(with_ids, distinct.rows, ["fingerprint"]).filter(
        "node < doc_id"
    )
    edges = find_fingerprint_edges(distinct, settings).union(
        duplicates.select("doc_id", "node")
    )
    components = connected_components(store(edges.distinct())).withColumnRenamed(
        "node", "doc_id"
    )
    return lookup(fingerprints, components, ["doc_id"]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def deduplicate(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` component, with all columns.

    Rows with a null id are all kept. Ties between rows with the same id are broken by text hash.
    """
    root_ids = (
        near_duplicates(documents, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = documents.select(doc_id(), row_as_struct(documents).alias("row"))
    one_per_id = rows.groupBy("doc_id").agg(
        F.max_by("row", F.xxhash64("row.text")).alias("row")
    )
    deduplicated = one_per_id.join(
        root_ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return deduplicated.unionByName(rows.filter("doc_id IS NULL")).select("row.*")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document.

    ASCII letters are lowercased and the words of a shingle are joined by spaces. A text shorter
    than ``shingle_words`` is a single shingle. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes.
    """

    def fingerprint_texts(batches):
        for batch in slice_batches(batches, "text"):
            yield {
                "doc_id": batch["doc_id"],
                "fingerprint": _simhash(batch["text"], shingle_words),
            }

    return map_batches(
        texts(documents), fingerprint_texts, "doc_id long, fingerprint long"
    )


def anchor_position_sets(min_matches: int, set_size: int) -> list[tuple[int, ...]]:
    """Return sets of ``set_size`` byte positions; any ``min_matches`` positions include one set.

    Positions are assigned round-robin to few enough groups that, by the pigeonhole principle, one
    group must contain at least ``set_size`` of the matching positions.
    """
    if set_size == 1:
        return [(pos,) for pos in range(_PLACES - min_matches + 1)]
    n_groups = (min_matches - 1) // (set_size - 1)
    return [
        anchors
        for i in range(n_groups)
        for anchors in combinations(range(i, _PLACES, n_groups), set_size)
    ]


def find_fingerprint_edges(distinct: Stored, settings: SimHashSettings) -> DataFrame:
    """Return per-task spanning forests of matches among distinct ``fingerprint``, ``node`` rows."""
    min_matches = _PLACES - settings.max_distance
    target_anchors = math.ceil(
        math.log(max(2, 16 * distinct.row_count / settings.cell_rows), 256)
    )
    n_anchors = min(min_matches, target_anchors)
    masks = [
        sum(0xFF << 8 * pos for pos in anchors)
        for anchors in anchor_position_sets(min_matches, n_anchors)
    ]
    masks = np.array(masks, np.uint64).view(np.int64)
    postings = distinct.rows.withColumn("mask", F.explode(F.lit(masks)))
    postings = postings.withColumn(
        "cell", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    keys = ["mask", "cell", *TILE_KEYS]

    def match_fingerprints(batches):
        for batch in rebatch_by_group(batches, keys, _BATCH_ROWS):
            tile_ids = np.cumsum(arrays.changes(*(numbers(batch, key) for key in keys)))
            left, right = _candidate_pairs(batch, tile_ids, min_matches - n_anchors)
            bits = numbers(batch, "fingerprint").view(np.uint64)
            nodes = numbers(batch, "node")
            is_match = (
                np.bitwise_count(bits[left] ^ bits[right]) <= settings.max_distance
            )
            yield to_star_edges(nodes[left[is_match]], nodes[right[is_match]])

    tiled = replicate_to_tiles(
        postings, ["mask", "cell"], "fingerprint", settings.cell_rows
    )
    n_tasks = distinct.row_count * len(masks) / _ROWS_PER_TASK
    return map_batches(grouped(tiled, keys, n_tasks), match_fingerprints, EDGE_SCHEMA)


def _candidate_pairs(
    batch: pa.RecordBatch, tile_ids: np.ndarray, min_shared: int
) -> tuple[np.ndarray, ...]:
    """Return row pairs within a tile that share at least ``min_shared`` non-anchor postings."""
    if min_shared == 0:
        left, right = arrays.pairs_within_segments(np.bincount(tile_ids))
    else:
        fingerprint_bytes = (
            numbers(batch, "fingerprint").view(np.uint8).reshape(-1, _PLACES)
        )
        row, pos = np.nonzero(
            numbers(batch, "mask").view(np.uint8).reshape(-1, _PLACES) == 0
        )
        terms = (tile_ids[row] * _PLACES + pos) * 256 + fingerprint_bytes[row, pos]
        postings = row[np.argsort(terms, kind="stable")]
        first, second = arrays.pairs_within_segments(
            np.unique(terms, return_counts=True)[1]
        )
        pairs, counts = np.unique_counts(
            postings[first] * len(batch) + postings[second]
        )
        left, right = np.divmod(pairs[counts >= min_shared], len(batch))
    part, low_part, high_part = (numbers(batch, name) for name in ("part", *TILE_KEYS))
    belongs_to_tile = (part[left] != part[right]) | (low_part[left] == high_part[left])
    return left[belongs_to_tile], right[belongs_to_tile]


def _simhash(batch: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(batch))
    all_words = arrays.build_list_array(words.values, np.array([0, len(words.values)]))
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = arrays.lengths_to_offsets(words.stops - words.starts + 1)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_idx = arrays.segment_ids(n_shingles)
    first_word = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_word]
    stops = word_starts[first_word + np.minimum(n_words, shingle_words)[text_idx]] - 1

    bit_counts = np.zeros((len(batch), 64), np.int64)
    for offset in range(0, len(text_idx), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[chunk].tolist(), stops[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64
        )
        _accumulate_bit_counts(bit_counts, text_idx[chunk], hashes)
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return majority.view("<i8").ravel()


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_idx: np.ndarray, hashes: np.ndarray
) -> None:
    """Add set bits to ``bit_counts`` using eight byte lanes; runs stop at 255 to avoid overflow."""
    run_starts = np.flatnonzero(
        arrays.changes(text_idx, np.arange(len(text_idx)) // 255)
    )
    lanes = [
        np.add.reduceat(hashes >> bit & 0x0101010101010101, run_starts)
        for bit in range(8)
    ]
    run_counts = np.stack(
        [lane.view(np.uint8).reshape(-1, 8) for lane in lanes], axis=2
    )
    np.add.at(
        bit_counts, text_idx[run_starts], run_counts.reshape(-1, 64).astype(np.int64)
    )
