"""Tests that compare the similarity join and top-k search with brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskflow.llm import embedding_dedup, top_k
from riskflow.llm.cover_tree import CoverTree, TopKSearch
from riskflow.llm.embedding_dedup import EmbeddingSettings
from riskflow.llm.top_k import SearchSettings
from tests.llm.support import to_multiset, find_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(
    num_clusters: int, cluster_size: int, dimensions: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(num_clusters)
    centres = rng.normal(size=(num_clusters, dimensions)).repeat(cluster_size, axis=0)
    return rng.permutation(centres + noise * rng.normal(size=centres.shape))


def make_edge_case_vectors(base_vector: list[float]) -> list[tuple]:
    tail = base_vector[1:]
    return [
        *(
            (5000 + n, [invalid_value, *tail], 0)
            for n, invalid_value in enumerate([None, math.nan, math.inf])
        ),
        (5010, None, 0),
        (5011, [], 0),
        (5012, [0.0] * len(base_vector), 0),
        (5013, [0.0] * len(base_vector), 0),
        (5014, base_vector, None),
        (5015, base_vector, None),
        (None, base_vector, 0),
        (5016, base_vector, 0),
        (5016, base_vector, 0),
        (5020, base_vector[:3], 0),
        (5021, base_vector[:3], 0),
    ]


def is_finite_vector(vector: list | None) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize(
    "settings", [EmbeddingSettings(), EmbeddingSettings(0.93, 3, 12)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, settings):
    # The noise puts many pairs on either side of the threshold; the last cluster adds data skew.
    points = [
        *make_clustered_vectors(60, 6, 20, 0.27).tolist(),
        *make_clustered_vectors(1, 150, 20, 0.05).tolist(),
    ]
    rows = [(n, point, n % 2) for n, point in enumerate(points + [points[0]] * 40)]
    rows += [
        *make_edge_case_vectors(points[0]),
        (5030, [x * 2.0**600 for x in points[2]], 0),
    ]
    unit_vectors = {
        row_index: np.array(vector) / math.hypot(*vector)
        for row_index, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, label) and is_finite_vector(vector) and any(vector)
    }
    edges = [
        (a, b)
        for a, vec_a in unit_vectors.items()
        for b, vec_b in unit_vectors.items()
        if a != b
        and (rows[a][2], len(vec_a)) == (rows[b][2], len(vec_b))
        and vec_a @ vec_b >= 0.93
    ]
    ids = [row[0] for row in rows]
    component_by_id = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in edges)
    )
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    expected = [
        (id_, degree, component_by_id[id_], component_by_id[id_] == id_)
        for id_, degree in zip(ids, degrees)
    ]
    assert to_multiset(
        embedding_dedup.find_near_duplicates(table(spark, rows, SCHEMA), settings)
    ) == to_multiset(expected)


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(600, 250, 4)])
def test_top_k_search_is_exact_with_ties_and_edge_cases(spark, settings):
    points = np.floor(3 * make_clustered_vectors(12, 25, 5, 0.3)).tolist()
    rows = [(n, point, 0) for n, point in enumerate(points + [points[0]] * 150)]
    rows += make_edge_case_vectors(points[1])
    valid_vectors = {
        vec_id: vector
        for vec_id, vector, _ in rows
        if vec_id is not None and is_finite_vector(vector)
    }
    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 4 == 0):
        candidate_ids = (
            n
            for n in valid_vectors
            if n != query_id and len(valid_vectors[n]) == len(valid_vectors[query_id])
        )
        top_matches = sorted(
            (-np.dot(valid_vectors[query_id], valid_vectors[n]), n)
            for n in candidate_ids
        )[:7]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_matches, 1)
        ]
    vectors_df = table(spark, rows, SCHEMA)
    assert to_multiset(
        top_k.search(vectors_df.filter("vec_id % 4 = 0"), vectors_df, 7, settings)
    ) == to_multiset(expected)


def test_cover_tree_invariants_hold_after_serialization():
    points = make_clustered_vectors(20, 50, 6, 0.2)
    tree = CoverTree.from_bytes(CoverTree.build(np.arange(1000), points, 8).to_bytes())
    assert np.array_equal(tree.points, points[tree.ids])
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        centre, radius = tree.balls(node)
        assert np.linalg.norm(tree.points[start:stop] - centre, axis=1).max() == radius
        assert tree.children[node] or stop - start <= 8


def test_search_prunes_most_pairs_on_clustered_data():
    points = make_clustered_vectors(100, 300, 16, 0.02)
    ids = np.arange(len(points))
    search = TopKSearch(CoverTree.build(ids[::20], points[::20], 16), 5)
    search.add(CoverTree.build(ids, points, 64))
    scores = search.queries.points @ points.T
    scores[np.arange(len(scores)), search.queries.ids] = -np.inf
    assert np.array_equal(search.ids, np.argsort(-scores, axis=1)[:, :5])
    assert search.pairs_scored < 0.15 * scores.size


def test_empty_input_returns_empty_results(spark):
    empty_df = table(spark, [], SCHEMA)
    assert embedding_dedup.find_near_duplicates(empty_df).count() == 0
    assert top_k.search(empty_df, table(spark, [(1, [1.0], 0)], SCHEMA)).count() == 0
