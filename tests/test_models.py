"""Tests for scoring with stored tree ensembles and sampling training data for new ones."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskflow.errors import MissingColumnsError, MissingInputError
from riskflow.models import stored
from riskflow.models.ensemble import Ensemble
from riskflow.operators.sampling import sample_balanced_rows
from riskflow.schema import RowSchema
from tests.support import (
    make_df,
    get_plan_text,
    collect_sorted_tuples,
    predict_by_tree_traversal,
)

POINT_SCHEMA = RowSchema(
    ("id",), "label", {"label": "int", "a": "double", "b": "double", "c": "double"}
)
FEATURES_SCHEMA = "id long, label int, features array<double>"


def make_random_tree(rng: random.Random, tree_no: int, depth: int) -> list[dict]:
    """Build an unbalanced tree as a shuffled list of nodes with non-contiguous node numbers."""
    node_numbers = iter(rng.sample(range(1, 10**6), 10**4))
    nodes = []

    def build_subtree(node_no: int, remaining_depth: int) -> None:
        node = dict.fromkeys(["feature", "threshold", "low_no", "high_no", "leaf"])
        node |= {"tree_no": tree_no, "node_no": node_no}
        nodes.append(node)
        if remaining_depth == 0:
            node["leaf"] = rng.random()
            return
        node |= {"feature": rng.choice("abc"), "threshold": rng.randint(-3, 3) / 2}
        branches = rng.sample(["low_no", "high_no"], 2)
        for branch, subtree_depth in zip(
            branches, (remaining_depth - 1, remaining_depth // 3)
        ):
            node[branch] = next(node_numbers)
            build_subtree(node[branch], subtree_depth)

    build_subtree(0, depth)
    return rng.sample(nodes, len(nodes))


def points(count: int) -> list[tuple]:
    """Generate rows with a 10% fraud rate, where only feature ``a`` is predictive."""
    rng = random.Random(0)
    labels = [int(n % 10 == 0) for n in range(count)]
    return [
        (n, y, [rng.gauss(2 * y, 1), rng.random(), 0.0]) for n, y in enumerate(labels)
    ]


def probabilities(ensemble: Ensemble, df) -> list[float | None]:
    probability_col = ensemble.probability(
        df.sparkSession, F.col("features"), POINT_SCHEMA.features
    )
    return [
        probability
        for _, probability in collect_sorted_tuples(
            df.select("id", probability_col.alias("p"))
        )
    ]


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_scoring_matches_tree_traversal(spark, family):
    rng = random.Random(0)
    depths = [0, 1, 7, 8, 18]
    nodes = [
        node
        for n, depth in enumerate(depths)
        for node in make_random_tree(rng, n, depth)
    ]
    vectors = [[rng.randint(-4, 4) / 2 for _ in "abc"] for _ in range(500)]
    df = make_df(
        spark,
        [(n, 0, vector) for n, vector in enumerate([None, *vectors])],
        FEATURES_SCHEMA,
    )
    actual = probabilities(
        Ensemble(family, pa.Table.from_pylist(nodes)), df.coalesce(1)
    )
    expected = [
        predict_by_tree_traversal(family, nodes, dict(zip("abc", vector)))
        for vector in vectors
    ]
    assert actual == pytest.approx([None, *expected], abs=1e-12)


def test_compile_error_lists_missing_features():
    nodes = pa.Table.from_pylist(make_random_tree(random.Random(0), 0, 9))
    with pytest.raises(MissingColumnsError, match="b, c"):
        Ensemble("forest", nodes).compiled(["a"])


def test_draws_balanced_sample_per_tree_in_single_scan(spark):
    sampled_df = sample_balanced_rows(
        make_df(spark, points(3000), FEATURES_SCHEMA),
        (2700, 300),
        300,
        40,
        schema=POINT_SCHEMA,
    )
    sampled_rows = collect_sorted_tuples(sampled_df, "sample_no", "label", "id")
    assert Counter(row[:2] for row in set(sampled_rows)) == {
        (sample_no, label): 300 for sample_no in range(40) for label in (0, 1)
    }
    assert len({row_id for _, _, row_id in sampled_rows}) > 2940
    assert get_plan_text(sampled_df, "simple").count("Exchange") == 1


def test_load_error_identifies_missing_detector(odd):
    with pytest.raises(MissingInputError, match="detector/boosted"):
        stored.load_detectors(odd.read("stored_models").filter("family = 'forest'"))
