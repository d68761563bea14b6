"""Tests for the query plan properties needed to scale to large tables."""

import re

import pytest

from riskflow.operators import encoding
from riskflow.plans import hand_over
from riskflow.plans.deployment import score_items
from riskflow.queries.catalog import build_catalog
from riskflow.settings import MODEL_NAME
from riskflow.sources.scratch import materialize
from tests.support import configured, get_plan_text, collect_sorted_tuples

JIT_LIMIT = 8000


def get_query_plan(project, name: str) -> str:
    return get_plan_text(build_catalog()[name](project.spark, project.folder))


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("confusion_metrics", "LessThanOrEqual(p_forest,1.0)", "logged_at"),
        ("read_raw_csv_files", "StringStartsWith(object_key,data/raw/)", None),
        ("recent_runs", "EqualTo(lifecycle_stage,active)", "params"),
        ("replay_sample_stratified", "IsNotNull(fraud_bool)", "income"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(project, name, pushed, unread):
    plan = get_query_plan(project, name)
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))
    assert f"{unread}:" not in " ".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "name", ["rank_by_suspicion", "flip_recall_curve", "roc_curve"]
)
def test_global_ordering_avoids_single_partition_and_cross_joins(project, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", get_query_plan(project, name)
    )


def test_top_n_limit_is_applied_before_shuffle(project):
    assert re.search(
        r"row_number\(\), 10, Partial", get_query_plan(project, "recent_runs")
    )


def test_column_filters_do_not_duplicate_json_parsing(project):
    assert get_plan_text(project.complete_production()).count("from_json") == 1


def assert_within_jit_limit(df) -> None:
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_plan_text(df.select("*"), "codegen")
        )
    assert max(map(int, method_sizes)) <= JIT_LIMIT


@pytest.mark.parametrize(
    "name",
    [
        "read_raw_csv_files",
        "merge_full_replay",
        "detector_probabilities",
        "encode_with_saved_encoders",
        "preprocess_run_folders",
    ],
)
def test_wide_queries_stay_within_jit_limit(spark, project, name):
    assert_within_jit_limit(build_catalog()[name](spark, project.folder))


def test_encoding_and_scoring_stay_within_jit_limit(project):
    complete_df = project.complete_base()
    assert_within_jit_limit(encoding.fit(complete_df).encoders.apply(complete_df))
    assert_within_jit_limit(
        score_items(project.read("prod_items"), project, MODEL_NAME, 1)
    )


def test_encoded_values_are_formatted_once_per_csv_line(spark):
    encoded_df = spark.range(2, 4).selectExpr(
        "'run' workflow_name", "id line_no", "id / 4 a", "id b"
    )
    headers_df = spark.range(1).selectExpr(
        "'run' AS workflow_name", "array('b', 'a') AS header"
    )
    lines_df = hand_over._build_encoded_lines(
        materialize(encoded_df), materialize(headers_df), ["a", "b"]
    )
    assert collect_sorted_tuples(lines_df, "line_no", "line_text") == [
        (1, "b,a"),
        (2, "2,0.5"),
        (3, "3,0.75"),
    ]
    (cast_node,) = (
        node
        for node in get_plan_text(lines_df, "simple").splitlines()
        if "cast(a#" in node
    )
    assert "lambda" not in cast_node
