"""Tests for the held-out performance of newly trained models and the studies that use them."""

import math
from functools import partial
from unittest import mock

import pytest
from riskflow.plans import self_check, studies
from riskflow.queries import ingestion, sampling
from riskflow.queries.catalog import build_catalog
from riskflow.queries.inputs import Project
from riskflow.schema import APPLICATIONS
from riskflow.session import run_concurrently
from riskflow.settings import MODEL_NAME, ForestSettings
from riskflow.sources.scratch import materialize
from riskflow.sources.versions import VersionedFolder
from tests.support import (
    SMALL_MODEL_SETTINGS,
    make_df,
    held_out_roc_auc,
    pairwise_roc_auc,
    collect_sorted_tuples,
)

# Maps each training query to the smallest scale factor at which model quality can be evaluated.
TRAINING_QUERIES = {
    "iterative_label_cleaning": "sf0.01",
    "replay_ratio_comparison": "sf0.1",
    "train_from_preprocessed_files": "sf0.1",
    "train_boosted_trees": "sf0.01",
    "retrain_without_suspects": "sf0.01",
    "training_workflow": "sf0.01",
    "retraining_workflow": "sf0.01",
    "training_report": "sf0.01",
    "publish_flip_detectors": "sf0.01",
    "monthly_retraining_backtest": "sf0.01",
    "train_balanced_forest": "sf0.01",
    "learn_flip_detectors": "sf0.01",
}


@pytest.fixture(scope="module")
def results(spark, data_root) -> dict:
    """Run the training queries at full model size, concurrently as they mostly wait on short jobs.

    To avoid a thousand separate fits, each forest's trees share five samples in the concurrent runs.
    """

    def run_query(name: str):
        return materialize(
            build_catalog()[name](spark, str(data_root / TRAINING_QUERIES[name]))
        )

    tasks = (partial(run_query, name) for name in TRAINING_QUERIES)
    with mock.patch.object(
        ForestSettings, "sample_count", property(lambda self: self.samples or 5)
    ):
        query_results = dict(zip(TRAINING_QUERIES, run_concurrently(spark, tasks)))
    return query_results | {
        "forest with a sample per tree": run_query("train_balanced_forest")
    }


def assert_top_fifth_is_flagged(pdf) -> None:
    ranked_pdf = pdf.sort_values(
        ["suspicion", "application_id"], ascending=[False, True]
    )
    assert ranked_pdf["suspected_flip"].tolist() == [
        n < len(pdf) // 5 for n in range(len(pdf))
    ]


@pytest.mark.parametrize(
    "name, roc_auc, recall",
    [
        ("forest with a sample per tree", 0.70, 0.45),
        ("train_balanced_forest", 0.70, 0.45),
        ("train_boosted_trees", 0.65, 0.3),
    ],
)
def test_full_size_model_detects_fraud_in_test_split(
    results, project, name, roc_auc, recall
):
    scored_df = results[name]
    labels = collect_sorted_tuples(
        project.complete_base(), "application_id", "fraud_bool"
    )
    assert collect_sorted_tuples(scored_df, "application_id", "fraud_bool") == labels
    assert scored_df.where("prediction = int(probability > 0.5)").count() == len(labels)
    test_df = scored_df.where("split = 'test'")
    assert test_df.count() == math.ceil(3 * len(labels) / 10)
    assert held_out_roc_auc(test_df) >= roc_auc
    assert (
        test_df.where("fraud_bool = 1").selectExpr("avg(prediction)").first()[0]
        >= recall
    )


@pytest.mark.parametrize("name", ["training_workflow", "retraining_workflow"])
def test_full_size_workflow_registers_model_meeting_min_roc_auc(results, project, name):
    complete_count = project.complete_base().count()
    complete_count += (
        project.complete_production().count() if name == "retraining_workflow" else 0
    )
    versions = (
        project.read("model_versions").where(f"model_name = '{MODEL_NAME}'").collect()
    )
    test_count = math.ceil(3 * complete_count / 10)
    next_version = max(row.version for row in versions) + 1
    actual = collect_sorted_tuples(
        results[name], "is_winner", "suspected_rows", "n_test", "new_version"
    )
    assert actual == [
        (is_winner, complete_count // 5, test_count, next_version)
        for is_winner in (False, True)
    ]
    assert min(collect_sorted_tuples(results[name], "roc_auc")) >= (0.65,)


def test_training_report_matches_trained_models(results):
    report = {
        (row.family, row.entry): row for row in results["training_report"].collect()
    }
    assert len(report) == 10
    for family, name, depth in [
        ("forest", "balanced_forest", 30),
        ("boosted", "boosted_trees", 6),
    ]:
        scored_pdf, row = results[f"train_{name}"].toPandas(), report[family, "1"]
        train_pdf, test_pdf = (
            scored_pdf[scored_pdf["split"] == split] for split in ("train", "test")
        )
        assert (row.n_train, row.n_test, row.n_features) == (
            len(train_pdf),
            len(test_pdf),
            28,
        )
        assert (row.n_estimators, row.max_depth, row.seed) == (100, depth, 42)
        pos_weight = (train_pdf["fraud_bool"] == 0).sum() / train_pdf[
            "fraud_bool"
        ].sum()
        assert row.pos_weight == (pos_weight if family == "boosted" else None)
        assert row.recall == pytest.approx(
            test_pdf.loc[test_pdf["fraud_bool"] == 1, "prediction"].mean()
        )
        assert row.roc_auc == pytest.approx(
            pairwise_roc_auc(zip(test_pdf.fraud_bool, test_pdf.probability))
        )
        accuracy = (test_pdf["fraud_bool"] == test_pdf["prediction"]).mean()
        assert report[family, "accuracy"][2:6] == pytest.approx(
            (*[accuracy] * 3, len(test_pdf))
        )


def test_training_requires_only_preprocessed_files(spark, results, data_root):
    scored_df = results["train_from_preprocessed_files"]
    audit_pdf = ingestion.load_preprocessed_files(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    split_counts = dict(collect_sorted_tuples(scored_df.groupBy("split").count()))
    assert sum(split_counts.values()) == audit_pdf["record_count"].sum()
    assert split_counts["test"] == math.ceil(
        3 * (split_counts["train"] + split_counts["test"]) / 10
    )
    assert scored_df.dropna().count() == split_counts["train"] + split_counts["test"]
    for column, min_roc_auc in {"p_forest": 0.72, "p_boosted": 0.60}.items():
        assert (
            pairwise_roc_auc(
                collect_sorted_tuples(
                    scored_df.where("split = 'test'"), "fraud_bool", column
                )
            )
            >= min_roc_auc
        )


def test_published_detectors_score_and_flag_production_rows(results, project):
    scored_pdf = results["publish_flip_detectors"].toPandas()
    assert len(scored_pdf) == project.complete_production().count()
    assert set(scored_pdf["train_rows"]) == {project.complete_base().count()}
    assert_top_fifth_is_flagged(scored_pdf)
    for column in ("p_forest", "p_boosted"):
        assert (
            pairwise_roc_auc(zip(scored_pdf["fraud_bool"], scored_pdf[column])) >= 0.68
        )


def test_trained_detectors_flag_most_flipped_labels(results, project):
    scored_pdf = results["learn_flip_detectors"].toPandas()
    assert len(scored_pdf) == project.complete_base().count()
    assert_top_fifth_is_flagged(scored_pdf)
    assert scored_pdf["true_flip"].sum() >= 30
    assert scored_pdf.loc[scored_pdf["true_flip"], "suspected_flip"].mean() >= 0.6


def test_cross_validation_has_no_label_leakage(odd):
    def get_out_of_fold_scores(df):
        scored_df = self_check.cross_validate_labels(
            df, folds=2, settings=SMALL_MODEL_SETTINGS
        )
        return collect_sorted_tuples(
            scored_df.where("application_id = -1"), "p_forest", "p_boosted"
        )

    flip_expr = "IF(application_id = -1, 1 - fraud_bool, fraud_bool) AS fraud_bool"
    assert get_out_of_fold_scores(
        odd.base().selectExpr("* EXCEPT (fraud_bool)", flip_expr)
    ) == get_out_of_fold_scores(odd.base())


def test_label_cleaning_converges_on_suspects_flagged_in_every_pass(results):
    cleaned_pdf = results["iterative_label_cleaning"].toPandas()
    ((passes, last_change, converged),) = set(
        zip(cleaned_pdf["passes"], cleaned_pdf["last_change"], cleaned_pdf["settled"])
    )
    assert (last_change, converged) == (0, True)
    assert set(cleaned_pdf.loc[cleaned_pdf["suspected_flip"], "times_flagged"]) == {
        passes
    }
    assert passes - 1 not in set(cleaned_pdf["times_flagged"])
    assert cleaned_pdf.loc[cleaned_pdf["true_flip"], "suspected_flip"].mean() >= 0.6


def test_label_cleaning_reports_last_change_at_pass_limit(project):
    cleaned_pdf = self_check.clean_until_converged(
        project.base(), 2, settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    cleared_count = len(cleaned_pdf) // 5 - cleaned_pdf["suspected_flip"].sum()
    assert set(
        zip(cleaned_pdf["passes"], cleaned_pdf["last_change"], cleaned_pdf["settled"])
    ) == {(2, cleared_count, False)}


def test_label_cleaning_stops_when_all_fraud_rows_are_flagged(spark):
    # Fraud and non-fraud rows have identical features; the id tie-breaker ranks fraud rows first.
    rows = [(n, int(n < 8), 0.5) for n in range(60)]
    df = make_df(spark, rows, "application_id long, fraud_bool int, income double")
    schema = APPLICATIONS.only(df.columns)
    cleaned_df = self_check.clean_until_converged(
        df, settings=SMALL_MODEL_SETTINGS, schema=schema
    )
    assert set(collect_sorted_tuples(cleaned_df, "passes", "settled")) == {(1, False)}


def test_quarantine_removes_one_fifth_of_training_rows(results, project):
    scored_df = results["retrain_without_suspects"]
    base_count = project.complete_base().count()
    production_count = project.complete_production().count()
    variant_counts = collect_sorted_tuples(
        scored_df.groupBy("variant", "train_rows").count()
    )
    assert variant_counts == [
        ("all", base_count, production_count),
        ("quarantined", base_count - base_count // 5, production_count),
    ]
    for variant, _, _ in variant_counts:
        assert held_out_roc_auc(scored_df.where(scored_df.variant == variant)) >= 0.68


def test_replay_ratios_are_evaluated_on_latest_month_only(spark, results, data_root):
    scored_df = results["replay_ratio_comparison"]
    project = Project(spark, str(data_root / "sf0.1"))
    for percent in (30, 100):
        assert (
            held_out_roc_auc(scored_df.where(scored_df.replay_percent == percent))
            >= 0.72
        )
    class_counts = [
        count
        for _, count in collect_sorted_tuples(
            project.complete_base().groupBy("fraud_bool").count()
        )
    ]
    monthly_counts = collect_sorted_tuples(
        project.complete_production().groupBy("month").count()
    )
    *earlier_counts, latest_count = (count for _, count in monthly_counts)
    assert collect_sorted_tuples(
        scored_df.groupBy("replay_percent", "train_rows").count()
    ) == [
        (
            30,
            sum(earlier_counts) + sum(round(3 * count / 10) for count in class_counts),
            latest_count,
        ),
        (100, sum(earlier_counts) + sum(class_counts), latest_count),
    ]


def test_monthly_retraining_detects_fraud_in_next_month(results, project):
    scored_df = results["monthly_retraining_backtest"]
    assert scored_df.count() == project.complete_production().count()
    assert held_out_roc_auc(scored_df) >= 0.70
    assert (
        scored_df.where("fraud_bool = 1").selectExpr("avg(prediction)").first()[0]
        >= 0.45
    )


def test_replay_generations_sample_exact_fractions_and_resume(spark, odd, tmp_path):
    studies.build_replay_generations(
        odd.base(), odd.production().where("month < 10"), str(tmp_path)
    )
    generations = sorted(
        studies.build_replay_generations(
            odd.base(), odd.production(), str(tmp_path)
        ).collect()
    )
    assert (
        len(list(VersionedFolder(spark, str(tmp_path)).history()))
        == len(generations)
        > 2
    )
    assert (
        sorted(sampling.replay_generations(spark, odd.folder).collect()) == generations
    )

    class_counts = dict(collect_sorted_tuples(odd.base().groupBy("fraud_bool").count()))
    monthly_counts = collect_sorted_tuples(
        odd.production().groupBy("month", "fraud_bool").count()
    )
    for row in generations:
        class_counts = {
            label: round(3 * n / 10)
            for label, n in class_counts.items()
            if label is not None
        }
        assert row.replayed_records == sum(class_counts.values())
        class_counts |= {
            label: class_counts.get(label, 0) + n
            for m, label, n in monthly_counts
            if m == row.month
        }
        expected = (
            sum(class_counts.values()),
            class_counts[1],
            class_counts.get(None, 0),
        )
        assert (row.total_records, row.fraud_count, row.unlabelled_count) == expected
    assert generations[0].base_rows_left == generations[0].replayed_records
    assert generations[1].base_rows_left == pytest.approx(
        0.3 * generations[0].base_rows_left, rel=0.2
    )
