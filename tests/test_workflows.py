"""Tests for end-to-end workflows, restarts, and updates to the run log and model registry."""

import math
from datetime import UTC, datetime
from unittest import mock

import pytest

from riskflow.errors import RegistrationError, VersionNotServableError
from riskflow.operators import runs as run_log
from riskflow.plans import deployment, stages, training
from riskflow.plans.tracking import RunRecord, TrackingStore, update_run_log
from riskflow.plans.workflows import Sources, Workflow
from riskflow.settings import MODEL_NAME
from riskflow.sources.versions import VersionedFolder
from tests.support import SMALL_MODEL_SETTINGS, collect_sorted_tuples


@pytest.fixture(scope="module")
def retraining(spark, odd, tmp_path_factory):
    """Return a factory that rebuilds the retraining workflow to simulate an application restart."""
    root = tmp_path_factory.mktemp("workflow")
    sources = Sources(
        *map(odd.path, ("base_applications", "stored_models", "prod_items"))
    )

    def create_workflow() -> Workflow:
        tracking = TrackingStore(spark, str(root / "tracking"))
        tracking.copy_from(odd, "model_versions")
        return Workflow(
            spark, str(root), "nightly", sources, tracking, SMALL_MODEL_SETTINGS
        )

    return create_workflow


def test_run_logging_failure_does_not_stop_training(run, odd, tracking, caplog):
    stages.attach_base_table(run, odd.path("base_applications"))
    stages.preprocess(run)
    with mock.patch.object(TrackingStore, "log_run", side_effect=OSError):
        trained = training.train(run, "forest", SMALL_MODEL_SETTINGS, tracking)
    assert "could not be logged" in caplog.text
    assert training.load_model(trained).ensemble.family == "forest"


def test_registration_is_idempotent_and_reports_incomplete_experiments(odd, tracking):
    tracking.copy_from(odd, "model_versions")
    tracking_dfs = odd.read("tracking_runs"), odd.read("run_metrics")
    first_result, second_result = (
        tracking.register_winners(*tracking_dfs) for _ in range(2)
    )
    key_columns = ["model_name", "version", "run_id"]
    winners = collect_sorted_tuples(first_result.winners, *key_columns)
    assert collect_sorted_tuples(second_result.winners, *key_columns) == winners
    assert ("two tags-model", 2**40 + 1, "two tags 00") in winners

    registry_df = tracking.read("model_versions")
    assert collect_sorted_tuples(
        registry_df.filter("tags IS NULL").drop("tags")
    ) == collect_sorted_tuples(odd.read("model_versions"))
    tag_filter = (
        "tags.model_type = model_type AND tags.selection_metric = 'aggregate_score'"
    )
    assert (
        collect_sorted_tuples(
            registry_df.filter(f"{tag_filter} AND description <> ''"), *key_columns
        )
        == winners
    )
    assert ("too old",) in collect_sorted_tuples(first_result.failed, "experiment_name")
    with pytest.raises(RegistrationError):
        first_result.require_success()


def test_each_new_comparison_registers_best_model(tracking):
    def log_run(run_id: str, hour: int, recall: float) -> None:
        timestamp = datetime(2024, 1, 1, hour, tzinfo=UTC)
        tags = {"model_type": "Random Forest" if run_id == "forest" else "XGBoost"}
        tracking.log_run(
            RunRecord(
                run_id,
                "e",
                "",
                "FINISHED",
                timestamp,
                timestamp,
                tags,
                {},
                {"recall": recall},
            )
        )

    log_run("forest", 0, 0.5)
    for hour, recall in enumerate([0.1, 0.9, 0.2], 1):
        log_run(f"boosted {hour}", hour, recall)
        for _ in range(2):
            tracking.register_winners(
                tracking.read("tracking_runs"), tracking.read("run_metrics")
            )
    registered = collect_sorted_tuples(
        tracking.read("model_versions"), "version", "run_id"
    )
    assert registered == [(1, "forest"), (2, "boosted 2"), (3, "forest")]


def test_update_run_log_upserts_existing_run(odd, tmp_path):
    runs_df = odd.read("tracking_runs")
    metrics_df = odd.read("run_metrics")
    update_run_log(runs_df, metrics_df, str(tmp_path))
    killed_run_df = runs_df.filter("run_id = 'two tags 00'").replace(
        "FINISHED", "KILLED"
    )
    run_log_df = update_run_log(killed_run_df, metrics_df, str(tmp_path))
    assert run_log_df.count() == runs_df.count()
    assert collect_sorted_tuples(
        run_log_df.filter("run_id = 'two tags 00'"), "status", "roc_auc"
    ) == [("KILLED", 0.2)]


def test_unservable_version_raises_with_reason(odd, tmp_path):
    unready_version = odd.read("model_versions").filter("status <> 'READY'").first()
    cases = {
        "has no version": (MODEL_NAME, 10**6),
        unready_version.status: (unready_version.model_name, unready_version.version),
        "no stored model": ("two tags-model", 7),
    }
    for reason, version in cases.items():
        with pytest.raises(VersionNotServableError, match=reason):
            deployment.score_production(
                odd.read("prod_items"), odd, *version, str(tmp_path)
            )


def test_rescoring_overwrites_scores_for_same_version(spark, odd, tmp_path):
    items_df = odd.read("prod_items")
    for input_df in (items_df, items_df.limit(3)):
        output = deployment.score_production(
            input_df, odd, MODEL_NAME, 1, str(tmp_path)
        )
    scores_df = VersionedFolder(spark, output.folder).require().read()
    assert (
        collect_sorted_tuples(scores_df, "model_name", "version")
        == [(MODEL_NAME, 1)] * 3
    )


def test_rejected_requests_are_written_separately(odd, tmp_path):
    output = deployment.serve(odd.read("serving_requests"), odd, str(tmp_path))
    responses_df = output.read("responses")
    unscored = collect_sorted_tuples(
        responses_df.filter("probability IS NULL"), "request_id", "outcome"
    )
    assert (
        collect_sorted_tuples(output.read("refused"), "request_id", "reason")
        == unscored
    )
    assert {"not_found", "no_model", "bad_body", "bad_record"} <= {
        reason for _, reason in unscored
    }
