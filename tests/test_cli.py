"""End-to-end CLI tests, from raw data ingestion to scoring."""

import json
import shlex
from pathlib import Path

import pytest

from riskflow import cli
from riskflow.plans.tracking import TrackingStore
from tests.support import collect_sorted_tuples

SMALL_MODEL_ARGS = "--trees 4 --forest-samples 1 --forest-depth 3 --rounds 3"


@pytest.fixture
def riskflow(spark, odd, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its stdout."""

    def run_cli(command: str, status: int = 0) -> str:
        run_args = f"--root {tmp_path} --run one"
        argv = shlex.split(
            command.format(tables=odd.folder, out=tmp_path, run=run_args)
        )
        assert cli.main(argv) == status
        return capsys.readouterr().out.strip()

    return run_cli


def test_pipeline_runs_stage_by_stage(spark, odd, riskflow):
    riskflow("land {run} --source {tables}/base_applications.parquet")
    riskflow("fetch {run} --items {tables}/prod_items.parquet --max-items ''")
    riskflow("merge {run} --replay-ratio 0.5")
    riskflow("check {run} --detectors {tables}/stored_models.parquet")
    riskflow("preprocess {run} --quarantine")
    riskflow("record-datasets {run} --tracking {out}/log")
    riskflow("train {run} --family forest --tracking {out}/log " + SMALL_MODEL_ARGS)
    riskflow("register --tracking {out}/log", status=1)
    riskflow("gate --registry {out}/log", status=1)
    riskflow("train {run} --family boosted --tracking {out}/log " + SMALL_MODEL_ARGS)
    riskflow("register --tracking {out}/log")
    assert (
        json.loads(riskflow("gate --registry {out}/log --version 1"))["status"]
        == "READY"
    )
    scores_path = riskflow(
        "score --registry {out}/log --items {tables}/prod_items.parquet --output {out}"
    )
    assert (
        spark.read.parquet(f"{scores_path}/rows").count()
        == odd.read("prod_items").count()
    )


def test_training_workflow_runs_in_one_command(riskflow):
    command = """training-workflow {run} --base {tables}/base_applications.parquet
        --detectors {tables}/stored_models.parquet --tracking {out}/log """
    assert riskflow(command + "--until land").endswith("/one")
    assert "is_winner" in riskflow(command + SMALL_MODEL_ARGS)


def test_trains_and_registers_model_from_raw_csv(odd, riskflow, tmp_path):
    odd.base().drop("application_id").toPandas().to_csv(
        tmp_path / "Base.csv", index=False
    )
    common_args = (
        " {out}/Base.csv --source-format csv --tracking {out}/log " + SMALL_MODEL_ARGS
    )
    for _ in range(2):
        riskflow("publish-detectors --source" + common_args)
    riskflow(
        "training-workflow {run} --detectors {out}/log --output-format csv --base"
        + common_args
    )
    assert (
        json.loads(riskflow("gate --registry {out}/log --version 1"))["status"]
        == "READY"
    )
    models_df = TrackingStore(odd.spark, f"{tmp_path}/log").read("stored_models")
    assert models_df.count() == models_df.select("model_uri").distinct().count() == 4
    assert list(tmp_path.glob("one/artifacts/validated/*/rows/*.csv"))

    (preprocessed_dir,) = tmp_path.glob("one/artifacts/preprocessed/*/rows")
    riskflow(
        f"land-preprocessed --root {tmp_path} --run two --files {preprocessed_dir}"
    )
    model_dir = riskflow(
        "train --root {out} --run two --family boosted " + SMALL_MODEL_ARGS
    )
    first_report = next(
        tmp_path.glob("one/artifacts/models/boosted/*/training_report.json")
    )
    reports = [
        json.loads(file.read_text())
        for file in (first_report, Path(model_dir, first_report.name))
    ]
    assert (
        reports[0]["evaluation"]["confusion"] == reports[1]["evaluation"]["confusion"]
    )


def test_existing_tables_can_be_imported_and_served(spark, riskflow):
    riskflow("adopt --tables {tables} --tracking {out}/log")
    decisions_path = riskflow("register --tracking {out}/log --experiment 'two tags'")
    assert collect_sorted_tuples(spark.read.parquet(decisions_path), "version") == [
        (2**40 + 1,)
    ]
    serve_command = "serve --requests {tables}/serving_requests.parquet --output {out}/answers --registry "
    original_output, imported_output = (
        riskflow(serve_command + registry) for registry in ("{tables}", "{out}/log")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{original_output}/responses")
    ) == collect_sorted_tuples(spark.read.parquet(f"{imported_output}/responses"))


def test_stream_and_query_commands_write_output(spark, riskflow, tmp_path):
    riskflow("stream flip-alerts --tables {tables} --output {out}/alerts")
    assert list(tmp_path.glob("alerts/batches/*/alerts/*.parquet"))
    report_path = riskflow(
        "query split_report --tables {tables} --save-to {out}/report"
    )
    assert collect_sorted_tuples(spark.read.parquet(report_path), "split") == [
        ("test",),
        ("train",),
    ]


@pytest.mark.parametrize(
    "line, reason",
    [
        ("land {run} --source {out}/absent", "no table"),
        ("merge {run} --replay-ratio 2", "between 0 and 1"),
        ("stream retrain --tables {tables} --output {out}", "tracking store"),
    ],
)
def test_invalid_command_fails_and_logs_reason(riskflow, caplog, line, reason):
    riskflow(line, status=1)
    assert reason in caplog.text
