"""Queries for standalone model training, end-to-end workflows and retraining studies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskflow.models.families import BOOSTED, FOREST
from riskflow.plans import stages, studies, training
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.workflows import Sources, Workflow
from riskflow.queries.inputs import MODEL_COLUMNS, Project
from riskflow.schema import APPLICATIONS
from riskflow.sources import run_files


def train_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a balanced random forest, then score every complete application."""
    return _train_and_score(Project(spark, data_dir), FOREST.name)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload gradient-boosted trees, then score every complete application."""
    return _train_and_score(Project(spark, data_dir), BOOSTED.name)


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both families and report sizes, parameters, metrics, timings and per-class results."""
    run = Project(spark, data_dir).run_on_base()
    stages.preprocess(run)
    training.train_both_families(run)
    return training.load_training_reports(run)


def train_from_preprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both families on the pooled preprocessed records of earlier runs and score them."""
    project = Project(spark, data_dir)
    schema = APPLICATIONS.only(MODEL_COLUMNS).keyed_by("workflow_name", "line_no")
    run = RunFolder(spark, project.output(), "pooled", schema)
    lines = run_files.named(
        project.read("artifact_lines"), run_files.PREPROCESSED_DATA_PATH
    )
    numeric_schema = replace(schema, types=dict.fromkeys(schema.types, "double"))
    records = run_files.read_records(lines, numeric_schema)
    imported = stages.import_preprocessed(run, records, project.path("artifact_lines"))
    outputs = training.train_both_families(run, tracking=project.new_tracking())
    models = {family: training.load_model(output) for family, output in outputs.items()}
    probabilities = [
        training.probability(spark, model.ensemble, schema).alias(f"p_{family}")
        for family, model in models.items()
    ]
    rejected_df = imported.read("rejected")
    split_df = training.load_split_rows(run, run.split.require())
    return split_df.select(
        *schema.key, "split", schema.label, *probabilities
    ).unionByName(
        rejected_df.selectExpr(*schema.key, "'rejected' AS split"),
        allowMissingColumns=True,
    )


def training_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training workflow on the base table and return a summary by model family."""
    return _run_workflow(Project(spark, data_dir), "train", production=None)


def retraining_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on production data and all historical rows and return a summary by model family."""
    project = Project(spark, data_dir)
    return _run_workflow(project, "retrain", production=project.path("prod_items"))


def retrain_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score production data using models trained with and without suspected label errors."""
    project = Project(spark, data_dir)
    scored_df = studies.evaluate_quarantine(
        project.base(), project.production(), project.detectors()
    )
    return scored_df.drop("prediction")


def replay_ratio_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest production month after retraining with partial and with full replay."""
    project = Project(spark, data_dir)
    return studies.evaluate_replay_ratios(project.base(), project.production())


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each production month with a forest trained on all earlier data."""
    project = Project(spark, data_dir)
    return studies.walk_forward(project.base(), project.production(), project.output())


def _train_and_score(project: Project, family: str) -> DataFrame:
    run = project.run_on_base()
    stages.preprocess(run)
    model = training.load_model(
        training.train(run, family, tracking=project.new_tracking())
    )
    split_df = training.load_split_rows(run, run.split.require())
    return training.predict(split_df, model.ensemble, APPLICATIONS)


def _run_workflow(project: Project, name: str, production: str | None) -> DataFrame:
    sources = Sources(
        project.path("base_applications"), project.path("stored_models"), production
    )
    tracking = project.new_tracking("model_versions")
    return (
        Workflow(project.spark, project.output(), name, sources, tracking)
        .run()
        .summary()
    )
