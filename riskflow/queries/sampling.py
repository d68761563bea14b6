"""Queries for replay sampling, merging, train/test splitting and class-balanced sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import cleaning, replay, sampling, splitting
from riskflow.plans import all_runs, stages, studies, training
from riskflow.queries.inputs import Project
from riskflow.schema import APPLICATIONS
from riskflow.settings import REPLAY_RATIO, ForestSettings
from riskflow.sources import run_files
from riskflow.sources.scratch import Stored

_MERGE_REPORT = """
    new_data struct<records bigint, features int, fraud_count bigint, fraud_ratio double>,
    old_data struct<original_records bigint>,
    merged_data struct<total_records bigint, features int, source_distribution struct<old bigint>,
        fraud_count bigint, fraud_ratio double>"""


def replay_sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled base rows, flagging an exact-size replay sample stratified by class."""
    labels_df = Project(spark, data_dir).base().select("application_id", "fraud_bool")
    return replay.with_replay_sample(labels_df).withColumnsRenamed(
        {"stratum_rows": "class_rows", "quota": "class_quota"}
    )


def replay_sample_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from unlabelled base files, flagging an exact-size replay sample per file."""
    lines_df = run_files.named(
        Project(spark, data_dir).read("artifact_lines"), run_files.OLD_DATA_PATH
    )
    records_df = run_files.records(
        lines_df, labelled=F.array_contains("header", APPLICATIONS.label)
    )
    unlabelled_df = records_df.filter("labelled IS NOT TRUE").select(
        "workflow_name", "line_no"
    )
    schema = APPLICATIONS.keyed_by(*unlabelled_df.columns)
    flagged_df = replay.with_replay_sample(
        unlabelled_df, schema=schema, by=["workflow_name"]
    )
    return flagged_df.withColumnRenamed("stratum_rows", "file_rows")


def approx_replay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a Bernoulli replay sample of approximate size that is stable as the table grows."""
    labels_df = (
        Project(spark, data_dir).base().select("application_id", "fraud_bool").dropna()
    )
    return sampling.with_bernoulli_sample(labels_df, APPLICATIONS.key, REPLAY_RATIO)


def merge_with_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch production data, merge it with a replay sample of base rows and return the report."""
    project = Project(spark, data_dir)
    run = project.run_on_base()
    stages.fetch(run, project.path("prod_items"), file_format="parquet")
    report_df = stages.merge(run).document_row(stages.MERGE_REPORT, _MERGE_REPORT)
    return report_df.selectExpr(
        "new_data.records AS new_records",
        "new_data.features AS new_features",
        "new_data.fraud_count AS new_fraud_count",
        "new_data.fraud_ratio AS new_fraud_ratio",
        "old_data.original_records AS old_records",
        "merged_data.source_distribution.old AS replayed_records",
        "merged_data.total_records",
        "merged_data.fraud_count",
        "merged_data.fraud_ratio",
        "merged_data.features AS merged_features",
    )


def merge_full_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all production rows with all labelled base rows, tagging each with its source."""
    project = Project(spark, data_dir)
    return replay.merge(
        project.production(), cleaning.conform_to_schema(project.base())[0], ratio=1
    )


def shuffle_merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position in the seeded random order written by the merge stage."""
    project = Project(spark, data_dir)
    run = project.run_on_base()
    stages.fetch(run, project.path("prod_items"), file_format="parquet")
    output = stages.merge(run, ratio=1, shuffle=True)
    merged_df = replay.merge(run.new.require().read(), project.base(), ratio=1)
    keys = Stored(
        merged_df.select(replay.SOURCE, *APPLICATIONS.key), output.row_count()
    )
    return replay.with_position(keys, APPLICATIONS.key)


def merge_reports_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a merge report for every run folder that has new data."""
    project = Project(spark, data_dir)
    return all_runs.report_merges(project.read("artifact_lines"), project.output())


def replay_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the training set's composition changes over successive monthly replay merges."""
    project = Project(spark, data_dir)
    return studies.build_replay_generations(
        project.base(), project.production(), project.output()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every complete application to the train or test split."""
    labels_df = (
        Project(spark, data_dir).complete_base().select("application_id", "fraud_bool")
    )
    return splitting.with_split(labels_df)


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, fraud rate and positive class weight of the train and test splits."""
    return splitting.summarize_split(Project(spark, data_dir).complete_base())


def balanced_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a class-balanced sample of complete applications for each tree in a forest."""
    complete_df = Project(spark, data_dir).complete_base()
    return sampling.sample_balanced_keys(complete_df, ForestSettings().trees)


def register_split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a run's train and test datasets and return the dataset log."""
    project = Project(spark, data_dir)
    run = project.run_on_base()
    tracking = project.new_tracking()
    stages.preprocess(run)
    training.record_datasets(run, tracking)
    return tracking.read("datasets").drop("workflow_name", "location")
