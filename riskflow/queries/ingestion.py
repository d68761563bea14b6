"""Ingestion queries for the gold table, the production store and files in run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import file_audits
from riskflow.plans import all_runs, hand_over, stages
from riskflow.queries.inputs import Project
from riskflow.settings import RETRAINING_ITEM_CAP
from riskflow.sources import production, run_files


def land_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the gold table as CSV in a run's raw folder and read it back."""
    project = Project(spark, data_dir)
    return stages.land(project.new_run(), project.path("base_applications")).read()


def fetch_production_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all production items as a run's new data and return them in the application schema."""
    project = Project(spark, data_dir)
    return stages.fetch(project.new_run(), project.path("prod_items")).read()


def fetch_capped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw production items, up to the limit for one retraining run."""
    items_df = production.scan_items(
        Project(spark, data_dir).read("prod_items"), RETRAINING_ITEM_CAP
    )
    return items_df.select("item_no", "application_id", "attributes")


def audit_production_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit production items against the schema for missing, unparseable and extra attributes."""
    return production.audit_attributes(Project(spark, data_dir).read("prod_items"))


def read_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV files from all runs into a single typed DataFrame."""
    return run_files.read_records(_load_raw_lines(spark, data_dir))


def infer_csv_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column of each raw file would be scaled, encoded or passed through."""
    return file_audits.infer_column_roles(_load_raw_lines(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against the application schema."""
    return file_audits.check_headers(_load_raw_lines(spark, data_dir))


def clean_files_leniently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each raw file that remain after the label check's lenient cleaning."""
    return file_audits.audit_lenient_cleaning(_load_raw_lines(spark, data_dir))


def check_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs exist in each run folder and which stages can run with them."""
    return file_audits.run_inputs(Project(spark, data_dir).read("artifact_lines"))


def load_preprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's preprocessed file is valid for training."""
    lines_df = Project(spark, data_dir).read("artifact_lines")
    preprocessed_df = run_files.named(lines_df, run_files.PREPROCESSED_DATA_PATH)
    return file_audits.check_trainability(preprocessed_df).drop("object_key")


def copy_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every run's raw CSV files to another store and list the files at the destination."""
    project = Project(spark, data_dir)
    destination = all_runs.copy_files(project.read("artifact_lines"), project.output())
    return all_runs.list_files(destination)


def hand_over_csv_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's merged, suspect and encoded CSV outputs and profile their columns."""
    project = Project(spark, data_dir)
    lines_df = project.read("artifact_lines")
    return hand_over.profile_outputs(
        hand_over.hand_over(lines_df, project.detectors(), project.output())
    )


def _load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_files.filter_by_path(Project(spark, data_dir).read("artifact_lines"))
