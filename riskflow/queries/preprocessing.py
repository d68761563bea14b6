"""Queries for data cleaning, feature encoding and scaling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.values import has_all_features
from riskflow.operators import cleaning, drift, encoding, splitting
from riskflow.plans import all_runs, stages
from riskflow.queries.inputs import MODEL_COLUMNS, Project
from riskflow.schema import APPLICATIONS
from riskflow.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

_REPORT = """data struct<original_rows bigint, cleaned_rows bigint, rows_dropped bigint,
    fraud_rate double>, features struct<categorical int, numerical int, total int>"""


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete applications and deprecated columns, leaving values unencoded."""
    base_df = Project(spark, data_dir).base()
    cleaned_df = cleaning.clean(base_df)
    total_count, complete_count, _ = cleaning.count_complete_rows(base_df)
    log.info("cleaning drops %d of %d rows", total_count - complete_count, total_count)
    return cleaned_df


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column in the base and production data."""
    project = Project(spark, data_dir)
    base_profile_df = cleaning.profile_missing_values(project.base()).selectExpr(
        "'old' AS data_source", "*"
    )
    production_profile_df = cleaning.profile_missing_values(
        project.production(MODEL_COLUMNS)
    )
    return base_profile_df.unionByName(
        production_profile_df.selectExpr("'new' AS data_source", "*")
    )


def fit_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save label encoders, returning the code for each categorical feature value."""
    return _fit_and_save_encoders(
        Project(spark, data_dir), APPLICATIONS.text_features
    ).read("dictionary")


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, returning the mean and scale of each numeric feature."""
    return _fit_and_save_encoders(
        Project(spark, data_dir), APPLICATIONS.numeric_features
    ).read("scaler")


def preprocess_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing stage and return the cleaned, encoded and scaled training table."""
    return stages.preprocess(Project(spark, data_dir).run_on_base()).read()


def preprocessing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the preprocessing report for the base table without encoding any rows."""
    project = Project(spark, data_dir)
    base_df = project.base()
    schema = APPLICATIONS.only(base_df.columns)
    report = stages.preprocessing_report(*cleaning.count_complete_rows(base_df), schema)
    with VersionedFolder(spark, project.output()).draft() as output:
        output.write_document(stages.PREPROCESSING_REPORT, report)
    return output.document_row(stages.PREPROCESSING_REPORT, _REPORT).selectExpr(
        "data.*",
        *(f"features.{kind} AS {kind}_features" for kind in report["features"]),
    )


def preprocess_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the train and test sets, fitting on the training set only to avoid data leakage."""
    project = Project(spark, data_dir)
    columns = ["application_id", "split", *MODEL_COLUMNS]
    split_df = splitting.with_split(project.complete_base()).select(*columns)
    fit_result = encoding.fit(split_df.filter("split = 'train'"))
    with VersionedFolder(spark, project.output()).draft() as output:
        stages.save_encoders(output, fit_result)
    return fit_result.encoders.apply(split_df, unseen="keep").drop("unseen_count")


def preprocess_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the base file in every run folder, fitting encoders separately for each run."""
    project = Project(spark, data_dir)
    return all_runs.preprocess_folders(project.read("artifact_lines"), project.output())


def encode_with_saved_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the served model's encoders to production data, keeping nulls and unseen categories."""
    project = Project(spark, data_dir)
    df = cleaning.nullify_missing(project.production(MODEL_COLUMNS))
    model = project.served_model()
    if model is None:
        df = df.filter(F.lit(False))
    encoders = model.encoders if model else encoding.fit(df).encoders
    return encoders.apply(df, unseen="keep")


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production categories missing from each deployable model version's encoders."""
    project = Project(spark, data_dir)
    production_df = project.production(
        APPLICATIONS.text_features, keep=["submitted_at"]
    )
    return drift.find_unseen_categories(
        production_df, project.read("model_versions"), project.read("stored_models")
    )


def production_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly drift of each numeric feature relative to the base table."""
    project = Project(spark, data_dir)
    production_df = project.production(APPLICATIONS.features).filter(
        has_all_features(APPLICATIONS)
    )
    return drift.compute_numeric_drift(project.complete_base(), production_df)


def _fit_and_save_encoders(project: Project, features: list[str]) -> Version:
    with VersionedFolder(project.spark, project.output()).draft() as output:
        stages.save_encoders(
            output, encoding.fit(project.complete_base(), APPLICATIONS.only(features))
        )
    return output
