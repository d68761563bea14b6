"""Queries that detect flipped labels in the training data and the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import scores
from riskflow.models import stored
from riskflow.operators import replay, scoring, suspects
from riskflow.operators.ranking import with_rank
from riskflow.plans import all_runs, detectors, self_check, stages
from riskflow.queries.inputs import Project
from riskflow.schema import APPLICATIONS
from riskflow.sources import score_log
from riskflow.sources.scratch import materialize, store
from riskflow.sources.versions import VersionedFolder

_RECORD, _RUN = ["score_id"], ["workflow_name"]
_VERDICT = [
    "application_id",
    "fraud_bool",
    "p_forest",
    "p_boosted",
    "suspicion",
    "suspected_flip",
]


def detector_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete application with both pre-trained detectors."""
    return _score_with_detectors(Project(spark, data_dir)).selectExpr(
        "application_id",
        *score_log.PREDICTION_COLUMNS,
        "(p_forest + p_boosted) / 2 AS p_mean",
    )


def label_flip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20% of complete applications by label suspicion score."""
    project = Project(spark, data_dir)
    output = stages.check(project.run_on_base(), project.path("stored_models"))
    return output.read().drop("p_forest", "p_boosted")


def label_flip_check_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enough top-ranked suspects to cover most of the label flips confirmed by audits."""
    project = Project(spark, data_dir)
    output = stages.check(
        project.run_on_base(),
        project.path("stored_models"),
        project.path("trusted_labels"),
    )
    ranked_df = suspects.with_review_rank(output.stored(), APPLICATIONS.key)
    return ranked_df.select(
        "application_id", "review_rank", "fraud_bool", "suspicion", "true_flip"
    )


def check_merged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected flips in the merged retraining set, with review rank and data source."""
    project = Project(spark, data_dir)
    key_cols = ["application_id", replay.SOURCE]
    merged_df = replay.union_with_source(
        materialize(project.complete_production()), project.complete_base()
    )
    scored_df = scoring.with_detector_probabilities(merged_df, project.detectors())
    scored_df = suspects.with_suspicion(
        scored_df.select(*key_cols, *score_log.PREDICTION_COLUMNS)
    )
    return (
        suspects.with_review_rank(scored_df, key_cols)
        .filter(suspects.in_top_share())
        .select(
            *reversed(key_cols),
            "review_rank",
            *score_log.PREDICTION_COLUMNS,
            "suspicion",
        )
    )


def validation_report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspected flips in the base table by categorical feature and value."""
    project = Project(spark, data_dir)
    scored_df = suspects.with_suspicion(_score_with_detectors(project)).select(
        "application_id", "fraud_bool", "suspicion", *APPLICATIONS.text_features
    )
    segments_df = suspects.build_segment_report(
        suspects.with_flags(scored_df, APPLICATIONS.key)
    )
    with VersionedFolder(spark, project.output()).draft() as output:
        total = output.write(segments_df, measure={"total": F.max("suspected_rows")})[
            "total"
        ]
        output.write_document(
            stages.VALIDATION_REPORT, {"suspected_rows_total": total or 0}
        )
    return output.read()


def quarantine_then_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, excluding rows flagged by the label check."""
    project = Project(spark, data_dir)
    run = project.run_on_base()
    stages.check(run, project.path("stored_models"))
    return stages.preprocess(run, quarantine=True).read()


def align_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded and audited labels for every base and production application."""
    project = Project(spark, data_dir)
    base_df = project.base().select("application_id", "fraud_bool")
    labels_df = replay.union_with_source(project.production(["fraud_bool"]), base_df)
    return _join_trusted_labels(project, labels_df).select(
        replay.SOURCE,
        "application_id",
        F.col("fraud_bool").alias("recorded_label"),
        "trusted_label",
        suspects.label_audit_status().alias("verdict"),
        "true_flip",
    )


def suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged record's suspicion score and its three components."""
    log_df = score_log.usable(Project(spark, data_dir).read("score_log"))
    signals = scores.label_noise_signals(*map(F.col, score_log.PREDICTION_COLUMNS))
    return (
        score_log.records(
            log_df, *_RUN, "application_id", *score_log.PREDICTION_COLUMNS
        )
        .withColumns(signals | {"suspicion": scores.suspicion(signals)})
        .drop(*score_log.PREDICTION_COLUMNS)
    )


def rank_by_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged records by suspicion score, globally and within each run."""
    sort_cols = suspects.review_order(_RECORD)
    records = store(Project(spark, data_dir).scored_records(*_RUN))
    ranked_df = with_rank(records, sort_cols, rank="overall_rank")
    return with_rank(ranked_df, sort_cols, _RUN, rank="run_rank", population=records)


def flip_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall of true flips among the log's top k suspects for each review size k."""
    return suspects.compute_recall_curve(
        Project(spark, data_dir).scored_records("true_flip"), _RECORD
    )


def tune_review_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of top-ranked suspects to review for each run."""
    records_df = Project(spark, data_dir).scored_records(*_RUN, "true_flip")
    return suspects.compute_review_sizes(records_df, _RECORD, _RUN).drop("last_suspect")


def flag_logged_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged records, flagging those ranked within their run's review size."""
    project = Project(spark, data_dir)
    return all_runs.flag_logged(
        project.read("score_log"), project.read("trusted_labels"), project.output()
    )


def repeat_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit queue of applications flagged by multiple runs."""
    project = Project(spark, data_dir)
    records_df = project.scored_records(*_RUN, "application_id", "scored_at")
    audits_df = project.read("trusted_labels").selectExpr(
        "application_id", "fraud_bool trusted_label"
    )
    return suspects.find_repeat_suspects(records_df).join(
        audits_df, "application_id", "left"
    )


def approx_suspicion_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the suspicion threshold that selects about the top 20% of each run's records."""
    return suspects.estimate_cutoffs(
        Project(spark, data_dir).scored_records(*_RUN), _RUN
    )


def approx_review_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review size needed to cover most true flips across the entire score log."""
    records_df = Project(spark, data_dir).scored_records("true_flip")
    return suspects.compute_pooled_review_size(records_df, _RECORD)


def learn_flip_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the base table's labels by cross-validation and join the audit results."""
    project = Project(spark, data_dir)
    return _join_trusted_labels(
        project, self_check.cross_validate_labels(project.base())
    ).select(*_VERDICT, "true_flip")


def publish_flip_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train detectors on the base table, publish them and use them to check production labels."""
    project = Project(spark, data_dir)
    tracking = project.new_tracking()
    train_sizes = detectors.publish(project.base(), tracking)
    published_detectors = stored.load_detectors(tracking.read("stored_models"))
    flagged_df = stages.flag_suspects(
        materialize(project.complete_production()), published_detectors
    )
    with project.new_run().validated.draft() as output:
        stages.write_suspects(output, flagged_df)
    train_size_cols = (
        F.lit(size).cast("bigint").alias(name) for name, size in train_sizes.items()
    )
    return flagged_df.select(*_VERDICT[:2], *train_size_cols, *_VERDICT[2:])


def iterative_label_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and flag suspected flips until convergence, then join the audit results."""
    project = Project(spark, data_dir)
    audited_df = _join_trusted_labels(
        project, self_check.clean_until_converged(project.base())
    )
    return audited_df.select(
        *_VERDICT, "times_flagged", *self_check.PROGRESS_COLUMNS, "true_flip"
    )


def _join_trusted_labels(project: Project, df: DataFrame) -> DataFrame:
    return suspects.with_trusted_label(
        df, project.read("trusted_labels"), repeats=False
    )


def _score_with_detectors(project: Project) -> DataFrame:
    return scoring.with_detector_probabilities(
        project.complete_base(), project.detectors()
    )
