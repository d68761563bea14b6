"""The model stages of a workflow run: split, record the datasets, train, evaluate and log."""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import logging
import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import riskflow
from riskflow.functions import scores
from riskflow.functions.literals import quoted, create_small_df
from riskflow.models import learners, stored
from riskflow.models.ensemble import Ensemble
from riskflow.models.families import FAMILIES, FOREST, ModelFamily
from riskflow.operators import evaluation, replay, splitting
from riskflow.operators.encoding import VECTOR
from riskflow.plans import stages
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.tracking import TABLES, RunRecord, TrackingStore
from riskflow.schema import RowSchema
from riskflow.session import run_concurrently
from riskflow.settings import Settings
from riskflow.sources.versions import Version

log = logging.getLogger(__name__)

TRAINING_REPORT = "training_report.json"
SIGNATURE_FILE = "signature.json"
EXAMPLE_ROWS = 5
DATASET_CONTEXTS = {"train": "training", "test": "evaluation"}

_REPORT_SCHEMA = """family string, entry string, precision double, recall double, f1_score double,
    support bigint, n_train bigint, n_test bigint, n_features int, n_estimators int, max_depth int,
    seed int, pos_weight double, roc_auc double, log_loss double, train_time_seconds double,
    prediction_time_seconds double, total_time_seconds double"""


def split(run: RunFolder, settings: Settings = Settings()) -> Version:
    """Compute the train/test split once, so both model families are evaluated on the same rows.

    Only the two split cutoffs are written; ``load_split_rows`` applies them.
    """
    preprocessed = run.preprocessed.require()

    def write_cutoffs(output: Version) -> None:
        df = preprocessed.read()
        schema = _resolve_schema(run, df)
        cutoffs_df = splitting.compute_split_cutoffs(
            df, settings.test_share, settings.seed, schema
        )
        aggs = {
            "n_train": F.expr("sum(stratum_rows - quota)"),
            "n_test": F.sum("quota"),
        }
        aggs["n_train_frauds"] = F.sum(
            F.expr("stratum_rows - quota") * F.col(schema.label)
        )
        write_stats = output.write(cutoffs_df, "cutoffs", measure=aggs)
        output.facts["sizes"] = {name: write_stats[name] for name in aggs}

    inputs = {
        "rows": preprocessed.name,
        "test_share": settings.test_share,
        "seed": settings.seed,
    }
    return run.stage("split", run.split, write_cutoffs, inputs, run_once=True)


def load_split_rows(run: RunFolder, split_version: Version) -> DataFrame:
    """Load the preprocessed rows used by ``split_version``, with a train/test ``split`` column."""
    inputs = split_version.facts["inputs"]
    df = next(v for v in run.preprocessed.history() if v.name == inputs["rows"]).read()
    split_df = splitting.with_split_from_cutoffs(
        df, split_version.read("cutoffs"), inputs["seed"], _resolve_schema(run, df)
    )
    return split_df.drop("class_rows", "class_test_rows")


def record_datasets(
    run: RunFolder, tracking: TrackingStore, settings: Settings = Settings()
) -> Version:
    """Write the train and test sets as named datasets and add them to the dataset log."""
    split_version = split(run, settings)
    split_df = load_split_rows(run, split_version)
    schema = _resolve_schema(run, split_df)

    def write_split(output: Version, split_name: str) -> dict[str, Any]:
        target = F.col(schema.label).alias("target")
        df = split_df.filter(F.col("split") == split_name).select(
            *schema.features, target
        )
        # Summing row hashes is order-independent and, unlike XOR, does not cancel out duplicates.
        aggs = {"checksum": F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))}
        write_stats = output.write(df, split_name, measure=aggs)
        signature = _build_signature(output.read(split_name))
        output.write_document(f"{split_name}_{SIGNATURE_FILE}", signature)
        digest_input = f"{write_stats['row_count']}:{write_stats['checksum']}"
        return {
            "workflow_name": run.name,
            "dataset_name": f"training_data_{split_name}",
            "context": DATASET_CONTEXTS[split_name],
            "location": output.published_path(split_name),
            "row_count": write_stats["row_count"],
            "column_names": df.columns,
            "column_types": [dtype for _, dtype in df.dtypes],
            "example_count": len(signature["examples"]),
            "digest": hashlib.sha256(digest_input.encode()).hexdigest(),
        }

    def write_datasets(output: Version) -> None:
        writes = [
            functools.partial(write_split, output, name) for name in DATASET_CONTEXTS
        ]
        output.facts["records"] = run_concurrently(run.spark, writes)

    datasets = run.stage(
        "datasets",
        run.datasets,
        write_datasets,
        {"split": split_version.name},
        run_once=True,
    )
    records_df = create_small_df(
        run.spark, datasets.facts["records"], TABLES["datasets"]
    )
    tracking.append(f"datasets {datasets.name}", datasets=records_df)
    return datasets


def train(
    run: RunFolder,
    family_name: str,
    settings: Settings = Settings(),
    tracking: TrackingStore | None = None,
) -> Version:
    """Train one model family on the run's training set and evaluate it on the test set.

    The output contains the ``model`` with its encoders, test ``predictions``, signature and
    training report. If ``tracking`` is given, the run is logged whether it succeeds or fails.
    Logging errors never cause training to fail.
    """
    family = FAMILIES[family_name]
    split_version = split(run, settings)
    learner_settings = settings.forest if family is FOREST else settings.boosting
    params = {**dataclasses.asdict(learner_settings), "seed": settings.seed}
    if family is not FOREST:
        n_train, n_frauds = (
            split_version.facts["sizes"][name] for name in ("n_train", "n_train_frauds")
        )
        params["pos_weight"] = (n_train - n_frauds) / n_frauds
    run_id = uuid.uuid4().hex
    start_time = datetime.now(UTC)

    def train_and_evaluate(output: Version) -> None:
        df = load_split_rows(run, split_version)
        schema = _resolve_schema(run, df)
        train_df = df.filter("split = 'train'")
        test_df = df.filter("split = 'test'")
        assembled_df = train_df.withColumn(VECTOR, _feature_vector(schema))
        ensemble, train_time = _time_call(
            learners.learn, family.name, assembled_df, settings, schema
        )
        predictions_df = predict(test_df, ensemble, schema)
        _, prediction_time = _time_call(output.write, predictions_df, "predictions")

        eval_df = output.read("predictions").withColumnRenamed(schema.label, "label")
        results, signature, _ = run_concurrently(
            run.spark,
            [
                lambda: _evaluate_predictions(eval_df),
                lambda: _build_signature(train_df.select(*schema.features)),
                lambda: _save_model(run, output, family.model_uri(run_id), ensemble),
            ],
        )
        output.write_document(
            SIGNATURE_FILE, signature | {"output": "fraud probability, double"}
        )
        results["metrics"] |= {
            "train_time_seconds": train_time,
            "prediction_time_seconds": prediction_time,
            "total_time_seconds": train_time + prediction_time,
        }
        metadata = {
            "timestamp": datetime.now(UTC).isoformat(),
            "riskflow_version": riskflow.__version__,
            "spark_version": run.spark.version,
            "numpy_version": np.__version__,
            **split_version.facts["sizes"],
            "n_features": len(schema.features),
            "model_params": params,
        }
        output.write_document(
            TRAINING_REPORT, {"metadata": metadata, "evaluation": results}
        )
        output.facts.update(run_id=run_id, started=start_time.isoformat())

    try:
        inputs = {
            "split": split_version.name,
            "experiment": settings.experiment,
            "settings": params,
        }
        training_output = run.stage(
            f"train {family.name}", run.model(family.name), train_and_evaluate, inputs
        )
    except Exception:
        _try_log_run(
            tracking,
            _record(family, settings, run_id, "FAILED", start_time, datetime.now(UTC)),
        )
        raise
    _try_log_run(
        tracking,
        _build_finished_record(family, settings, training_output),
        training_output.read("model"),
    )
    return training_output


def train_both_families(
    run: RunFolder,
    settings: Settings = Settings(),
    tracking: TrackingStore | None = None,
) -> dict[str, Version]:
    """Train both model families concurrently on the same train/test split."""
    split(run, settings)
    tasks = (
        functools.partial(train, run, family, settings, tracking) for family in FAMILIES
    )
    return dict(zip(FAMILIES, run_concurrently(run.spark, tasks)))


def load_training_reports(run: RunFolder) -> DataFrame:
    """Load both training reports, with one row per model family and classification report entry."""
    rows = []
    for family in FAMILIES:
        report = run.model(family).require().document(TRAINING_REPORT)
        metadata = report["metadata"]
        results = report["evaluation"]
        params = metadata["model_params"]
        model_info = {
            "family": family,
            "n_estimators": params.get("trees") or params["rounds"],
        }
        for entry, entry_metrics in results["classification_report"].items():
            rows.append(
                metadata
                | params
                | model_info
                | results["metrics"]
                | entry_metrics
                | {"entry": entry}
            )
    return create_small_df(run.spark, rows, _REPORT_SCHEMA)


def load_model(training_output: Version) -> stored.Model:
    """Load the model saved by a training stage."""
    model_df = training_output.read("model")
    (model,) = stored.load(model_df, [training_output.facts["model_uri"]]).values()
    return model


def predict(df: DataFrame, ensemble: Ensemble, schema: RowSchema) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns and drop the encoded feature columns."""
    return (
        df.withColumn("probability", probability(df.sparkSession, ensemble, schema))
        .withColumn("prediction", scores.prediction(F.col("probability")))
        .drop(*schema.features)
    )


def probability(spark: SparkSession, ensemble: Ensemble, schema: RowSchema) -> Column:
    """Return an expression that computes fraud probability from the encoded feature columns."""
    return ensemble.probability(spark, _feature_vector(schema), schema.features)


def _resolve_schema(run: RunFolder, df: DataFrame) -> RowSchema:
    return replay.resolve_row_schema(df, run.schema).only(df.columns)


def _feature_vector(schema: RowSchema) -> Column:
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in schema.features)})"
    )


def _time_call(func: Callable[..., Any], *args: Any) -> tuple[Any, float]:
    start = time.perf_counter()
    return func(*args), time.perf_counter() - start


def _build_signature(df: DataFrame) -> dict[str, Any]:
    return {
        "columns": [{"name": name, "type": dtype} for name, dtype in df.dtypes],
        "examples": [row.asDict() for row in df.take(EXAMPLE_ROWS)],
    }


def _save_model(run: RunFolder, output: Version, uri: str, ensemble: Ensemble) -> None:
    preprocessed = run.preprocessed.require()
    model = stored.Model(ensemble, stages.load_encoders(preprocessed))
    output.write(
        stored.model_to_row(output.spark, uri, model, preprocessed.path("dictionary")),
        "model",
    )
    output.facts["model_uri"] = uri


def _evaluate_predictions(predictions_df: DataFrame) -> dict[str, Any]:
    """Compute the metrics, confusion matrix and classification report for test predictions."""
    metrics_row = evaluation.evaluate(predictions_df).first()
    counts = {name: metrics_row[name] for name in evaluation.CONFUSION_COLUMNS}
    confusion_df = create_small_df(
        predictions_df.sparkSession, [counts], ", ".join(f"{n} long" for n in counts)
    )
    entries = (row.asDict() for row in evaluation.class_report(confusion_df).collect())
    return {
        "metrics": {name: metrics_row[name] for name in evaluation.METRICS},
        "confusion": counts,
        "classification_report": {entry.pop("entry"): entry for entry in entries},
    }


def _record(
    family: ModelFamily,
    settings: Settings,
    run_id: str,
    status: str,
    start_time: datetime,
    end_time: datetime,
) -> RunRecord:
    tags = {
        "model_type": family.model_type,
        "algorithm": learners.ALGORITHMS[family.name],
    }
    return RunRecord(
        run_id, settings.experiment, family.run_name, status, start_time, end_time, tags
    )


def _build_finished_record(
    family: ModelFamily, settings: Settings, training_output: Version
) -> RunRecord:
    """Build a finished run's record from saved output only, so it can be logged after a restart."""
    report = training_output.document(TRAINING_REPORT)
    metadata = report["metadata"]
    timestamps = map(
        datetime.fromisoformat,
        (training_output.facts["started"], metadata.pop("timestamp")),
    )
    return dataclasses.replace(
        _record(
            family, settings, training_output.facts["run_id"], "FINISHED", *timestamps
        ),
        params=metadata.pop("model_params") | metadata,
        metrics=report["evaluation"]["metrics"],
        artifact_uri=training_output.path(),
    )


def _try_log_run(
    tracking: TrackingStore | None, record: RunRecord, model_df: DataFrame | None = None
) -> None:
    if tracking is None:
        return
    try:
        tracking.log_run(record, model_df)
    except Exception:
        log.warning("run %s could not be logged", record.run_id, exc_info=True)
