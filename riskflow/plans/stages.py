"""The data stages of a workflow run: land, fetch, merge, check and preprocess."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.functions.literals import quoted
from riskflow.functions.values import is_valid_label
from riskflow.models import stored
from riskflow.models.ensemble import Ensemble
from riskflow.operators import cleaning, encoding, replay, scoring, suspects
from riskflow.operators.layout import repartition_small_input
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.tracking import load_model_table
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.session import run_concurrently
from riskflow.settings import REPLAY_RATIO, SEED, Settings, validate_fraction
from riskflow.sources import production
from riskflow.sources.flat_tables import load_keyed
from riskflow.sources.formats import load_required
from riskflow.sources.scratch import materialize, store
from riskflow.sources.versions import Version

log = logging.getLogger(__name__)

FETCH_REPORT = "fetch_report.json"
MERGE_REPORT = "merge_report.json"
VALIDATION_REPORT = "validation_report.json"
PREPROCESSING_REPORT = "preprocessing_report.json"


def land(
    run: RunFolder,
    source: str,
    source_format: str = "parquet",
    file_format: str = "csv",
) -> Version:
    """Snapshot the gold table into the run folder to isolate the run from later source changes."""

    def build(output: Version) -> None:
        df = load_conformed(run.spark, source, source_format, run.schema)
        output.write(df, file_format=file_format)

    return run.stage("land", run.base, build, {"source": source, "format": file_format})


def attach_base_table(run: RunFolder, source: str) -> Version:
    """Link an immutable, typed Parquet table as the run's base data without copying it."""
    return run.stage(
        "land", run.base, lambda output: output.link(source), {"source": source}
    )


def fetch(
    run: RunFolder, source: str, max_items: int | None = None, file_format: str = "csv"
) -> Version:
    """Conform production items (at most ``max_items``) and write them as the run's new data."""
    schema = run.schema

    def build(output: Version) -> None:
        items = load_required(run.spark, source)
        if max_items is not None:
            items = production.scan_items(items, max_items, schema.key)
        observation = Observation()
        presence_metrics = [
            F.expr(f"bool_or({production.HAS_COLUMN}[{i}]) AS {quoted(name)}")
            for i, name in enumerate(schema.columns)
        ]
        df = production.conform_items(items, schema, [production.HAS_COLUMN])
        df = df.observe(observation, *presence_metrics).drop(production.HAS_COLUMN)
        fraud_count = _write_new_data(output, df, schema, file_format)
        _write_fetch_report(
            output,
            fraud_count,
            [name for name, present in observation.get.items() if present],
            schema,
        )

    inputs = {"source": source, "max_items": max_items, "format": file_format}
    return run.stage("fetch", run.new, build, inputs)


def land_new_data(
    run: RunFolder, source: str, source_format: str = "csv", file_format: str = "csv"
) -> Version:
    """Ingest a flat table, such as an export of the production store, as the run's new data."""

    def build(output: Version) -> None:
        df = load_conformed(run.spark, source, source_format, run.schema)
        fraud_count = _write_new_data(output, df, run.schema, file_format)
        _write_fetch_report(output, fraud_count, df.columns, run.schema)

    return run.stage("fetch", run.new, build, {"source": source, "format": file_format})


def merge(
    run: RunFolder,
    ratio: float = REPLAY_RATIO,
    seed: int = SEED,
    shuffle: bool = False,
    file_format: str = "parquet",
) -> Version:
    """Replace the run's base data with its new rows plus a replay sample of the old rows.

    Old rows always come from the landed snapshot, which remains readable as an earlier version, so
    the merge is idempotent across restarts. With ``shuffle``, rows are written in a seeded random
    order. This requires a sort and only matters to consumers that read files sequentially.
    """
    validate_fraction("replay ratio", ratio)
    new_version = run.new.require()
    old_version = run.base.latest(stage="land")

    def build(output: Version) -> None:
        df = new_version.read()
        if old_version is not None:
            schema = replay.resolve_row_schema(old_version.read(), run.schema)
            old_df, _ = cleaning.conform_to_schema(old_version.read(), schema)
            merged_df = replay.merge(df, old_df, ratio, seed, schema)
            df = replay.replace_source_with_shuffle_key(merged_df, schema.key, seed)
            if shuffle:
                max_rows = new_version.row_count() + old_version.row_count()
                df = replay.sort_by_shuffle_key(df, run.schema.key, max_rows)
        fraud_metric = _fraud_count(df, run.schema)
        write_stats = output.write(df, file_format=file_format, measure=fraud_metric)
        output.write_document(
            MERGE_REPORT,
            _build_merge_report(new_version, old_version, write_stats, run.schema),
        )

    stage_settings = [ratio, seed, shuffle, file_format]
    inputs = {
        "new": new_version.name,
        "old": old_version and old_version.name,
        "settings": stage_settings,
    }
    return run.stage("merge", run.base, build, inputs, run_once=True)


def check(
    run: RunFolder,
    models: str,
    trusted: str | None = None,
    settings: Settings = Settings(),
    file_format: str = "parquet",
) -> Version:
    """Write the base rows with suspected label flips, leaving the base data unchanged.

    ``models`` is the path of a stored-models table or tracking store containing both detectors.
    If a table of ``trusted`` labels is given, the number of flagged rows is tuned against it.
    Otherwise, a fixed fraction is flagged.
    """
    base_version = run.base.require()

    def build(output: Version) -> None:
        detectors = stored.load_detectors(load_model_table(run.spark, models))
        df = base_version.read()
        schema = replay.resolve_row_schema(df, run.schema)
        trusted_df = None if trusted is None else load_required(run.spark, trusted)
        flagged_df = flag_suspects(df, detectors, trusted_df, settings, schema)
        write_suspects(output, flagged_df, file_format)

    stage_settings = [settings.suspicion, settings.review, file_format]
    inputs = {
        "base": base_version.name,
        "models": models,
        "trusted": trusted,
        "settings": stage_settings,
    }
    return run.stage("check", run.validated, build, inputs)


def flag_suspects(
    df: DataFrame,
    detectors: Mapping[str, Ensemble],
    trusted_df: DataFrame | None = None,
    settings: Settings = Settings(),
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Return complete rows with detector probabilities, ``suspicion`` and ``suspected_flip``."""
    complete_df = cleaning.filter_complete_rows(df, schema)
    scored_df = scoring.with_detector_probabilities(complete_df, detectors, schema)
    scored_df = suspects.with_suspicion(scored_df, schema.label, settings.suspicion)
    if trusted_df is not None:
        scored_df = suspects.with_trusted_label(
            scored_df, trusted_df, schema, repeats=False
        )
    return suspects.with_flags(scored_df, schema.key, settings.review)


def write_suspects(
    output: Version, flagged_df: DataFrame, file_format: str = "parquet"
) -> None:
    """Write the flagged rows and the validation report."""
    suspects_df = cleaning.nan_to_null(flagged_df.filter("suspected_flip"))
    write_stats = output.write(suspects_df, file_format=file_format)
    output.write_document(
        VALIDATION_REPORT, {"suspected_rows_total": write_stats["row_count"]}
    )


def preprocess(
    run: RunFolder, quarantine: bool = False, file_format: str = "parquet"
) -> Version:
    """Clean, encode and scale the run's base data, and save the encoders with it.

    With ``quarantine``, rows flagged by the label check are excluded from both the output and
    encoder fitting.
    """
    base_version = run.base.require()
    quarantined = run.validated.require() if quarantine else None
    if quarantined and quarantined.facts["inputs"]["base"] != base_version.name:
        raise MissingInputError(
            "the label check has not been run on the current base data"
        )

    def build(output: Version) -> None:
        df = base_version.read()
        schema = replay.resolve_row_schema(df, run.schema)
        df = cleaning.clean(df, schema)
        if quarantined:
            df = materialize(df.join(quarantined.read(), list(schema.key), "left_anti"))
        encoder_fit = encoding.fit(df, schema)
        encoded_df = encoder_fit.encoders.apply(
            repartition_small_input(df, *schema.key)
        )
        fraud_metric = _fraud_count(encoded_df, schema)
        write_stats, _ = run_concurrently(
            run.spark,
            [
                lambda: output.write(
                    encoded_df, file_format=file_format, measure=fraud_metric
                ),
                lambda: save_encoders(output, encoder_fit),
            ],
        )
        report = preprocessing_report(
            base_version.row_count(),
            write_stats["row_count"],
            write_stats["frauds"],
            schema.only(df.columns),
        )
        if quarantined:
            counts = report["data"]
            counts["quarantined_rows"] = quarantined.row_count()
            counts["incomplete_rows"] = counts["rows_dropped"] - quarantined.row_count()
        output.write_document(PREPROCESSING_REPORT, report)

    inputs = {
        "base": base_version.name,
        "suspects": quarantined and quarantined.name,
        "format": file_format,
    }
    return run.stage("preprocess", run.preprocessed, build, inputs)


def import_preprocessed(run: RunFolder, df: DataFrame, source: str) -> Version:
    """Import externally encoded, keyed rows as the run's preprocessed data.

    A row is valid if its label is 0 or 1 and every feature is numeric. The keys of invalid rows are
    written to the ``rejected`` table with a ``reason``. Models trained on imported data have no
    encoders, so they can serve requests but cannot score raw items.
    """
    schema = run.schema
    columns = [schema.label, *schema.features]
    cleaning.require_columns(df, [*schema.key, *columns])
    null_features = F.concat_ws(
        ", ", *(F.when(F.isnull(quoted(name)), name) for name in schema.features)
    )
    reason = F.when(
        ~F.expr(is_valid_label(quoted(schema.label))), "the label is not 0 or 1"
    ).when(null_features != "", F.concat(F.lit("no number in "), null_features))

    def build(output: Version) -> None:
        column_types = dict.fromkeys(columns, "double") | {schema.label: "int"}
        typed_df = cleaning.cast_columns(
            df.select(*map(quoted, [*schema.key, *columns])), column_types
        )
        validated_df, row_count = store(typed_df.withColumn("reason", reason))
        if not row_count:
            raise MissingInputError(f"there are no preprocessed records at {source}")
        output.write(validated_df.filter("reason IS NULL").drop("reason"))
        output.write(
            validated_df.filter("reason IS NOT NULL").select(*schema.key, "reason"),
            "rejected",
        )

    return run.stage("preprocess", run.preprocessed, build, {"source": source})


def save_encoders(output: Version, encoder_fit: encoding.EncoderFit) -> None:
    """Write the ``dictionary`` and ``scaler`` tables that ``load_encoders`` reads."""
    run_concurrently(
        output.spark,
        [
            lambda: output.write(encoder_fit.dictionary, "dictionary"),
            lambda: output.write(encoder_fit.scaler, "scaler"),
        ],
    )


def load_encoders(output: Version) -> encoding.Encoders:
    """Load the encoders saved with an output, or empty encoders if its data was pre-encoded."""
    if "dictionary" not in output.tables:
        return encoding.Encoders.inline({}, {})
    return encoding.Encoders.load(output.read("dictionary"), output.read("scaler"))


def preprocessing_report(
    original_count: int, cleaned_count: int, fraud_count: int, schema: RowSchema
) -> dict[str, Any]:
    """Build the preprocessing report. Label-encoded features count as categorical only."""
    return {
        "method": "LabelEncoder + StandardScaler",
        "data": {
            "original_rows": original_count,
            "cleaned_rows": cleaned_count,
            "rows_dropped": original_count - cleaned_count,
            "fraud_rate": (
                float(round(Fraction(fraud_count, cleaned_count), 4))
                if cleaned_count
                else None
            ),
        },
        "features": {
            "categorical": len(schema.text_features),
            "numerical": len(schema.numeric_features),
            "total": len(schema.features),
        },
    }


def load_conformed(
    spark: SparkSession,
    source: str,
    source_format: str,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Load a flat table and cast it to the schema's types, generating keys if they are missing."""
    df = load_keyed(spark, [source], source_format, schema)
    schema = replay.resolve_row_schema(df, schema)
    df, missing_columns = cleaning.conform_to_schema(
        repartition_small_input(df, *schema.key), schema
    )
    if missing_columns:
        log.warning("%s lacks the columns %s", source, ", ".join(missing_columns))
    return df


def _write_new_data(
    output: Version, df: DataFrame, schema: RowSchema, file_format: str
) -> int:
    """Write new data and return its fraud count. Raise ``MissingInputError`` if it is empty."""
    write_stats = output.write(
        df, file_format=file_format, measure=_fraud_count(df, schema)
    )
    if not write_stats["row_count"]:
        raise MissingInputError(
            f"there is no new data at {output.facts['inputs']['source']}"
        )
    return write_stats["frauds"]


def _write_fetch_report(
    output: Version, fraud_count: int, present_columns: list[str], schema: RowSchema
) -> None:
    missing_columns = [name for name in schema.columns if name not in present_columns]
    if missing_columns:
        log.warning("no new row has the columns %s", ", ".join(missing_columns))
    report = {
        "records": output.row_count(),
        "features": len(schema.columns) - len(missing_columns),
        "missing_columns": missing_columns,
        "fraud_count": None if schema.label in missing_columns else fraud_count,
    }
    log.info("fetched %(records)d records with %(features)d columns", report)
    output.write_document(FETCH_REPORT, report)


def _build_merge_report(
    new_version: Version,
    old_version: Version | None,
    write_stats: dict[str, Any],
    schema: RowSchema,
) -> dict[str, Any]:
    """Summarize both inputs and the merged output. The source column counts as a merged feature."""

    def build_fraud_stats(fraud_count: int | None, row_count: int) -> dict[str, Any]:
        return {
            "fraud_count": fraud_count,
            "fraud_ratio": None if fraud_count is None else fraud_count / row_count,
        }

    fetch_report = new_version.document(FETCH_REPORT)
    total = write_stats["row_count"]
    new_columns = set(schema.columns) - set(fetch_report["missing_columns"])
    old_columns = (
        set(schema.only(old_version.read().columns).columns) if old_version else set()
    )
    columns = new_columns | old_columns
    merged_stats = {
        "total_records": total,
        "features": len(columns) + bool(old_version),
    }
    if old_version:
        merged_stats["source_distribution"] = {
            "new": new_version.row_count(),
            "old": total - new_version.row_count(),
        }
    merged_stats |= build_fraud_stats(
        write_stats["frauds"] if schema.label in columns else None, total
    )
    return {
        "new_data": {
            "records": new_version.row_count(),
            "features": len(new_columns),
            **build_fraud_stats(fetch_report["fraud_count"], new_version.row_count()),
        },
        "old_data": old_version
        and {"original_records": old_version.row_count(), "features": len(old_columns)},
        "merged_data": merged_stats,
    }


def _fraud_count(df: DataFrame, schema: RowSchema) -> dict[str, Column]:
    is_fraud = df[schema.label] == 1 if schema.label in df.columns else F.lit(False)
    return {"frauds": F.count_if(is_fraud)}
