"""Merge, check and preprocess all run folders in one batch, passing CSV files between stages.

Columns can differ between runs, so the stages operate on DataFrames of raw CSV lines. Each stage
reads the persisted upstream output.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.literals import constant, quoted
from riskflow.functions.parsing import format_csv_line
from riskflow.functions.values import is_blank, parse_numbers
from riskflow.models.ensemble import Ensemble
from riskflow.operators import cleaning, encoding, replay, suspects
from riskflow.operators.joins import lookup_summary
from riskflow.operators.layout import with_optimizer_barrier
from riskflow.operators.ranking import with_rank
from riskflow.plans.all_runs import RUN_COLUMN, repartition_by_run, write_per_run
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.session import run_concurrently
from riskflow.settings import Settings
from riskflow.sources import file_store, run_files
from riskflow.sources.run_files import FILE_KEY, NEW_DATA_PATH, OLD_DATA_PATH
from riskflow.sources.scratch import materialize, scratch_scope
from riskflow.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Output file of each stage, relative to the run folder.
OUTPUTS = {
    "merged": OLD_DATA_PATH,
    "suspects": "artifacts/validated/Base_suspected.csv",
    "encoded": run_files.PREPROCESSED_DATA_PATH,
}
_OLD_LINE_OFFSET = 2**40


def hand_over(
    lines: DataFrame,
    detectors: Mapping[str, Ensemble],
    output_path: str,
    settings: Settings = Settings(),
    schema: RowSchema = APPLICATIONS,
) -> Version:
    """Publish each run's ``OUTPUTS`` to the ``files`` file store and its reports under ``runs``.

    The merge replays all labelled old rows. The ``refused`` table lists runs with no new data
    and stages skipped because a run is missing required columns.
    """
    spark = lines.sparkSession
    required_columns = {
        "check": [schema.label, *schema.features],
        "preprocess": schema.columns,
    }
    with scratch_scope(spark), VersionedFolder(
        spark, output_path
    ).staged_draft() as output:
        inputs = run_files.named(lines, NEW_DATA_PATH, OLD_DATA_PATH)
        file_store.write_lines(
            _merge_inputs(inputs, schema.label), output.path("files")
        )
        merged_lines = materialize(file_store.read_lines(spark, output.path("files")))
        files = materialize(run_files.files(merged_lines))
        eligible_files = {
            stage: files.filter(F.size(run_files.missing_header_columns(columns)) == 0)
            for stage, columns in required_columns.items()
        }

        records = run_files.read_records(
            merged_lines, schema.only(required_columns["check"]), files
        )
        complete_df = materialize(
            cleaning.filter_complete_rows(records, schema).drop("object_key", "ragged")
        )
        encoded_df, dictionary, scaler = encoding.encode_by_group(
            complete_df, [RUN_COLUMN], schema
        )
        encoded_df = materialize(encoded_df)
        suspects_df = materialize(
            _select_suspects(encoded_df, detectors, settings, schema)
        )
        output_lines = _build_suspect_lines(
            merged_lines, suspects_df, eligible_files["check"]
        ).unionByName(
            _build_encoded_lines(
                encoded_df, eligible_files["preprocess"], required_columns["check"]
            )
        )

        totals = suspects_df.groupBy(RUN_COLUMN).agg(
            F.count("*").alias("suspected_rows_total")
        )
        reports = {
            "merge_report": replay.build_merge_reports(inputs, 1.0, schema),
            "validation_report": eligible_files["check"]
            .select(RUN_COLUMN)
            .join(totals, RUN_COLUMN, "left")
            .fillna(0),
            "preprocessing_report": _build_preprocessing_reports(
                eligible_files["preprocess"], encoded_df, schema
            ),
        }

        def write_artifacts() -> None:
            for name, report in reports.items():
                write_per_run(output, repartition_by_run(report), name, "json")
            blocks = repartition_by_run(
                dictionary, f"code DIV {file_store.LINES_PER_BLOCK}"
            )
            write_per_run(output, blocks, "dictionary")
            write_per_run(output, repartition_by_run(scaler), "scaler")

        write_tasks = [
            lambda: output.write(
                _find_rejected_inputs(lines, files, required_columns), "refused"
            )["row_count"],
            lambda: file_store.write_lines(output_lines, output.path("files")),
            write_artifacts,
        ]
        rejected_count = run_concurrently(spark, write_tasks)[0]
    if rejected_count:
        log.warning(
            "%d stages were refused; see %s", rejected_count, output.path("refused")
        )
    return output


def profile_outputs(output: Version) -> DataFrame:
    """Return the record count, blank count and sum of absolute values per output file column."""
    lines = materialize(file_store.read_lines(output.spark, output.path("files")))
    column_stats = (
        run_files.records(lines)
        .selectExpr(
            *FILE_KEY,
            "fields",
            f"posexplode({parse_numbers('fields')}) AS (place, number)",
        )
        .groupBy(*FILE_KEY, "place")
        .agg(
            F.count_if(F.expr(is_blank("fields[place]"))).alias("blank_count"),
            F.sum(F.abs("number")).alias("abs_sum"),
        )
    )
    output_names = constant(
        {key: name for name, key in OUTPUTS.items()}, "map<string, string>"
    )
    return (
        run_files.files(lines)
        .select(
            *FILE_KEY,
            "record_count",
            F.posexplode("header").alias("place", "column_name"),
        )
        .join(column_stats, [*FILE_KEY, "place"], "left")
        .fillna(0, ["blank_count", "abs_sum"])
        .select(
            RUN_COLUMN,
            output_names[F.col("object_key")].alias("output"),
            "column_name",
            F.expr("place + 1 AS position"),
            "record_count",
            "blank_count",
            "abs_sum",
        )
    )


def _merge_inputs(inputs: DataFrame, label_column: str) -> DataFrame:
    """Merge all new records with labelled old records, appending old-only columns to the header."""
    files = materialize(run_files.files(inputs))
    is_new = F.col("object_key") == NEW_DATA_PATH
    new_header, old_header = (
        F.max(F.when(condition, F.col("header"))) for condition in (is_new, ~is_new)
    )
    runs = files.groupBy(RUN_COLUMN).agg(
        F.array_union(new_header, F.coalesce(old_header, new_header)).alias("names")
    )
    runs = runs.filter("size(names) > 0")
    records = run_files.records(
        inputs,
        files.join(runs, RUN_COLUMN),
        places=run_files.header_positions(F.col("names")),
        label_at=run_files.header_positions([label_column])[0],
    )
    has_label = f"{parse_numbers('array(get(fields, label_at))', 'int')}[0] IS NOT NULL"
    should_replay = F.expr(f"label_at < 0 OR {has_label}")
    line_no = F.col("line_no") + F.when(is_new, 0).otherwise(_OLD_LINE_OFFSET)
    merged_df = records.filter(
        F.isnotnull("places") & (is_new | should_replay)
    ).withColumn("line_no", line_no)
    return _build_output_lines(
        "merged",
        runs,
        F.col("names"),
        merged_df,
        format_csv_line(_select_fields(F.col("fields"))),
    )


def _select_suspects(
    encoded_df: DataFrame,
    detectors: Mapping[str, Ensemble],
    settings: Settings,
    schema: RowSchema,
) -> DataFrame:
    """Return the run and line number of the top fraction of each run's rows by suspicion score."""
    vector = F.array(*map(quoted, schema.features)).cast("array<double>")
    probabilities = (
        detector.probability(encoded_df.sparkSession, vector, schema.features).alias(
            f"p_{family}"
        )
        for family, detector in detectors.items()
    )
    scored_df = encoded_df.select(RUN_COLUMN, "line_no", schema.label, *probabilities)
    scored_df = suspects.with_suspicion(scored_df, schema.label, settings.suspicion)
    ranked_df = with_rank(
        scored_df, suspects.review_order(["line_no"]), [RUN_COLUMN], size="checked"
    )
    quota = replay.plain_quota(F.col("checked"), settings.review.fallback_share)
    return ranked_df.filter(F.col("rank") <= quota).select(RUN_COLUMN, "line_no")


def _build_suspect_lines(
    merged_lines: DataFrame, suspects_df: DataFrame, files: DataFrame
) -> DataFrame:
    header = F.array_append("header", "suspected_flip")
    line_text = F.concat("line_text", F.lit(",True"))
    return _build_output_lines(
        "suspects",
        files,
        header,
        merged_lines.join(suspects_df, [RUN_COLUMN, "line_no"]),
        line_text,
    )


def _build_encoded_lines(
    encoded_df: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    column_names = constant(columns, "array<string>")
    header = F.array_intersect("header", column_names)
    positions = F.transform(
        header, lambda name: (F.array_position(column_names, name) - 1).cast("int")
    )
    joined_df = lookup_summary(
        encoded_df,
        files.select(RUN_COLUMN, positions.alias("places")),
        [RUN_COLUMN],
        "inner",
    )
    string_values = F.array(*(F.col(quoted(name)).cast("string") for name in columns))
    # The optimizer barrier prevents re-casting all of a row's values for each selected field.
    joined_df = with_optimizer_barrier(
        joined_df.select(RUN_COLUMN, "line_no", "places", string_values.alias("texts"))
    )
    return _build_output_lines(
        "encoded",
        files,
        header,
        joined_df,
        format_csv_line(_select_fields(F.col("texts"))),
    )


def _select_fields(fields: Column) -> Column:
    return F.transform("places", lambda position: F.get(fields, position))


def _build_output_lines(
    output_name: str,
    runs: DataFrame,
    header: Column,
    records: DataFrame,
    line_text: Column,
) -> DataFrame:
    """Build the CSV lines for one output: a header line per run plus the record lines."""
    header_lines = runs.select(
        RUN_COLUMN,
        F.lit(1).alias("line_no"),
        format_csv_line(header).alias("line_text"),
    )
    lines = header_lines.unionByName(
        records.select(RUN_COLUMN, "line_no", line_text.alias("line_text"))
    )
    return lines.withColumn("object_key", F.lit(OUTPUTS[output_name]))


def _build_preprocessing_reports(
    files: DataFrame, encoded_df: DataFrame, schema: RowSchema
) -> DataFrame:
    run_stats = encoded_df.groupBy(RUN_COLUMN).agg(
        F.count("*").alias("kept"), F.avg(schema.label).alias("rate")
    )
    return files.join(run_stats, RUN_COLUMN, "left").selectExpr(
        RUN_COLUMN,
        "record_count AS original_rows",
        "zeroifnull(kept) AS cleaned_rows",
        "record_count - zeroifnull(kept) AS rows_dropped",
        "bround(rate, 4) AS fraud_rate",
        f"{len(schema.text_features)} AS categorical",
        f"{len(schema.numeric_features)} AS numerical",
    )


def _find_rejected_inputs(
    lines: DataFrame, files: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    unmerged_runs = (
        lines.select(RUN_COLUMN).distinct().join(files, RUN_COLUMN, "left_anti")
    )
    missing_column_dfs = [
        files.select(
            RUN_COLUMN,
            F.lit(stage),
            run_files.missing_header_columns(columns).alias("absent"),
        )
        for stage, columns in required_columns.items()
    ]
    merge_rejections = unmerged_runs.selectExpr(
        RUN_COLUMN, "'merge' AS stage", "cast(NULL AS array<string>) missing_columns"
    )
    return merge_rejections.union(
        functools.reduce(DataFrame.union, missing_column_dfs).filter("size(absent) > 0")
    )
