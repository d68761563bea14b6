"""Jobs that process the folders or logs of all workflow runs in a single pass.

Outputs are partitioned by run: ``runs/workflow_name=<run>/artifact=<name>/``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators import cleaning, encoding, replay, suspects
from riskflow.operators.joins import lookup
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.settings import REPLAY_RATIO, Settings
from riskflow.sources import file_store, run_files, score_log
from riskflow.sources.file_store import LINES_PER_BLOCK
from riskflow.sources.scratch import materialize
from riskflow.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

RUN_COLUMN = "workflow_name"


def copy_files(
    lines: DataFrame,
    output_path: str,
    folder: str = run_files.RAW_FOLDER,
    suffix: str = ".csv",
) -> Version:
    """Copy each run's files under ``folder`` that end in ``suffix`` to a file store as plain text.

    Files are written to the ``file_store`` named ``runs``, with paths relative to ``folder``.
    """
    relative_path = F.substr("object_key", F.lit(len(folder) + 1))
    matching_lines = run_files.filter_by_path(lines, folder, suffix).withColumn(
        "object_key", relative_path
    )
    with VersionedFolder(lines.sparkSession, output_path).staged_draft() as version:
        file_store.write_lines(matching_lines, version.path("runs"))
    return version


def list_files(version: Version) -> DataFrame:
    """Read back each file written by ``copy_files`` and return its size, first line and last line."""
    return (
        file_store.read_lines(version.spark, version.path("runs"))
        .groupBy(RUN_COLUMN, F.col("object_key").alias("relative_path"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line_text") + 1).alias("byte_count"),
            F.min_by("line_text", "line_no").alias("first_line"),
            F.max_by("line_text", "line_no").alias("last_line"),
        )
    )


def preprocess_folders(
    lines: DataFrame, output_path: str, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Fit and apply encoders to each run's base file, then publish and return the encoded rows.

    Files missing a schema column are rejected and listed in the ``refused`` table.
    """
    lines = run_files.named(lines, run_files.OLD_DATA_PATH)
    missing_cols = run_files.missing_header_columns(schema.columns).alias(
        "missing_columns"
    )
    rejected_files = (
        run_files.files(lines)
        .select(RUN_COLUMN, missing_cols)
        .filter("size(missing_columns) > 0")
    )
    with VersionedFolder(lines.sparkSession, output_path).draft() as draft:
        if count := draft.write(rejected_files, "refused")["row_count"]:
            log.warning(
                "%d base files lack columns; see %s", count, draft.path("refused")
            )
        valid_lines = lookup(
            lines, draft.read("refused").select(RUN_COLUMN), [RUN_COLUMN], "left_anti"
        )
        records = run_files.read_records(
            valid_lines, schema.only([schema.label, *schema.features])
        )
        complete_df = materialize(
            cleaning.filter_complete_rows(records, schema).drop("object_key", "ragged")
        )
        encoded_df, dictionary, scaler = encoding.encode_by_group(
            complete_df, [RUN_COLUMN], schema
        )
        partitioned_df = repartition_by_run(
            encoded_df, f"line_no DIV {LINES_PER_BLOCK}"
        )
        write_per_run(draft, partitioned_df, "preprocessed")
        write_per_run(
            draft,
            repartition_by_run(dictionary, f"code DIV {LINES_PER_BLOCK}"),
            "dictionary",
        )
        write_per_run(draft, repartition_by_run(scaler), "scaler")
    return encoded_df


def report_merges(
    lines: DataFrame, output_path: str, ratio: float = REPLAY_RATIO
) -> DataFrame:
    """Publish and return each run's merge report. Runs without new data are listed in ``failed``."""
    with VersionedFolder(lines.sparkSession, output_path).draft() as draft:
        draft.write(replay.build_merge_reports(lines, ratio), "reports")
        reports = draft.read("reports")
        write_per_run(draft, repartition_by_run(reports), "merge_report", "json")
        failed_runs = (
            lines.select(RUN_COLUMN).distinct().join(reports, RUN_COLUMN, "left_anti")
        )
        if count := draft.write(failed_runs, "failed")["row_count"]:
            log.warning(
                "%d run folders have no new data; see %s", count, draft.path("failed")
            )
    return reports


def flag_logged(
    records: DataFrame,
    trusted_df: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flag suspected flips in each run's log, publish them with counts, and return all records."""
    output_cols = [RUN_COLUMN, "application_id", "fraud_bool", "suspicion"]
    scored_df = suspects.with_suspicion(records, weights=settings.suspicion).withColumn(
        "suspicion", F.expr(f"IF({score_log.IS_VALID_PREDICTION}, suspicion, NULL)")
    )
    deduped_df = score_log.records(
        suspects.with_trusted_label(scored_df, trusted_df), *output_cols, "true_flip"
    )
    flagged_df = suspects.with_flags_by_group(
        deduped_df, ["score_id"], [RUN_COLUMN], settings.review
    )
    block_expr = f"pmod(xxhash64(score_id), k DIV {LINES_PER_BLOCK} + 1)"
    suspects_df = repartition_by_run(
        flagged_df.filter("suspected_flip"), block_expr
    ).drop("true_flip", "k")
    totals = flagged_df.groupBy(RUN_COLUMN).agg(
        F.count_if("suspected_flip").alias("suspected_rows_total")
    )
    with VersionedFolder(records.sparkSession, output_path).draft() as draft:
        write_per_run(draft, suspects_df, "validated")
        write_per_run(draft, repartition_by_run(totals), "validation_report", "json")
    return flagged_df.drop("true_flip", "k")


def repartition_by_run(df: DataFrame, block_expr: str = "0") -> DataFrame:
    """Repartition by run, splitting large runs by the SQL expression ``block_expr``.

    The partition count is fixed because AQE would otherwise leave one task writing many small files.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(
        num_partitions, F.expr(f"xxhash64({RUN_COLUMN}, {block_expr})")
    )


def write_per_run(
    draft: Version, df: DataFrame, artifact: str, file_format: str = "parquet"
) -> None:
    """Append an artifact to a draft version, partitioned by run and artifact name."""
    writer = df.withColumn("artifact", F.lit(artifact)).write.partitionBy(
        RUN_COLUMN, "artifact"
    )
    writer.save(draft.path("runs"), file_format, "append", ignoreNullFields="false")
