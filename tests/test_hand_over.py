"""Tests for the CSV files passed between stages in each run folder, against a Python reference."""

import csv
import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from riskflow.operators import cleaning
from riskflow.plans import hand_over, stages
from riskflow.schema import APPLICATIONS
from riskflow.sources import file_store, run_files
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def published(odd, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("hand-over"))
    return hand_over.hand_over(odd.read("artifact_lines"), odd.detectors(), output_dir)


@pytest.fixture(scope="module")
def stored_lines(spark, published):
    return file_store.read_lines(spark, published.path("files")).cache()


def tables(lines_df) -> dict[tuple[str, str], tuple[list[str], dict[int, dict]]]:
    """Parse each CSV file into its distinct column names and its records keyed by line number."""
    files = defaultdict(dict)
    for run, key, line_no, text in collect_sorted_tuples(
        lines_df, *run_files.FILE_KEY, "line_no", "line_text"
    ):
        files[run, key][line_no] = next(csv.reader([text]), [])
    parsed = {}
    for file_key, rows in files.items():
        header = rows.pop(1) or [""] if 1 in rows else []
        records = {
            n: dict(reversed(list(zip(header, row)))) for n, row in rows.items() if row
        }
        parsed[file_key] = list(dict.fromkeys(header)), records
    return parsed


def test_merge_preserves_new_and_labelled_old_records(odd, stored_lines):
    lines_df = odd.read("artifact_lines")
    inputs = tables(lines_df)
    outputs = tables(stored_lines)
    labelled = run_files.read_records(lines_df).where("fraud_bool IS NOT NULL")
    labelled = set(collect_sorted_tuples(labelled, *run_files.FILE_KEY, "line_no"))
    runs = [run for run, key in inputs if key == run_files.NEW_DATA_PATH]
    assert len(runs) > 2
    for run in runs:
        old_file_key = run, run_files.OLD_DATA_PATH
        columns, new_records = inputs[run, run_files.NEW_DATA_PATH]
        old_columns, old_records = inputs.get(old_file_key, ([], {}))
        columns = list(dict.fromkeys(columns + old_columns))
        replayed = [
            r
            for n, r in old_records.items()
            if "fraud_bool" not in old_columns or (*old_file_key, n) in labelled
        ]
        expected = [
            {name: row.get(name, "") for name in columns}
            for row in [*new_records.values(), *replayed]
        ]
        header, records = outputs.get(old_file_key, ([], {}))
        assert (header, list(records.values())) == (
            columns,
            expected if columns else [],
        )


def test_run_is_validated_and_encoded_independently_of_other_runs(
    odd, published, stored_lines
):
    outputs = tables(stored_lines)
    row_counts = {
        run: len(t[1])
        for (run, key), t in outputs.items()
        if key == run_files.PREPROCESSED_DATA_PATH
    }
    run = max(row_counts.keys() - {"dirty"}, key=row_counts.get)
    merged, flagged, encoded = (outputs[run, key] for key in hand_over.OUTPUTS.values())
    run_lines_df = run_files.named(
        stored_lines.where(stored_lines.workflow_name == run), run_files.OLD_DATA_PATH
    )
    complete_df = cleaning.filter_complete_rows(run_files.read_records(run_lines_df))
    single_run_df = stages.flag_suspects(
        complete_df, odd.detectors(), schema=APPLICATIONS.keyed_by("line_no")
    )
    flagged_line_nos = collect_sorted_tuples(
        single_run_df.where("suspected_flip"), "line_no"
    )
    assert len(flagged_line_nos) == row_counts[run] // 5 > 0
    assert list(flagged[1].values()) == [
        merged[1][n] | {"suspected_flip": "True"} for (n,) in flagged_line_nos
    ]

    assert encoded[0] == [
        name for name in merged[0] if name in ["fraud_bool", *APPLICATIONS.features]
    ]
    profiles = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(hand_over.profile_outputs(published))
    }
    raw_pdf = single_run_df.toPandas().sort_values("line_no")
    for name in APPLICATIONS.numeric_features:
        values = raw_pdf[name].to_numpy()
        scaled = (values - values.mean()) / (values.std() if np.ptp(values) else 1)
        assert [float(row[name]) for row in encoded[1].values()] == pytest.approx(
            scaled, abs=1e-8
        )
        expected_stats = (
            encoded[0].index(name) + 1,
            len(values),
            0,
            np.abs(scaled).sum(),
        )
        assert profiles[run, "encoded", name] == pytest.approx(expected_stats, abs=1e-6)
    assert len(profiles) == sum(len(columns) for columns, _ in outputs.values())
    (report_path,) = Path(published.path(f"runs/workflow_name={run}")).glob(
        "*validation*/*.json"
    )
    assert json.loads(report_path.read_text()) == {
        "suspected_rows_total": len(flagged_line_nos)
    }


def test_every_run_stage_is_either_completed_or_rejected(odd, published, stored_lines):
    completed = collect_sorted_tuples(
        stored_lines.select(*run_files.FILE_KEY).distinct()
    )
    rejected = collect_sorted_tuples(
        published.read("refused"), "workflow_name", "stage"
    )
    for (run,) in collect_sorted_tuples(
        odd.read("artifact_lines").select("workflow_name").distinct()
    ):
        for stage, key in zip(
            ["merge", "check", "preprocess"], hand_over.OUTPUTS.values()
        ):
            assert ((run, key) in completed) != (
                (run, stage) in rejected or (run, "merge") in rejected
            )
