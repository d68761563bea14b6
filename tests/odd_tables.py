"""Edge-case rows for the standard tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskflow.schema import APPLICATIONS
from riskflow.settings import MODEL_NAME
from riskflow.sources.run_files import (
    NEW_DATA_PATH,
    OLD_DATA_PATH,
    PREPROCESSED_DATA_PATH,
)

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
FIRST_ID = 2**50

EDGE_CASE_STRINGS = [
    " web",
    "web ",
    "Web",
    'a "b", c',
    "back\\slash",
    "#hash",
    "é",
    "é",
    "ｗ",
]
EDGE_CASE_STRINGS += ["\U0001f600", " ", "na", "NA", "", "all", '"', "x" * 5000]
NUMERIC_STRINGS = [
    "3",
    "3.0",
    "3.5",
    " 7 ",
    "+4",
    "-1",
    "-1.0",
    "-0",
    ".5",
    "5.",
    "2.5e1",
    "1E-2",
    "007",
]
NUMERIC_STRINGS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "1e400",
    "9" * 400,
    "12,5",
    "1d",
    "2f",
]
NUMERIC_STRINGS += [
    "0x10",
    "0x1p3",
    "1_0",
    "1-2",
    "--1",
    "-",
    ".",
    "\t5",
    "٣",
    "inf",
    "NaN",
    "true",
    "",
]

DEFAULT_APPLICATION = {
    name: 1 if dtype == "int" else 0.5 for name, dtype in APPLICATIONS.types.items()
}
DEFAULT_APPLICATION |= {
    "fraud_bool": 0,
    "payment_type": "card",
    "employment_status": "employed",
}
DEFAULT_APPLICATION |= {
    "housing_status": "owned",
    "source": "web",
    "device_os": "aster",
    "month": 9,
}
DEFAULT_ENCODED_FEATURES = dict.fromkeys(APPLICATIONS.features, 0.25)


def write(source_dir: Path, target_dir: Path) -> None:
    """Copy the standard tables and append the edge-case rows."""
    extra_rows_by_table = {
        "base_applications": generate_applications(),
        "prod_items": items(),
        "trusted_labels": generate_audits(),
        "score_log": scores(),
        "artifact_lines": lines(),
        "tracking_runs": runs(),
        "run_metrics": generate_metric_records(),
        "model_versions": generate_model_versions(),
        "stored_models": [],
        "serving_requests": requests(),
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(list(rows), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )


def generate_applications() -> Iterator[dict]:
    overrides = [
        {"source": text}
        for text in [*EDGE_CASE_STRINGS, "two\nlines", "cr\r\nlf", None]
    ]
    overrides += [{"fraud_bool": label} for label in (None, 2, -1, 1)]
    overrides += [
        {"income": value} for value in (NAN, INF, -INF, None, -1.0, -0.0, 1e-300)
    ]
    overrides += [{name: -1} for name in APPLICATIONS.sentinels]
    overrides += [{"velocity_4w": value, "fraud_bool": 1} for value in (NAN, INF)]
    overrides += [dict.fromkeys(APPLICATIONS.columns)]
    overrides += [{"fraud_bool": 1}] * 250
    for i, override in enumerate(overrides):
        yield DEFAULT_APPLICATION | override | {"application_id": FIRST_ID + i}
    for boundary_id in (-(2**63), -1, 2**63 - 1):
        yield DEFAULT_APPLICATION | {"application_id": boundary_id}


def items() -> Iterator[dict]:
    valid_json = json.dumps(DEFAULT_APPLICATION)
    payloads = [
        json.dumps(DEFAULT_APPLICATION | {"source": text}) for text in EDGE_CASE_STRINGS
    ]
    payloads += [
        json.dumps(DEFAULT_APPLICATION | {"bank_months_count": text})
        for text in NUMERIC_STRINGS
    ]
    payloads += [
        json.dumps(DEFAULT_APPLICATION | {"income": value})
        for value in (None, True, [1], {"a": 1})
    ]
    payloads += [
        json.dumps(DEFAULT_APPLICATION | {"fraud_bool": label})
        for label in (2, 1.0, "1", 0.5)
    ]
    payloads += [
        "",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{valid_json}]",
        valid_json[:-9],
        valid_json + " x",
        valid_json * 2,
    ]
    payloads += [
        f" {valid_json}\n",
        f'{{"nested": {valid_json}}}',
        '{"Income": 1, "": 2, "a.b": null}',
    ]
    payloads += [valid_json.replace("income", "\\u0069ncome")]
    for i, payload in enumerate(payloads):
        submitted_at = NOON + timedelta(hours=7 * i) if i % 9 else None
        application_id = FIRST_ID + 200 + i
        yield {
            "application_id": application_id,
            "submitted_at": submitted_at,
            "attributes": payload,
        }


def generate_audits() -> Iterator[dict]:
    for i in range(3000):
        label = {0: None, 1: 2}.get(i % 101, 0)
        verified_at = NOON if i % 7 else None
        yield {
            "application_id": FIRST_ID + i,
            "fraud_bool": label,
            "verified_at": verified_at,
        }


def scores() -> Iterator[dict]:
    """Yield score records for a run large enough to tune, a run of tied scores, and edge cases."""
    rng = random.Random(1)
    cases = [
        (
            "attacked",
            FIRST_ID + n,
            int(n % 3 == 0),
            round(rng.random(), 1),
            rng.random(),
        )
        for n in range(4000)
    ]
    cases += [("all/equal =%", FIRST_ID + 5, n % 2, 0.5, 0.5) for n in range(1200)]
    edge_case_scores = [0.0, -0.0, 1.0, 1e-300, 1 - 2**-53, 1.01, -0.01, NAN, INF, None]
    cases += [
        ("edges", None, label, p, p)
        for p in edge_case_scores
        for label in (0, 1, 2, None)
    ]
    cases += [("frauds only", None, 1, 0.2, 0.9), ("unusable", None, None, 0.2, 0.9)]
    columns = ("workflow_name", "application_id", "fraud_bool", "p_forest", "p_boosted")
    for i, case in enumerate(cases):
        timestamps = {"scored_at": NOON + timedelta(minutes=i), "logged_at": NOON}
        record = dict(zip(columns, case)) | timestamps | {"score_id": FIRST_ID + i}
        yield from [record] * (3000 if i == 3 else 1)


def lines() -> Iterator[dict]:
    def make_csv_row(**overrides: str) -> str:
        fields = (str(value) for value in (DEFAULT_APPLICATION | overrides).values())
        return ",".join(
            '"' + f.replace('"', '""') + '"' if {*f} & {*',"'} else f for f in fields
        )

    header = ",".join(APPLICATIONS.columns)
    records = [make_csv_row(source=text) for text in EDGE_CASE_STRINGS]
    records += [
        make_csv_row(velocity_4w=text, bank_months_count=text)
        for text in NUMERIC_STRINGS
    ]
    records += [make_csv_row(fraud_bool=text) for text in ("1", "1.0", "2", "x")]
    records += [
        "",
        ",",
        "1",
        make_csv_row() + ",surplus",
        make_csv_row(session_length_in_minutes="-1.0"),
    ]
    files = {
        ("dirty", OLD_DATA_PATH): [header, *records],
        ("dirty", NEW_DATA_PATH): ["income,income,flag", "1,x,True", "2,y,False"],
        ("dirty", "data/raw/_a b/../ü=%.csv"): ['"fraud_bool","a,b"', "1,2\r", ""],
        ("dirty", PREPROCESSED_DATA_PATH): ["a,fraud_bool,a", "1,1,x", "x,0"],
        ("a/b", OLD_DATA_PATH): [None, *records],
        ("a/b", NEW_DATA_PATH): [header],
        ("a/b", "data/raw/.csv"): ["", "1"],
        ("a/b", PREPROCESSED_DATA_PATH): [None, "1,1"],
        ("007", NEW_DATA_PATH): ["fraud_bool", "1", "0", "NA"],
        ("007", PREPROCESSED_DATA_PATH): ["fraud_bool", "0", "0", "1", "1"],
    }
    for (workflow_name, object_key), file_lines in files.items():
        file_metadata = {"workflow_name": workflow_name, "object_key": object_key}
        for line_no, text in enumerate(file_lines, start=1):
            if text is not None:
                yield file_metadata | {"line_no": line_no, "line_text": text}


def runs() -> Iterator[dict]:
    combined_type = "Random Forest + XGBoost"
    model_types_by_experiment = {
        "two tags": [combined_type, combined_type, None, "xgboost"],
        "taken place": ["Random Forest", combined_type],
        "too old": ["XGBoost"] * 10 + ["Random Forest"] * 12,
    }
    size_params = [
        ("n_train", "1" * 19),
        ("n_test", " 5"),
        ("n_test", "6"),
        ("n_features", "028"),
    ]
    for experiment, model_types in model_types_by_experiment.items():
        for i, model_type in enumerate(model_types):
            yield {
                "run_id": f"{experiment} {i:02}",
                "experiment_name": experiment,
                "model_type": model_type,
                "status": "FINISHED",
                "lifecycle_stage": "active",
                "start_time": NOON - timedelta(microseconds=i // 2),
                "params": (
                    [{"name": n, "setting": s} for n, s in size_params] if i else None
                ),
            }


def generate_metric_records() -> Iterator[dict]:
    values = [(0.9, 0), (0.1, 1), (0.2, 1), (0.2, 1), (NAN, 2), (INF, 3), (None, 4)]
    for run_id in ("two tags 00", "taken place 01", "nobody's"):
        for value, step in values:
            metric = {"metric_value": value, "step": step, "logged_at": NOON}
            yield metric | {"run_id": run_id, "metric_name": "roc_auc"}


def generate_model_versions() -> Iterator[dict]:
    cases = [
        ("two tags-model", 7, "nobody's"),
        ("two tags-model", 2**40, None),
        ("", 1, None),
    ]
    for name, version, run_id in cases:
        record = {"model_name": name, "version": version, "run_id": run_id}
        yield record | {"model_uri": "nowhere", "status": "READY", "created_at": NOON}


def requests() -> Iterator[dict]:
    def make_body(*records: object) -> str:
        return json.dumps({"dataframe_records": records})

    valid_body = make_body(DEFAULT_ENCODED_FEATURES, DEFAULT_ENCODED_FEATURES)
    bodies = [
        make_body(DEFAULT_ENCODED_FEATURES | {"income": value})
        for value in [*NUMERIC_STRINGS, None, True, [1], -1]
    ]
    bodies += [
        make_body(),
        make_body({}),
        make_body(DEFAULT_ENCODED_FEATURES, None),
        make_body(DEFAULT_ENCODED_FEATURES, 5),
        make_body([DEFAULT_ENCODED_FEATURES]),
        None,
        "",
    ]
    bodies += [
        valid_body[:-2],
        valid_body + "x",
        f"[{valid_body}]",
        json.dumps({"dataframe_records": DEFAULT_ENCODED_FEATURES}),
    ]
    cases = [(MODEL_NAME, "1", body) for body in bodies]
    edge_case_versions = [
        "01",
        "0" * 30 + "1",
        "9" * 30,
        "1\n",
        " 1",
        "+1",
        "1.0",
        "١",
        "",
        None,
    ]
    cases += [(MODEL_NAME, version, valid_body) for version in edge_case_versions]
    cases += [(None, "1", valid_body), ("two tags-model", "7", valid_body)]
    for i, (name, version, body) in enumerate(cases):
        request = {"model_name": name, "model_version": version, "body": body}
        yield from [request | {"request_id": FIRST_ID + i, "received_at": NOON}] * 2
