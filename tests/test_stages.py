"""Tests for pipeline stages: outputs, input validation and rerun behaviour."""

import json
from pathlib import Path

import pytest

from riskflow.errors import MissingColumnsError, MissingInputError
from riskflow.operators import cleaning, replay, splitting
from riskflow.plans import all_runs, stages, training
from riskflow.plans.run_folder import RunFolder
from riskflow.queries.sampling import register_split_datasets
from riskflow.schema import APPLICATIONS
from riskflow.sources import file_store, plain_files, run_files
from riskflow.sources.files import TemporaryFolder
from riskflow.sources.versions import Version, VersionedFolder
from tests.support import configured, make_df, interrupted, collect_sorted_tuples


def saved(df, path: Path) -> str:
    df.write.parquet(str(path))
    return str(path)


def test_each_stage_raises_on_missing_input(run, odd, tmp_path):
    empty_store = saved(odd.read("prod_items").limit(0), tmp_path / "empty")
    stage_calls = [
        lambda: stages.land(run, str(tmp_path / "absent")),
        lambda: stages.fetch(run, empty_store),
        lambda: stages.merge(run),
        lambda: stages.check(run, odd.path("stored_models")),
        lambda: stages.preprocess(run),
        lambda: training.train(run, "forest"),
    ]
    for run_stage in stage_calls:
        with pytest.raises(MissingInputError):
            run_stage()


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_run_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="run name"):
        RunFolder(spark, str(tmp_path), name)


def test_landing_again_overwrites_only_current_run(spark, odd, tmp_path):
    first_run, second_run = (
        RunFolder(spark, str(tmp_path), name) for name in ("first", "second")
    )
    for run in (first_run, second_run):
        stages.land(run, odd.path("base_applications"))
    stages.land(first_run, saved(odd.base().limit(5), tmp_path / "five"))
    assert first_run.base.require().read().count() == 5
    assert second_run.base.require().read().count() == odd.base().count()
    header = (
        next(Path(first_run.base.require().location()).glob("*.csv"))
        .read_text()
        .split("\n")[0]
    )
    assert header.split(",") == ["application_id", *APPLICATIONS.columns]


def test_csv_files_without_ids_can_be_merged(run, tmp_path):
    (tmp_path / "old.csv").write_text(
        "fraud_bool,income\n" + "0,0.1\n" * 10 + "1.0,NA\n" * 5
    )
    (tmp_path / "new.csv").write_text("source,fraud_bool,other\nweb,1,x\n")
    stages.land(run, str(tmp_path / "old.csv"), "csv")
    stages.land_new_data(run, str(tmp_path / "new.csv"))
    merged = stages.merge(run)
    expected = [(0, 0.1, None)] * 3 + [(1, None, "web")] + [(1, None, None)] * 2
    assert (
        collect_sorted_tuples(merged.read(), "fraud_bool", "income", "source")
        == expected
    )
    assert merged.document(stages.MERGE_REPORT) == {
        "new_data": {"records": 1, "features": 2, "fraud_count": 1, "fraud_ratio": 1},
        "old_data": {"original_records": 15, "features": 2},
        "merged_data": {
            "total_records": 6,
            "features": 4,
            "source_distribution": {"new": 1, "old": 5},
            "fraud_count": 3,
            "fraud_ratio": 0.5,
        },
    }


def test_each_csv_file_is_parsed_with_its_own_header(run, tmp_path):
    folder = tmp_path / "in put"
    folder.mkdir()
    (folder / "a[1].csv").write_text(
        "application_id,fraud_bool,customer_age\r\n10,0,30\r\n"
    )
    (folder / "b.csv").write_text(
        'customer_age,source,fraud_bool,application_id\n50,"A\nB",1,9\n'
    )
    landed_df = stages.land(run, str(folder), "csv").read()
    assert landed_df.dtypes[0] == ("application_id", "bigint")
    assert collect_sorted_tuples(landed_df) == [(9, 1, 50, "A\nB"), (10, 0, 30, None)]
    (folder / "c.csv").write_text("application_id\nseven\n")
    with pytest.raises(Exception, match="must be a bigint, but one is 'seven'"):
        stages.land(run, str(folder), "csv")


def test_csv_and_parquet_copies_get_the_same_split(spark, run, odd):
    csv_path = stages.land(run, odd.path("base_applications")).location()
    input_dfs = odd.base(), stages.load_conformed(spark, csv_path, "csv")
    split_dfs = [
        splitting.with_split(cleaning.clean(df))["application_id", "split"]
        for df in input_dfs
    ]
    assert collect_sorted_tuples(split_dfs[0]) == collect_sorted_tuples(split_dfs[1])


def test_generated_ids_are_sequential_across_input_splits(spark, tmp_path):
    for name, ages in {"a": range(1, 301), "b": range(301, 401)}.items():
        (tmp_path / f"{name}.csv").write_text(
            "customer_age\n" + "".join(f"{n}\n" for n in ages)
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert collect_sorted_tuples(
            stages.load_conformed(spark, str(tmp_path), "csv")
        ) == [(n, n) for n in range(1, 401)]


def test_killed_stage_leaves_run_folder_unchanged(run, odd, monkeypatch):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(run.path).rglob("*")
            if path.is_file()
        }

    stages.land(run, odd.path("base_applications"))
    mtimes_before = get_file_mtimes()
    # Disable cleanup, since a killed application would never run it.
    monkeypatch.setattr(TemporaryFolder, "remove", lambda _: None)
    with interrupted(Version, "write_document"):
        stages.check(run, odd.path("stored_models"))
    assert get_file_mtimes() == mtimes_before
    validated = stages.check(run, odd.path("stored_models"))
    assert {path.name for path in Path(run.validated.path).iterdir()} == {
        "_commits",
        validated.name,
    }
    assert mtimes_before.items() <= get_file_mtimes().items()


def test_limited_fetch_warns_of_missing_columns_and_merges_without_base(
    run, project, caplog
):
    fetched = stages.fetch(run, project.path("prod_items"), max_items=40)
    assert "velocity_4w" in caplog.text
    assert fetched.document(stages.FETCH_REPORT)["missing_columns"] == ["velocity_4w"]
    merged = stages.merge(run)
    assert collect_sorted_tuples(merged.read()) == collect_sorted_tuples(fetched.read())
    report = merged.document(stages.MERGE_REPORT)
    assert report["old_data"] is None
    assert (
        report["merged_data"]["total_records"],
        report["merged_data"]["features"],
    ) == (40, 31)


def test_merge_preserves_base_and_is_idempotent(run, odd):
    landed = stages.attach_base_table(run, odd.path("base_applications"))
    fetched = stages.fetch(run, odd.path("prod_items"))
    with interrupted(Version, "write_document"):
        stages.merge(run, ratio=1)
    assert run.base.require().name == landed.name

    sampled_merge = stages.merge(run, ratio=0.3)
    assert stages.merge(run, ratio=0.3).name == sampled_merge.name
    labelled_count = odd.base().filter("fraud_bool IS NOT NULL").count()
    assert (
        stages.merge(run, ratio=1).row_count() == fetched.row_count() + labelled_count
    )
    stages.fetch(run, odd.path("prod_items"))
    assert (
        stages.merge(run, ratio=1).row_count() == fetched.row_count() + labelled_count
    )


def test_shuffled_merge_is_written_in_position_order(spark, run, odd):
    stages.attach_base_table(run, odd.path("base_applications"))
    new_df = stages.fetch(run, odd.path("prod_items")).read()
    merged_df = stages.merge(run, ratio=1, shuffle=True).read()
    assert replay.SOURCE not in merged_df.columns
    rows_per_file = (
        spark.read.parquet(file).collect() for file in sorted(merged_df.inputFiles())
    )
    positions_df = replay.with_position(
        replay.merge(new_df, odd.base(), 1), APPLICATIONS.key
    )
    expected = [
        key
        for _, key in collect_sorted_tuples(positions_df, "position", "application_id")
    ]
    assert [row.application_id for rows in rows_per_file for row in rows] == expected


def test_only_label_check_tolerates_missing_retired_columns(run, odd, tmp_path):
    stages.attach_base_table(
        run, saved(odd.base().drop("velocity_4w"), tmp_path / "base")
    )
    report = stages.check(run, odd.path("stored_models")).document(
        stages.VALIDATION_REPORT
    )
    assert report == {"suspected_rows_total": odd.complete_base().count() // 5}
    with pytest.raises(MissingColumnsError, match="velocity_4w"):
        stages.preprocess(run)


def test_quarantine_accounts_for_every_row_and_saves_usable_encoders(run, odd):
    stages.attach_base_table(run, odd.path("base_applications"))
    suspects_df = stages.check(run, odd.path("stored_models")).read()
    output = stages.preprocess(run, quarantine=True)
    total_count = odd.base().count()
    complete_count = odd.complete_base().count()
    counts = output.document(stages.PREPROCESSING_REPORT)["data"]
    assert counts["incomplete_rows"] == total_count - complete_count
    assert (
        counts["quarantined_rows"]
        == complete_count // 5
        == complete_count - counts["cleaned_rows"]
    )
    valid_df = cleaning.clean(odd.base()).join(
        suspects_df, "application_id", "left_anti"
    )
    assert collect_sorted_tuples(
        stages.load_encoders(output).apply(valid_df)
    ) == collect_sorted_tuples(output.read())

    stages.attach_base_table(run, odd.path("base_applications"))
    with pytest.raises(MissingInputError, match="current base"):
        stages.preprocess(run, quarantine=True)


def test_train_and_test_splits_are_logged_as_datasets(spark, odd):
    test, train = sorted(register_split_datasets(spark, odd.folder).collect())
    complete_count = odd.complete_base().count()
    assert (train.context, test.context) == ("training", "evaluation")
    assert (test.row_count, train.row_count + test.row_count) == (
        -(-3 * complete_count // 10),
        complete_count,
    )
    assert train.column_names == [*APPLICATIONS.features, "target"]
    assert (train.column_types.count("int"), train.column_types.count("double")) == (
        6,
        23,
    )
    assert (train.example_count, test.example_count) == (5, 5)
    assert train.digest != test.digest


def test_digest_ignores_row_order_but_detects_value_changes(
    spark, odd, tracking, tmp_path
):
    df = odd.complete_base().select("application_id", "fraud_bool", "income")
    variants = {
        "a": df,
        "b": df.repartition(3),
        "c": df.replace(1e-300, 2e-300, "income"),
    }
    digests = {}
    for name, variant_df in variants.items():
        run = RunFolder(spark, str(tmp_path), name)
        with run.preprocessed.draft() as output:
            output.write(variant_df)
        records = training.record_datasets(run, tracking).facts["records"]
        digests[name] = [record["digest"] for record in records]
    assert digests["a"] == digests["b"] != digests["c"]
    assert tracking.read("datasets").count() == 6


@pytest.mark.usefixtures("short_ranges")
def test_run_file_lines_are_numbered_across_input_splits(spark, tmp_path, monkeypatch):
    root = tmp_path / "all runs"
    files = {
        ("one", "data/raw/a b+c%20ü.csv"): [
            f"line {n}" if n % 7 else "" for n in range(500)
        ],
        ("two", ".x.csv"): ["x" * 700, "y"],
        ("two", "Base.csv"): ["header"],
        ("two", "_old/_extra.csv"): ["header"],
    }
    for path, lines in (
        files | {("two", "notes.txt"): ["x"], ("loose.csv",): ["x"]}
    ).items():
        root.joinpath(*path).parent.mkdir(parents=True, exist_ok=True)
        root.joinpath(*path).write_text("".join(f"{text}\n" for text in lines))
    monkeypatch.setattr(plain_files, "SPLIT_BYTES", 300)
    actual = collect_sorted_tuples(
        run_files.read_run_file_lines(spark, str(root), "*.csv")
    )
    assert actual == [
        (*path, n, text)
        for path, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def test_copying_no_files_gives_an_empty_store(odd, tmp_path):
    store = all_runs.copy_files(
        odd.read("artifact_lines"), str(tmp_path), suffix=".absent"
    )
    assert all_runs.list_files(store).count() == 0


def test_copy_preserves_bytes_when_split_into_blocks(odd, tmp_path, monkeypatch):
    lines_df = odd.read("artifact_lines").filter("workflow_name = 'dirty'")
    expected_listing = collect_sorted_tuples(
        all_runs.list_files(all_runs.copy_files(lines_df, str(tmp_path)))
    )
    monkeypatch.setattr(file_store, "LINES_PER_BLOCK", 5)
    store = all_runs.copy_files(lines_df, str(tmp_path))
    assert collect_sorted_tuples(all_runs.list_files(store)) == expected_listing

    block_paths = sorted(Path(store.path("runs/dirty/Base.csv")).iterdir())
    original_lines = collect_sorted_tuples(
        run_files.named(lines_df, run_files.OLD_DATA_PATH), "line_no", "line_text"
    )
    assert len(block_paths) > 10
    copied_text = b"".join(map(Path.read_bytes, block_paths)).decode()
    assert copied_text == "".join(f"{text}\n" for _, text in original_lines)


def test_copy_preserves_nested_paths_and_special_file_names(spark, tmp_path):
    nested_path = "/".join(["level"] * 49) + "/_ü.csv"
    edge_case_paths = [
        "../../up.csv",
        "a//./b.csv",
        "%block-1/%-%2F.csv",
        "x" * 400 + "😀" * 99 + ".csv",
    ]
    files = [
        ("run", nested_path),
        ("", "a.csv"),
        ("a/..", "a.csv"),
        *(("..", p) for p in edge_case_paths),
    ]
    lines = [(run, f"data/raw/{path}", 1, "a\rb") for run, path in files]
    input_df = make_df(
        spark,
        lines,
        "workflow_name string, object_key string, line_no long, line_text string",
    )
    store = all_runs.copy_files(input_df, str(tmp_path))
    assert [
        file.read_bytes()
        for file in Path(store.path("runs/run"), nested_path).iterdir()
    ] == [b"a\rb\n"]
    assert collect_sorted_tuples(all_runs.list_files(store)) == sorted(
        (*f, 1, 4, "a\rb", "a\rb") for f in files
    )


def test_each_run_folder_is_preprocessed_independently_or_rejected(
    spark, odd, tmp_path
):
    all_runs.preprocess_folders(odd.read("artifact_lines"), str(tmp_path))
    output = VersionedFolder(spark, str(tmp_path)).require()
    assert (
        dict(collect_sorted_tuples(output.read("refused")))["a/b"]
        == APPLICATIONS.columns
    )
    partition_dirs = {
        path.name for path in Path(output.path("runs/workflow_name=dirty")).iterdir()
    }
    assert partition_dirs == {
        "artifact=preprocessed",
        "artifact=dictionary",
        "artifact=scaler",
    }


def test_each_run_folder_gets_a_merge_report_or_fails(spark, odd, tmp_path):
    lines_df = odd.read("artifact_lines").filter(
        "workflow_name <> '007' OR object_key LIKE 'art%'"
    )
    all_runs.report_merges(lines_df, str(tmp_path))
    output = VersionedFolder(spark, str(tmp_path)).require()
    assert ("007",) in collect_sorted_tuples(output.read("failed"))
    (report_path,) = Path(output.path("runs/workflow_name=dirty")).glob("*/*.json")
    report = json.loads(report_path.read_text())
    assert (report["new_records"], report["new_fraud_count"]) == (2, None)
