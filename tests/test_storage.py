"""Tests for versioned folders, merge-on-read tables and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskflow.errors import MissingInputError, RiskflowError
from riskflow.session import run_concurrently
from riskflow.sources import scratch
from riskflow.sources.merged import MergeOnReadTable, upsert_by_key
from riskflow.sources.versions import VersionedFolder
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import make_df, collect_sorted_tuples


def test_readers_see_only_committed_versions(spark, tmp_path):
    writer, reader = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(MissingInputError):
        reader.require()
    with writer.draft(attempt=1) as first:
        first.write(spark.range(3))
    with pytest.raises(InterruptedError), writer.draft(attempt=2) as second:
        second.write(spark.range(5))
        raise InterruptedError
    assert (reader.require().facts, reader.require().read().count()) == (
        {"attempt": 1},
        3,
    )
    with writer.draft(attempt=3) as third:
        third.write_document("report.json", {"town": "Zürich"})
    assert reader.require().document("report.json") == {"town": "Zürich"}
    assert reader.latest(attempt=1).read().count() == 3


def test_folder_name_supports_spaces_and_percent_encoding(spark, tmp_path):
    with VersionedFolder(spark, str(tmp_path / "a b%20c")).draft() as version:
        version.write(spark.range(3))
    assert (
        VersionedFolder(spark, str(tmp_path / "a b%20c")).require().read().count() == 3
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_round_trip_preserves_strings_and_doubles(spark, tmp_path, file_format):
    strings = [
        *EDGE_CASE_STRINGS,
        None,
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "\\",
        '\\"',
        "\ufeffx",
        "nul\0",
    ]
    rows = [(text, n / 7 * 10.0**-n, n) for n, text in enumerate(strings)]
    input_df = make_df(spark, rows, "text string, number double, n int")
    with VersionedFolder(spark, str(tmp_path)).draft() as version:
        version.write(input_df, file_format=file_format)
    expected_df = input_df.replace("", None) if file_format == "csv" else input_df
    assert collect_sorted_tuples(version.read()) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("settled_rows", [4, 200])
def test_merge_on_read_upserts_match_dict_updates(spark, tmp_path, settled_rows):
    """Compaction rewrites a small base table, but only merges the deltas of a large one."""
    rng = random.Random(0)
    expected = dict.fromkeys(range(settled_rows), -1)

    def open_table() -> MergeOnReadTable:
        return MergeOnReadTable(
            spark, str(tmp_path), upsert_by_key(["key"]), max_changes=3
        )

    open_table().initialise(make_df(spark, expected.items(), "key int, value int"))
    for batch_id in range(6):
        changes = {key: batch_id or None for key in rng.sample(range(-3, 4), 3)}
        expected |= changes
        for _ in range(2):
            open_table().apply(
                make_df(spark, changes.items(), "key int, value int"), batch_id
            )
        assert collect_sorted_tuples(open_table().read()) == sorted(expected.items())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file() -> Path:
        return Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    outer_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, [write_scratch_file])
        assert scoped_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RiskflowError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
