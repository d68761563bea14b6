"""End-to-end tests for the corpus CLI, feeding one command's output into another."""

from __future__ import annotations

import pytest

from riskflow.llm import cli
from tests.llm.support import to_multiset
from tests.llm.test_tokens import BYTE_BPE, path


@pytest.fixture
def call(spark, data_root, tmp_path):
    def run_command(command: str, expected_exit_code: int = 0) -> None:
        assert (
            cli.main(command.format(data=data_root / "sf0.001", out=tmp_path).split())
            == expected_exit_code
        )

    return run_command


def test_documents_are_filtered_and_packed(spark, call, tmp_path):
    call(
        "learn-quality {data}/documents.parquet {out}/rules --labels {data}/labels.parquet"
    )
    call("filter-quality {data}/documents.parquet {out}/good --model {out}/rules")
    call("encode {out}/good {out}/ids --tokenizer " + path(BYTE_BPE))
    call("decode {out}/ids {out}/texts --tokenizer " + path(BYTE_BPE))
    call("count-tokens {out}/good {out}/counts")
    call("pack {out}/good {out}/packed --capacity 512")
    filtered_df, decoded_df, counts_df, sequences_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("good", "texts", "counts", "packed/sequences")
    )
    assert to_multiset(decoded_df) == to_multiset(filtered_df.select("doc_id", "text"))
    assert to_multiset(sequences_df.selectExpr("sum(n_tokens)")) == to_multiset(
        counts_df.selectExpr("sum(n_tokens + 1)")
    )


def test_invalid_input_fails_and_logs_reason(call, caplog):
    call(
        "dedup-simhash {data}/documents.parquet {out}/kept --max-distance 9",
        expected_exit_code=1,
    )
    call("export-warc {out}/absent {out}/files", expected_exit_code=1)
    assert "max_distance" in caplog.text and "no finished archive" in caplog.text
