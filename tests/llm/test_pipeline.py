"""Tests for the corpus pipeline with synthetic documents, edge cases and empty input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from riskflow.llm import token_counts
from riskflow.llm.quality import RuleEnsemble
from riskflow.sources.scratch import materialize
from tests.llm.support import to_multiset, documents, make_edge_case_documents


def outputs(spark, docs_df, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, data_dir)))
    return results


def test_each_stage_produces_expected_output(spark, project, tmp_path):
    corpus_df = project.read("documents")
    labels_df = project.read("labels")
    high_quality_df = corpus_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "n_chars > 2500"
    )
    # Reverse the word order of high-quality texts so the synthetic ones match nothing in the corpus.
    words_a, words_b, words_c = (
        row.text.split(" ")[::-1] for row in high_quality_df.orderBy("doc_id").take(3)
    )
    synthetic_texts = {
        9000: " ".join(words_a),
        9001: " ".join(words_a),
        9002: " ".join(words_b[:100] + words_a[20:80] + words_b[100:]),
        9003: " ".join(words_c),
        9004: " ".join(word + "###" for word in words_c),
    }
    rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    corpus_df.union(spark.createDataFrame(rows, corpus_df.schema)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    filtered_df, deduplicated_df, cleaned_df, packed_df = outputs(
        spark, docs_df, str(tmp_path)
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == cleaned_df.dtypes
        == docs_df.dtypes
    )
    texts_by_stage = [
        dict(stage_df.filter("doc_id >= 9000")["doc_id", "text"].collect())
        for stage_df in (filtered_df, deduplicated_df, cleaned_df)
    ]
    assert sorted(texts_by_stage[0]) == [9000, 9001, 9002, 9003]
    assert sorted(texts_by_stage[1]) == [9000, 9002, 9003]
    assert texts_by_stage[2] == {
        9000: synthetic_texts[9000],
        9002: " ".join(words_b),
        9003: synthetic_texts[9003],
    }
    assert cleaned_df.filter("n_chars <> length(text)").isEmpty()
    token_counts_df = token_counts.count_tokens(cleaned_df).selectExpr(
        "doc_id", "n_tokens + 1"
    )
    assert to_multiset(packed_df.groupBy("doc_id").sum("length")) == to_multiset(
        token_counts_df
    )
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(
        packed_df
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(spark, monkeypatch, rows):
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda *_: RuleEnsemble(1.0))
    docs_df = documents(spark, rows)
    *intermediate_dfs, packed_df = outputs(spark, docs_df, "")
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in intermediate_dfs)
    duplicate_ids = {9002, 9003, 9007, 2**63 - 1}
    assert {row.doc_id for row in packed_df.collect()} == {
        doc_id for doc_id, _ in rows
    } - duplicate_ids
