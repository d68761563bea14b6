"""Test byte and phrase deduplication against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm import arrays, byte_dedup, phrase_dedup, queries, repeats
from riskflow.llm.repeats import PartitionSettings
from riskflow.llm.run_index import RunIndex
from riskflow.llm.tasks import grouped
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
    words,
)

# Small enough that a few dozen duplicates overload a leader and force windows into another pass.
SMALL_BATCH_ROUTING = PartitionSettings(
    block_units=50, batch_bytes=30_000, leader_bytes=1500, anchor_runs=30
)

strings = st.lists(
    st.text("ab\x00é", max_size=30).map(str.encode), min_size=1, max_size=6
)


def corpus() -> list[tuple]:
    rng = random.Random(7)
    passage = make_random_text(10, 90)
    rows = make_edge_case_documents()
    for doc_id in range(60):
        edited = passage.split()
        for _ in range(doc_id % 4):
            edited[rng.randrange(0, 90, 9)] = rng.choice(["x", "yy"])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_random_text(doc_id % 9, 12),
                        *edited,
                        make_random_text(100 + doc_id % 7, 15),
                    ]
                ),
            )
        )
    line = make_random_text(11, 9)
    rows += [
        (
            100 + n,
            f"{make_random_text(200 + n // 2, 11)}\n{line}\n{make_random_text(300 + n, 20)}",
        )
        for n in range(60)
    ]
    rows += [(200 + n, make_random_text(400 + n, 300, vocabulary=2)) for n in range(5)]
    rows += [
        (300, "a" * 5000),
        (301, "ab " * 700),
        (302, "ab\n" * 20),
        (303, "a" * 100),
    ]
    rows += [(310, "z" * 99), (311, "z" * 99), (312, "x" * 200_000 + " " + passage)]
    rows += [(320, " ".join(make_random_text(1, 60_000).split()[20_000:23_000]))]
    return rows


def find_first_occurrences(rows: list[tuple], tokenize, width: int) -> dict:
    first_seen = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        units = tokenize(text)
        for start in range(len(units) - width + 1):
            first_seen.setdefault(units[start : start + width], (doc_id, start))
    return first_seen


def deduplicate_brute_force(
    rows: list[tuple], tokenize, width: int, within: bool
) -> list[tuple]:
    """Return the document ID, unit count, removed spans and retained units for each row."""
    first_seen = find_first_occurrences(rows, tokenize, width)
    results = []
    for doc_id, text in rows:
        units = tokenize(text or "")
        duplicate_mask = np.zeros(len(units), bool)
        for start in range(len(units) - width + 1 if doc_id is not None else 0):
            if first_seen[units[start : start + width]] < (
                doc_id,
                start if within else 0,
            ):
                duplicate_mask[start : start + width] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(units)), duplicate_mask.item)
            if is_duplicate
        ]
        retained = tuple(
            unit
            for unit, is_duplicate in zip(units, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (doc_id, len(units), tuple((run[0], len(run)) for run in runs), retained)
        )
    return results


def word_tuple(text: str) -> tuple[str, ...]:
    return tuple(words(text))


def collect_results(df, tokenize) -> list[tuple]:
    return [
        (row[0], row[1], tuple(map(tuple, row[2])), tokenize(row[3]))
        for row in df.collect()
    ]


@settings(deadline=None, database=None)
@given(strings, strings, st.integers(1, 9))
def test_matching_statistics_match_brute_force(indexed_texts, query_texts, limit):
    index = RunIndex(*arrays.unpack_binary_array(pa.array(indexed_texts)), limit)
    expected = [
        max(
            length
            for length in range(min(limit, len(text) - start) + 1)
            if any(
                text[start : start + length] in indexed_text
                for indexed_text in indexed_texts
            )
        )
        for text in query_texts
        for start in range(len(text))
    ]
    assert (
        index.matching_statistics(
            *arrays.unpack_binary_array(pa.array(query_texts))
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(strings, st.integers(1, 9))
def test_index_finds_duplicate_windows_in_indexed_texts(indexed_texts, limit):
    windows = [
        text[start : start + limit]
        for text in indexed_texts
        for start in range(len(text))
    ]
    expected = [
        len(window) == limit and window in windows[:i]
        for i, window in enumerate(windows)
    ]
    index = RunIndex(*arrays.unpack_binary_array(pa.array(indexed_texts)), limit)
    assert index.repeats_within().tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text = make_random_text(1, 300).encode()
    single_index, repeated_index = (
        RunIndex(*arrays.unpack_binary_array(pa.array([text] * n)), 100)
        for n in (1, 50)
    )
    assert len(repeated_index.run_start) <= len(single_index.run_start) + 50


@pytest.mark.parametrize(
    "width, routing",
    [(100, PartitionSettings()), (100, SMALL_BATCH_ROUTING), (9, SMALL_BATCH_ROUTING)],
)
def test_remove_duplicate_bytes_matches_brute_force(spark, width, routing):
    rows = corpus()
    result_df = byte_dedup.remove_duplicate_bytes(
        documents(spark, rows), width, routing
    )
    assert to_multiset(collect_results(result_df, tuple)) == to_multiset(
        deduplicate_brute_force(rows, str.encode, width, within=True)
    )


@pytest.mark.parametrize(
    "width, routing",
    [(13, PartitionSettings()), (13, SMALL_BATCH_ROUTING), (2, SMALL_BATCH_ROUTING)],
)
def test_remove_duplicate_passages_matches_brute_force(spark, width, routing):
    rows = corpus()
    result_df = phrase_dedup.remove_duplicate_passages(
        documents(spark, rows), width, routing
    )
    expected = deduplicate_brute_force(rows, word_tuple, width, within=False)
    assert to_multiset(collect_results(result_df, word_tuple)) == to_multiset(expected)


def test_extra_matching_passes_do_not_rescan_input(spark):
    rows = corpus()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = documents(spark, rows).select("doc_id", "text")
    phrase_dedup.deduplicate(
        input_df.mapInArrow(count_rows, input_df.schema), 13, SMALL_BATCH_ROUTING
    ).collect()
    # One scan each to find anchors, extract segments and remove duplicate spans.
    assert rows_read.value == 3 * len(rows)


def test_frequent_short_passage_is_salted_to_limit_skew(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        repeats,
        "grouped",
        lambda df, *args: captured_dfs.append(df) or grouped(df, *args),
    )
    rows = [(n, f"before{n} {make_random_text(1, 14)} after{n}") for n in range(2000)]
    result_df = phrase_dedup.remove_duplicate_passages(documents(spark, rows))
    assert to_multiset(collect_results(result_df, word_tuple)) == to_multiset(
        deduplicate_brute_force(rows, word_tuple, 13, False)
    )
    group_sizes = [
        size
        for _, _, size in captured_dfs[0].groupBy("leader", "salt").count().collect()
    ]
    assert max(group_sizes) < 2 * PartitionSettings.leader_stretches


def test_deduplicate_preserves_schema_and_whitespace(spark):
    passage = make_random_text(1, 20)
    rows = [
        (1, f" {passage}\n"),
        (2, f"Dear  you,\n{passage}\nbye\tnow"),
        (3, passage),
        (4, None),
    ]
    input_df = documents(spark, [*rows, (5, " "), (None, passage)])
    deduplicated_df = phrase_dedup.deduplicate(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [
        rows[0],
        (2, "Dear  you,\nbye\tnow"),
        (4, None),
        (5, " "),
        (None, passage),
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_deduplication_handles_empty_input(spark):
    assert byte_dedup.remove_duplicate_bytes(documents(spark, [])).count() == 0
    assert phrase_dedup.deduplicate(documents(spark, [])).count() == 0


def test_reports_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    columns = pq.read_table(data_dir / "documents.parquet").to_pydict()
    rows = list(zip(columns["doc_id"], columns["text"]))
    assert to_multiset(queries.repeated_bytes(spark, str(data_dir))) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, spans, retained in deduplicate_brute_force(
            rows, str.encode, 100, within=True
        )
    )
    assert to_multiset(queries.repeated_passages(spark, str(data_dir))) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, _, retained in deduplicate_brute_force(
            rows, word_tuple, 13, within=False
        )
    )
