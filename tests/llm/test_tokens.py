"""Test token encoding, counting and packing against the ``tokenizers`` library and naive BPE."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskflow.llm import arrays, bpe, packing, queries, token_counts, vocabulary
from riskflow.llm.automaton import Label, TokenAutomaton
from riskflow.llm.packing import PackingSettings
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import get_plan_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Covers casing, Unicode composition, contractions, rare whitespace and text resembling special tokens.
EDGE_CASE_CHARS = [*"aaab cthe'sllİΣςß1２.!<|>\n\t́\xa0 \x1c\x85\x00日😀각", "가"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=40).map(
    "".join
) | st.text(max_size=20)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str = WORD_BPE) -> Tokenizer:
    return Tokenizer.from_file(path(name))


def ids_of(text: str | None, name: str = WORD_BPE) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_round_trip_matches_library(name: str, texts: list[str]) -> None:
    vocab = vocabulary.load(path(name))
    ids = arrays.build_list_array(*vocab.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [ids_of(text, name) for text in texts]
    expected_texts = library(name).decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )
    assert vocab.decode(ids).to_pylist() == expected_texts


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, database=None)
@given(st.lists(edge_case_texts, max_size=30))
def test_round_trip_matches_library_for_arbitrary_text(name, texts):
    assert_round_trip_matches_library(name, texts)


def test_round_trip_matches_library_for_bmp_characters_and_long_words():
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"A{c}.{c}{c}" for c in characters),
        "a" * 20_001,
        "!" * 3000,
        "ha" * 4000,
    ]
    assert_round_trip_matches_library(WORD_BPE, texts)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = (
            rng.randrange(len(tokens)) // rng.choice([1, 2]) for _ in range(2)
        )
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def apply_merges(word: bytes) -> list[int]:
        ids = [byte - ord("a") for byte in word]
        for left, right, merged_id in merges:
            for i in range(len(ids)):
                if ids[i : i + 2] == [left, right]:
                    ids[i : i + 2] = [merged_id]
        return ids

    words = [b"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(200)]
    labels = {
        token_id: Label(token, True, True) for token_id, token in enumerate(tokens)
    }
    encoded = TokenAutomaton.compile(labels, merges).encode(
        *arrays.unpack_binary_array(pa.array(words))
    )
    assert arrays.build_list_array(*encoded).to_pylist() == [
        apply_merges(word) for word in words
    ]


def test_edge_case_documents_round_trip(spark):
    rows = make_edge_case_documents()
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), path(BYTE_BPE)), path(BYTE_BPE)
    )
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.text) for row in decoded_df.collect()
    ) == to_multiset(
        (doc_id, tuple(ids_of(text, BYTE_BPE)), text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids():
    id_lists = pa.array([None, [], [320, None, -5, 10**6, 321]], pa.list_(pa.int32()))
    assert vocabulary.load(path(WORD_BPE)).decode(id_lists).to_pylist() == [
        "",
        "",
        "a</w> b</w>",
    ]


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    assert bpe.encode(invalid_df).first().ids == ids_of("a�b")


@pytest.mark.parametrize(
    "table_entries, cache_entries", [(2**17, 2**18), (50, 20), (0, 0)]
)
def test_token_counts_are_exact_for_any_table_and_cache_size(
    spark, table_entries, cache_entries
):
    rows = [
        *make_edge_case_documents(),
        (1, "".join(EDGE_CASE_CHARS)),
        (2, "x" * 15 + " " + "x" * 16 + " " + "x" * 271),
    ]
    counts_df = token_counts.count_tokens(
        documents(spark, rows), table_entries=table_entries, cache_entries=cache_entries
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    )
    assert "hashpartitioning" not in get_plan_text(counts_df)


def test_length_table_lookups_are_exact_and_cache_is_bounded():
    vocab = vocabulary.load(path(WORD_BPE))
    words = [f"{i:x}".encode() for i in range(3000)] + [b"0\x00", b"0" * 257]
    expected = np.diff(vocab.encode_pre_tokens(pa.array(words))[1]).tolist()
    length_table = token_counts.LengthTable.build(pa.array(words[:2000]), vocab)
    assert (
        length_table.lengths(pa.array(words)).tolist() == expected[:2000] + [0] * 1002
    )
    length_cache = token_counts.LengthCache(vocab, 100)
    for _ in range(2):
        assert length_cache.lengths(pa.array(words)).tolist() == expected
        assert 0 < len(length_cache) <= 100


def test_partition_by_differencing_matches_textbook_example():
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ] == [11, 11, 8]
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [16, 14]


def test_fit_windows_adds_windows_until_none_exceeds_capacity():
    assert len(packing.fit_windows([8, 7, 6, 5, 4], capacity=15, most=9)) == 3
    assert packing.fit_windows([8, 7, 6, 5, 4], capacity=15, most=2) is None


@pytest.mark.parametrize(
    "max_padding, pieces, windows", [(0.6, 400, 400), (0.01, None, 208)]
)
def test_documents_are_split_only_to_meet_padding_limit(max_padding, pieces, windows):
    config = PackingSettings(max_padding=max_padding)
    _, _, lengths, window_ids, _ = packing.plan_packing(np.full(400, 2100), config)
    assert len(lengths) == (pieces or len(lengths))
    assert (
        len(set(window_ids)) <= windows
        and np.bincount(window_ids, lengths).max() <= 4096
    )


def test_each_token_is_packed_once_regardless_of_input_layout(spark):
    rows = (
        [(n, make_random_text(n, n * 7 % 150)) for n in range(400)]
        + make_edge_case_documents()
        + [(7777, "a b")] * 9000
    )
    config = PackingSettings(capacity=200, pad_id=9, pool_bytes=12_000)
    packed_df = packing.pack(documents(spark, rows), settings=config).cache()
    assert to_multiset(packed_df) == to_multiset(
        packing.pack(documents(spark, rows[::-1], files=5), settings=config)
    )

    packed_tokens = []
    ids_by_sequence = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (
            len(ids_by_sequence[piece.sequence_id]),
            len(ids),
        )
        ids_by_sequence[piece.sequence_id] += ids
        packed_tokens += [
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        ]
    encoded_docs = [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows]
    assert to_multiset(packed_tokens) == to_multiset(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )
    assert len(packed_tokens) >= 0.97 * 200 * len(ids_by_sequence)

    for sequence in packing.build_sequences(packed_df, config).collect():
        ids = ids_by_sequence.pop(sequence.sequence_id)
        padding = [] if len(ids).bit_count() == 1 else [9] * (200 - len(ids))
        assert (
            len(ids) <= 200
            and np.frombuffer(sequence.ids, "<u4").tolist() == ids + padding
        )
    assert not ids_by_sequence


def test_token_operators_handle_empty_input(spark):
    for operator in (bpe.round_trip, token_counts.count_tokens, packing.pack):
        assert operator(documents(spark, [])).count() == 0


def test_reports_match_tokenizers_library(spark, data_root):
    data_dir = data_root / "sf0.001"
    columns = pq.read_table(data_dir / "documents.parquet").to_pydict()
    ids_by_doc = dict(zip(columns["doc_id"], map(ids_of, columns["text"])))

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert to_multiset(queries.bpe_round_trip(spark, str(data_dir))) == to_multiset(
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library().decode(ids, False)),
        )
        for doc_id, ids in ids_by_doc.items()
    )
    assert to_multiset(
        queries.document_token_counts(spark, str(data_dir)).drop("n_bytes")
    ) == to_multiset(
        (doc_id, len(ids), len(ids) > 2048) for doc_id, ids in ids_by_doc.items()
    )
    pieces = queries.packed_pieces(spark, str(data_dir)).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for piece in pieces:
        expected_ids = [*ids_by_doc[piece.doc_id], 2][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
