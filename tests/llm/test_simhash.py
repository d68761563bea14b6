"""Test SimHash fingerprints, the byte index and connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from riskflow.llm import queries, simhash
from riskflow.llm.components import EDGE_SCHEMA, connected_components
from riskflow.llm.simhash import SimHashSettings
from riskflow.sources.scratch import store
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
    find_connected_components,
    words,
)
from tests.support import make_df


def fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        tokens[start : start + 4]
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def expected_components(fingerprints: list[tuple], max_distance: int = 4) -> dict:
    valid_pairs = [pair for pair in fingerprints if pair[0] is not None]
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(valid_pairs, 2)
        if (x ^ y).bit_count() <= max_distance
    )
    return find_connected_components(dict(fingerprints), edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("matches", range(1, 9))
def test_every_set_of_matching_positions_contains_an_anchor(matches):
    for depth in range(1, matches + 1):
        anchors = [
            set(positions) for positions in simhash.anchor_position_sets(matches, depth)
        ]
        for matching_positions in combinations(range(8), matches):
            assert any(anchor <= set(matching_positions) for anchor in anchors)


@pytest.mark.parametrize("distance, cell_rows", [(4, 384), (4, 16), (6, 40), (7, 100)])
def test_index_edges_preserve_connected_components(spark, distance, cell_rows):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [300, *[4] * 100]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(enumerate(fingerprints))
    distinct_fingerprints = store(
        make_df(
            spark,
            [(n, to_signed_int64(x)) for n, x in fingerprints],
            "node long, fingerprint long",
        )
    )
    edges_df = simhash.find_fingerprint_edges(
        distinct_fingerprints, SimHashSettings(4, distance, cell_rows)
    )
    assert find_connected_components(
        dict(fingerprints), edges_df.collect()
    ) == expected_components(fingerprints, distance)


def test_connected_components_handles_chains_and_stars_across_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 900)
    edges = list(zip(nodes[:300], nodes[1:300])) + [
        (nodes[300], node) for node in nodes[301:600]
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(170)]
    edge_table = store(
        make_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    )
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert to_multiset(
        connected_components(edge_table, links_per_task=200)
    ) == to_multiset(expected)


def test_deduplicate_keeps_one_document_per_group(spark):
    base_words = make_random_text(20, 300).split()
    rows = [
        (n, " ".join([*base_words[:n], "edit", *base_words[n + 1 :]]))
        for n in range(0, 300, 5)
    ]
    rows += [
        (
            1000 + n,
            make_random_text(21, 100).upper() if n % 2 else make_random_text(21, 100),
        )
        for n in range(50)
    ]
    rows += [
        *make_edge_case_documents(),
        (2000, "ÉTÉ a b"),
        (2001, "été a b"),
        (2002, "ÉtÉ\tA\n\nb"),
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = expected_components(fingerprints)
    input_df = documents(spark, rows)
    assert to_multiset(simhash.near_duplicates(input_df)) == to_multiset(
        (n, to_signed_int64(x), component_ids[n]) for n, x in fingerprints
    )

    deduplicated_df = simhash.deduplicate(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected_ids = [(n,) for n in set(component_ids.values()) - {None}] + [(None,)] * 3
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(expected_ids)


def test_deduplicate_handles_empty_input(spark):
    assert simhash.deduplicate(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    fingerprints = [(row.doc_id, fingerprint(row.text)) for row in rows]
    component_ids = expected_components(fingerprints)
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(
        (n, f"{x:016x}", component_ids[n]) for n, x in fingerprints
    )
