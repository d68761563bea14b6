"""Test that tiles cover each required pair exactly once without unnecessary row replication."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from riskflow.llm.tiles import replicate_to_tiles
from tests.support import make_df

PART_ROWS = 5
# (host, guest) row counts per cell. Only pairs with at least one host row are compared.
CELLS = dict(
    small=(4, 6), visited=(5, 60), mixed=(23, 31), hosts=(30, 0), guests=(0, 30)
)


def test_each_pair_with_a_host_row_is_covered_by_exactly_one_tile(spark):
    rows = [
        (cell, row_id, row_id < num_hosts)
        for cell, (num_hosts, num_guests) in CELLS.items()
        for row_id in range(num_hosts + num_guests)
    ]
    input_df = make_df(spark, rows, "cell string, number int, home boolean")
    tiled_rows = sorted(
        replicate_to_tiles(
            input_df, ["cell"], "number", PART_ROWS, host="home"
        ).collect()
    )
    tiles = defaultdict(list)
    for row in tiled_rows:
        tiles[row.cell, row.low_part, row.high_part].append(row)
    covered_pairs = [
        (cell, left.number, right.number)
        for (cell, low_part, high_part), members in tiles.items()
        for left, right in combinations(members, 2)
        if left.home and (low_part == high_part or left.part != right.part)
    ]
    assert sorted(covered_pairs) == sorted(
        (cell, left, right)
        for cell, (num_hosts, num_guests) in CELLS.items()
        for left, right in combinations(range(num_hosts + num_guests), 2)
        if left < num_hosts
    )
    replica_counts = Counter((row.cell, row.home) for row in tiled_rows)
    assert (replica_counts["small", True], replica_counts["small", False]) == CELLS[
        "small"
    ]
    assert (replica_counts["visited", False], replica_counts["guests", False]) == (
        60,
        0,
    )
