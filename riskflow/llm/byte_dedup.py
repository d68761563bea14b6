"""Byte-level deduplication of long exact substrings using run-length indexes.

The corpus is sharded by ``repeats``. In each shard, the leader segments are indexed and all other
segments are streamed through that index; a full-length match marks a duplicate. Unmatched windows
are then indexed in a second pass to find the duplicates among them. Each passage is therefore
sorted only once, regardless of how often it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.llm import arrays
from riskflow.llm.repeats import (
    SPANS,
    PartitionSettings,
    Units,
    window_start_mask,
    removal_mask,
    mask_to_spans,
    with_repeats,
)
from riskflow.llm.run_index import RunIndex
from riskflow.llm.tasks import map_batches, slice_batches

MIN_BYTES = 100
_BYTES_PER_VALUE = 8


def remove_duplicate_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    partitioning: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it falls in a window of ``min_bytes`` bytes that also
    starts in a document with a smaller id, or earlier in the same document. Matches may overlap,
    never cross document boundaries and are evaluated against the original input. A removed span
    may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with a null id are left intact and never cause removals in
    other rows. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored.
    """

    def remove_spans(batches):
        for batch in slice_batches(batches, "text"):
            data, offsets = arrays.unpack_binary_array(batch["text"])
            is_removed = removal_mask(batch["repeats"], offsets, min_bytes)
            spans = mask_to_spans(is_removed, offsets)
            flat_spans, span_offsets = arrays.unpack_list_array(spans)
            cumulative_removed = arrays.lengths_to_offsets(
                flat_spans.field("length").to_numpy()
            )[span_offsets]
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": spans,
                "kept": arrays.build_binary_array(
                    data[~is_removed], offsets - cumulative_removed
                ),
            }

    annotated_df = with_repeats(documents, ByteMatcher(min_bytes), partitioning)
    return map_batches(
        annotated_df,
        remove_spans,
        f"doc_id long, n_bytes long, removed {SPANS}, kept binary",
    )


@dataclass(frozen=True)
class ByteMatcher:
    """A ``repeats.Matcher`` implementation for byte windows."""

    window: int
    within_documents = True

    def __post_init__(self) -> None:
        if self.window < _BYTES_PER_VALUE:
            raise ValueError(f"a repeat must have at least {_BYTES_PER_VALUE} bytes")

    @property
    def anchor_width(self) -> int:
        return max(_BYTES_PER_VALUE, min(32, self.window // 2))

    def units(self, texts: pa.Array) -> Units:
        data, offsets = arrays.unpack_binary_array(texts)
        return Units(data, offsets, data)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        data, offsets = arrays.unpack_binary_array(texts)
        padded = np.append(data, np.zeros(_BYTES_PER_VALUE, np.uint8))
        return (
            np.ndarray(len(data), "<u8", padded, strides=(1,)),
            offsets,
            _BYTES_PER_VALUE,
        )

    def repeated(
        self, units: Units, doc_ids: np.ndarray, is_leader: np.ndarray
    ) -> np.ndarray:
        sizes = np.diff(units.offsets)
        leader_mask = np.repeat(is_leader, sizes)
        index = RunIndex(
            units.data[leader_mask],
            arrays.lengths_to_offsets(sizes[is_leader]),
            self.window,
        )
        match_lengths = index.matching_statistics(
            units.data[~leader_mask], arrays.lengths_to_offsets(sizes[~is_leader])
        )
        is_duplicate = np.empty(len(leader_mask), bool)
        is_duplicate[leader_mask], is_duplicate[~leader_mask] = (
            index.repeats_within(),
            match_lengths == self.window,
        )

        unmatched = (
            window_start_mask(units.offsets, self.window) & ~leader_mask & ~is_duplicate
        )
        run_starts, run_lengths = arrays.runs(unmatched)
        sizes = run_lengths + self.window - 1
        unmatched_positions = arrays.concat_ranges(run_starts, sizes)
        index = RunIndex(
            units.data[unmatched_positions],
            arrays.lengths_to_offsets(sizes),
            self.window,
        )
        is_duplicate[unmatched_positions[index.repeats_within()]] = True
        return is_duplicate
