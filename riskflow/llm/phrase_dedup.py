"""Remove passages that appear in an earlier document, using Aho-Corasick automata.

Documents are streamed through the partitioner in ``repeats``, which routes each text segment to the
one shard that can match it. Each shard identifies the word windows that recur across documents,
chains them into passages, compiles the passages into an automaton and scans its segments with it.
Only exact word-for-word matches found by the automaton are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from riskflow.llm import arrays
from riskflow.llm.documents import row_as_struct
from riskflow.llm.repeats import (
    SPANS,
    PartitionSettings,
    Units,
    window_start_mask,
    removal_mask,
    mask_to_spans,
    total_length,
    with_repeats,
)
from riskflow.llm.tasks import map_batches, slice_batches
from riskflow.llm.words import split_words

WINDOW_WORDS = 13

# Each word id is encoded as this many digits, which keeps the automaton's fan-out low.
_DIGITS, _DIGIT_BITS = 4, 7


def remove_duplicate_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    partitioning: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the ``removed`` word spans and the ``kept`` text per row.

    A word is removed if it is part of ``window`` consecutive words that also appear in the original
    text of a document with a smaller id. Its trailing whitespace is removed too; all other
    whitespace is preserved.

    Null text has no words and becomes empty. Rows with a null id are excluded from matching. Rows
    that share an id are not deduplicated against each other. Other columns are ignored.
    """
    return _remove_duplicate_words(documents, window, partitioning)


def deduplicate(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    partitioning: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Deduplicate text as in ``remove_duplicate_passages``, preserving all input columns.

    A document is dropped if all its words are removed, and is unchanged if none are.
    """
    should_keep = total_length("removed") < F.greatest("n_words", F.lit(1))
    # The text is passed separately, so the struct only records whether it was null.
    row_without_text = row_as_struct(documents).withField(
        "text", F.when(F.col("text").isNotNull(), "")
    )
    deduped_df = _remove_duplicate_words(
        documents, window, partitioning, row_without_text.alias("row")
    )
    row = F.col("row").withField("text", F.concat("row.text", "kept"))
    return deduped_df.filter(should_keep).select(row.alias("row")).select("row.*")


def _remove_duplicate_words(
    documents: DataFrame,
    window: int,
    partitioning: PartitionSettings,
    *passthrough_cols: Column,
) -> DataFrame:
    def remove_words(batches):
        for batch in slice_batches(batches, "text"):
            data, offsets = arrays.unpack_binary_array(batch["text"])
            words = split_words(batch["text"])
            removed = removal_mask(batch["repeats"], words.offsets, window)
            text_ends = np.repeat(offsets[1:], np.diff(words.offsets))
            span_ends = np.minimum(np.append(words.starts, len(data))[1:], text_ends)
            drop_mask = arrays.coverage_mask(
                len(data), words.starts[removed], span_ends[removed]
            )
            offset_shifts = arrays.lengths_to_offsets(
                (span_ends - words.starts) * removed
            )[words.offsets]
            yield dict(zip(batch.schema.names, batch.columns)) | {
                "n_words": np.diff(words.offsets),
                "removed": mask_to_spans(removed, words.offsets),
                "kept": arrays.build_binary_array(
                    data[~drop_mask], offsets - offset_shifts
                ),
            }

    marked_df = with_repeats(
        documents, PhraseMatcher(window), partitioning, *passthrough_cols
    )
    result_fields = StructType.fromDDL(f"n_words long, removed {SPANS}, kept string")
    schema = StructType(
        [*marked_df.drop("text", "repeats").schema.toNullable(), *result_fields]
    )
    return map_batches(marked_df, remove_words, schema)


@dataclass(frozen=True)
class PhraseMatcher:
    """``repeats.Matcher`` implementation for word windows (n-grams)."""

    window: int
    within_documents = False

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window must have at least two words")

    @property
    def anchor_width(self) -> int:
        return min(8, self.window // 2)

    def units(self, texts: pa.Array) -> Units:
        words, (data, _) = split_words(texts), arrays.unpack_binary_array(texts)
        return Units(words.coded()[0], words.offsets, data, words.starts, words.stops)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        words = split_words(texts)
        word_ids, distinct = words.coded()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct.to_numpy(False)), np.uint64
        )
        return hashes[word_ids], words.offsets, 1

    def repeated(
        self, units: Units, doc_ids: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        word_doc_ids = np.repeat(doc_ids, np.diff(units.offsets))
        encoded = _encode_word_ids(units.symbols)
        automaton = ahocorasick.Automaton()
        for first, num_windows in self.recurring_passages(units, word_doc_ids):
            passage = encoded[
                _DIGITS * first : _DIGITS * (first + num_windows + self.window - 1)
            ]
            automaton.add_word(passage, (word_doc_ids.item(first), num_windows))
        is_duplicate = np.zeros(len(word_doc_ids), bool)
        if len(automaton) == 0:
            return is_duplicate
        automaton.make_automaton()
        bounds = units.offsets.tolist()
        for doc_id, start, stop in zip(doc_ids.tolist(), bounds, bounds[1:]):
            for end, (source_id, num_windows) in automaton.iter(
                encoded[_DIGITS * start : _DIGITS * stop]
            ):
                if source_id < doc_id:
                    match_stop = start + end // _DIGITS - self.window + 2
                    is_duplicate[match_stop - num_windows : match_stop] = True
        return is_duplicate

    def recurring_passages(
        self, units: Units, word_doc_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the first position and window count of each passage found in multiple documents.

        A passage is a chain of windows that always occur together. Any occurrence of a window
        implies its whole passage, so the automaton does not need to store each overlapping window.
        """
        starts = np.flatnonzero(window_start_mask(units.offsets, self.window))
        seeds = (units.symbols.astype(np.uint64) + 1) * arrays.MIX_MULTIPLIER
        fingerprints = arrays.reduce_sliding_windows(seeds, self.window, arrays.mixed)[
            starts
        ]
        _, first_idx, window_ids, counts = np.unique(fingerprints, True, True, True)
        is_shared = np.zeros(len(first_idx), bool)
        is_shared[
            window_ids[
                word_doc_ids[starts] != word_doc_ids[starts[first_idx]][window_ids]
            ]
        ] = True
        successor = np.append(np.where(np.diff(starts) == 1, window_ids[1:], -1), -1)
        first_successor = successor[first_idx]
        same_successor = (
            np.bincount(window_ids, successor == first_successor[window_ids]) == counts
        )
        is_chained = (
            same_successor
            & (first_successor >= 0)
            & (counts[first_successor] == counts)
        )

        shared_idx = np.sort(first_idx[is_shared])
        chain_ends = np.flatnonzero(~is_chained[window_ids[shared_idx]])
        num_windows = np.diff(chain_ends, prepend=-1)
        return zip(
            starts[shared_idx[chain_ends - num_windows + 1]].tolist(),
            num_windows.tolist(),
        )


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode word ids as text, flagging each first digit so matches start on word boundaries."""
    shifts = _DIGIT_BITS * np.arange(_DIGITS, dtype=np.int32)
    digits = (word_ids[:, None] >> shifts).astype(np.uint8) & 2**_DIGIT_BITS - 1
    digits[:, 0] |= 2**_DIGIT_BITS
    return digits.tobytes().decode("latin-1")
