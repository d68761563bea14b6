"""Count tokens with a two-tier map-side lookup, without shuffling pre-tokens.

The first tier is a compact broadcast hash table of token counts for frequent pre-tokens. The
second is a bounded cache in each Python worker, which encodes any pre-token that misses both. The
tiers are only an optimization: counts are exact regardless of their contents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskflow.llm import arrays, vocabulary
from riskflow.llm.bpe import ENCODE_BYTES
from riskflow.llm.documents import unicode_texts
from riskflow.llm.tasks import map_batches, slice_batches
from riskflow.llm.vocabulary import Vocabulary
from riskflow.settings import SEED

TABLE_ENTRIES = 2**17
CACHE_ENTRIES = 2**18
SAMPLE_DOCUMENTS = 10_000
_SAMPLE_TASKS = 4
_KEY_BYTES = 15
_MAX_CACHED_LENGTH = 64


def count_tokens(
    documents: DataFrame,
    tokenizer: str | None = None,
    table_entries: int = TABLE_ENTRIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row.

    The broadcast table holds the ``table_entries`` most frequent pre-tokens in a random sample of
    about ``sample_documents`` rows. Null and empty texts count as 0. Null and duplicate ids are
    passed through unchanged, and other columns are ignored.
    """
    spark = documents.sparkSession
    compiled = vocabulary.shared(spark, tokenizer)
    top_pre_tokens = frequent_pre_tokens(
        documents, tokenizer, table_entries, sample_documents
    )
    table = spark.sparkContext.broadcast(
        LengthTable.build(top_pre_tokens, compiled.value)
    )

    def count_batch_tokens(batches):
        cache = _get_worker_cache(compiled.value, cache_entries)
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            pre_tokens = compiled.value.pre_tokenizer.split(batch["text"])
            lengths = table.value.lengths(pre_tokens.distinct)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = cache.lengths(pre_tokens.distinct.take(misses))
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]),
                "n_tokens": pre_tokens.totals(lengths),
            }

    return map_batches(
        unicode_texts(documents),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def frequent_pre_tokens(
    documents: DataFrame, tokenizer: str | None, entries: int, sample_documents: int
) -> pa.Array:
    """Return up to ``entries`` frequent short pre-tokens from a sample of the documents.

    Partial counts from a fixed number of tasks are merged on the driver.
    """
    compiled = vocabulary.shared(documents.sparkSession, tokenizer)

    def count_pre_tokens(batches):
        frequencies: Counter[bytes] = Counter()
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            pre_tokens = compiled.value.pre_tokenizer.split(batch["text"])
            fits_key = pc.binary_length(pre_tokens.distinct).to_numpy() <= _KEY_BYTES
            counts = pre_tokens.frequencies()[fits_key].tolist()
            frequencies.update(
                dict(zip(pre_tokens.distinct.filter(fits_key).to_pylist(), counts))
            )
            if len(frequencies) > 2 * entries:
                frequencies = Counter(dict(frequencies.most_common(entries)))
        top_counts = dict(frequencies.most_common(entries))
        yield {"pre_token": list(top_counts), "seen": list(top_counts.values())}

    fraction = min(1.0, sample_documents / max(1, documents.count()))
    sample = unicode_texts(documents.sample(fraction, SEED)).repartition(_SAMPLE_TASKS)
    partial_counts = map_batches(
        sample, count_pre_tokens, "pre_token binary, seen long"
    ).toArrow()
    totals = partial_counts.group_by("pre_token").aggregate([("seen", "sum")])
    return totals.sort_by([("seen_sum", "descending")])["pre_token"][
        :entries
    ].combine_chunks()


@dataclass(frozen=True)
class LengthTable:
    """Open-addressing hash table of token counts, keyed by raw pre-token bytes (17 bytes/slot)."""

    low: np.ndarray
    high: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, pre_tokens: pa.Array, compiled: Vocabulary) -> LengthTable:
        size = 2 << len(pre_tokens).bit_length()
        table = cls(
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint8),
        )
        counts = np.diff(compiled.encode_pre_tokens(pre_tokens)[1])
        pending, low, high, slots = table._keys(pre_tokens)
        while len(pending):
            unique_slots, first_idx = np.unique(slots[pending], return_index=True)
            to_insert = pending[first_idx[table.values[unique_slots] == 0]]
            free_slots = slots[to_insert]
            table.low[free_slots], table.high[free_slots] = (
                low[to_insert],
                high[to_insert],
            )
            table.values[free_slots] = counts[to_insert]
            pending = np.setdiff1d(pending, to_insert, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % size
        return table

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        counts = np.zeros(len(pre_tokens), np.int64)
        pending, low, high, initial_slots = self._keys(pre_tokens)
        slots = initial_slots[pending]
        while len(pending):
            is_hit = (self.low[slots] == low[pending]) & (
                self.high[slots] == high[pending]
            )
            counts[pending[is_hit]] = self.values[slots[is_hit]]
            is_collision = ~is_hit & (self.values[slots] != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.values)
        return counts

    def _keys(self, pre_tokens: pa.Array) -> tuple[np.ndarray, ...]:
        """Return indices of pre-tokens that fit in a key, plus all key halves and initial slots."""
        data, offsets = arrays.unpack_binary_array(pre_tokens)
        lengths = np.diff(offsets)
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        keys = np.lib.stride_tricks.sliding_window_view(padded, 16)[offsets[:-1]]
        keys *= np.arange(16) < lengths[:, None]
        keys[:, _KEY_BYTES] = lengths
        low, high = keys.view(np.uint64).T
        slots = (arrays.mixed(low, high) >> 32).astype(np.int64) % len(self.values)
        return np.flatnonzero(lengths <= _KEY_BYTES), low, high, slots


class LengthCache:
    """Cache of token counts for less frequent pre-tokens. Evicts the oldest half when full."""

    def __init__(self, compiled: Vocabulary, entries: int) -> None:
        self._compiled = compiled
        self._entries = entries
        self._known: dict[bytes, int] = {}

    def __len__(self) -> int:
        return len(self._known)

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        keys = pre_tokens.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self._known.get, keys, repeat(0)), np.int64, len(keys))
        misses = np.flatnonzero(counts == 0)
        uncached = pre_tokens.take(misses)
        counts[misses] = np.diff(self._compiled.encode_pre_tokens(uncached)[1])
        cacheable = misses[pc.binary_length(uncached).to_numpy() <= _MAX_CACHED_LENGTH]
        self._known.update(zip(keys[cacheable], counts[cacheable].tolist()))
        if len(self) > self._entries:
            self._known = dict(
                islice(self._known.items(), len(self) - self._entries // 2, None)
            )
        return counts


@lru_cache(maxsize=1)
def _get_worker_cache(compiled: Vocabulary, entries: int) -> LengthCache:
    """Return this Python worker's cache, which persists across tasks because workers are reused."""
    return LengthCache(compiled, entries)
