"""Pack token streams into windows of near-equal length using Karmarkar-Karp differencing.

Documents are hash-partitioned by id and text into pools of a few hundred windows. This takes one
shuffle, mixes the sources and does not depend on the input partitioning. Each pool is tokenized and
packed independently.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm import arrays, vocabulary
from riskflow.llm.bpe import ENCODE_BYTES
from riskflow.llm.documents import doc_id
from riskflow.llm.tasks import grouped, map_batches, slice_batches, rebatch_by_group
from riskflow.llm.words import text_or_empty

CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
ID_TYPE = np.dtype("<u4")
# Per-row overhead added to the text size, which limits the row count in a pool of tiny documents.
_BYTES_PER_ROW = 64
_POOLS_PER_TASK = 8
_SEQUENCES_PER_POOL = 2**32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    ``end_id`` is appended to every document, and each pool holds about ``pool_bytes`` of text.
    Documents are split only at multiples of ``capacity``, unless that leaves more than the
    ``max_padding`` fraction of a pool's window space unused (beyond the last, partial window).
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    max_padding: float = 0.01
    pool_bytes: int = 5 * 2**20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "capacity and pool_bytes must be positive, max_padding in [0, 1)"
            )


def pack(
    documents: DataFrame,
    tokenizer: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its position in a sequence.

    ``start`` is the chunk's token offset in the document, ``doc_tokens`` is the document's token
    count including the end token, and ``offset`` is the chunk's token offset in the sequence.
    ``ids`` holds the chunk's token ids as little-endian unsigned 32-bit integers. Sequence ids are
    unique but not consecutive.

    Every token belongs to exactly one chunk. Null or empty text produces only the end token, and
    rows with a null or duplicate ``doc_id`` are packed like any other. Chunks of equal length are
    placed in ``doc_id`` order. Other columns are ignored.
    """
    broadcast_vocab = vocabulary.shared(documents.sparkSession, tokenizer)
    df = documents.select(doc_id(), text_or_empty().alias("text"))
    total_bytes = df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    num_pools = math.ceil(total_bytes / settings.pool_bytes)
    # Include the text in the hash to distribute null ids and break ties between duplicate ids.
    df = df.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("draw"))
    df = df.withColumn("pool", F.pmod("draw", F.lit(num_pools)))
    pooled_df = grouped(df, ["pool"], num_pools / _POOLS_PER_TASK, "doc_id", "draw")

    def pack_pools(batches):
        for pool in rebatch_by_group(batches, ["pool"], 1):
            next_id = pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
            # Identical rows all hash to the same pool, so a skewed pool may need several batches.
            for batch in slice_batches([pool], "text", 2 * settings.pool_bytes):
                ids, doc_tokens = _token_streams(
                    broadcast_vocab.value, batch, settings.end_id
                )
                doc_idx, start, length, window, offset = plan_packing(
                    doc_tokens, settings
                )
                byte_offsets = ID_TYPE.itemsize * arrays.lengths_to_offsets(length)
                yield {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": next_id + window,
                    "offset": offset,
                    "ids": arrays.build_binary_array(ids.view(np.uint8), byte_offsets),
                }
                next_id += int(window.max()) + 1

    return map_batches(
        pooled_df.withColumn("text", F.make_valid_utf8("text")),
        pack_pools,
        CHUNK_SCHEMA,
    )


def build_sequences(
    chunks_df: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Concatenate chunks into sequences, returning ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` uses the same encoding as the chunks. Each sequence is padded to the capacity unless its
    length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    # Cast to string only to concatenate the bytes; Spark does not alter the content.
    content = F.array_join(
        F.transform(sorted_chunks, lambda chunk: chunk["ids"].cast("string")), ""
    )
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), content.cast("binary").alias("ids")
    )
    padded_bytes = ID_TYPE.itemsize * padded_length(
        F.col("n_tokens"), settings.capacity
    )
    padding = F.lit(np.array(settings.pad_id, ID_TYPE).tobytes())
    return sequences_df.withColumn(
        "ids", F.rpad("ids", padded_bytes.cast("int"), padding)
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def plan_packing(
    doc_tokens: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, ...]:
    """Return each chunk's document index, start, length, window and offset, in document order."""
    capacity = settings.capacity
    max_windows = math.ceil(doc_tokens.sum() / (capacity * (1 - settings.max_padding)))
    max_length = capacity
    while True:
        doc_idx, start, length = _split_documents(doc_tokens, capacity, max_length)
        full = np.flatnonzero(length == capacity)
        partial = np.flatnonzero(length < capacity)
        windows = fit_windows(
            length[partial].tolist(), capacity, max_windows - len(full)
        )
        if windows is not None:
            break
        max_length = (max_length + 1) // 2
    window, offset = np.zeros((2, len(length)), np.int64)
    window[full] = np.arange(len(full))
    for window_idx, members in enumerate(windows, len(full)):
        chunks = partial[sorted(members)]
        window[chunks], offset[chunks] = (
            window_idx,
            arrays.lengths_to_offsets(length[chunks])[:-1],
        )
    return doc_idx, start, length, window, offset


def fit_windows(
    lengths: Sequence[int], capacity: int, most: int
) -> list[list[int]] | None:
    """Balance chunks across windows, adding windows until none overflows.

    Return ``None`` if the window count would exceed ``most``.
    """
    if not lengths:
        return []
    num_windows = math.ceil(sum(lengths) / capacity)
    while num_windows <= most:
        windows = partition_by_differencing(lengths, num_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if overflow == 0:
            return [members for _, members in windows]
        num_windows += math.ceil(overflow / capacity)
    return None


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition chunks into at most ``num_windows`` windows, returning each one's load and chunks.

    Uses the multiway largest differencing method. Each chunk starts as its own partition. The two
    most imbalanced partitions are merged, pairing the fullest window of one with the emptiest of
    the other, until one remains. A partition lists only its non-empty windows, by descending load.
    """
    partitions = [
        (-length, chunk, [(length, [chunk])]) for chunk, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, merged), (_, _, other) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        num_pairs = max(0, len(merged) + len(other) - num_windows)
        left_windows = [merged.pop() for _ in range(num_pairs)]
        right_windows = [other.pop() for _ in range(num_pairs)]
        merged += other
        merged += [
            (a + b, left + right)
            for (a, left), (b, right) in zip(left_windows, reversed(right_windows))
        ]
        merged.sort(key=itemgetter(0), reverse=True)
        imbalance = merged[0][0] - (merged[-1][0] if len(merged) == num_windows else 0)
        heapq.heappush(partitions, (-imbalance, tiebreaker, merged))
    return partitions[0][2]


def _split_documents(
    doc_tokens: np.ndarray, capacity: int, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split each document into full windows, then the remainder into chunks up to ``max_length``."""
    num_full, remainder = np.divmod(doc_tokens, capacity)
    counts = num_full + (remainder + max_length - 1) // max_length
    doc_idx = arrays.segment_ids(counts)
    chunk_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
    num_full = num_full[doc_idx]
    start = (
        np.minimum(chunk_idx, num_full) * capacity
        + np.maximum(chunk_idx - num_full, 0) * max_length
    )
    length = np.minimum(
        np.where(chunk_idx < num_full, capacity, max_length),
        doc_tokens[doc_idx] - start,
    )
    return doc_idx, start, length


def _token_streams(
    vocab: vocabulary.Vocabulary, rows, end_id: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated token ids, with ``end_id`` after each row, and the count per row."""
    streams, counts = [], []
    for batch in slice_batches([rows], "text", ENCODE_BYTES):
        ids, offsets = vocab.encode(batch["text"])
        streams.append(np.insert(ids.astype(ID_TYPE), offsets[1:], end_id))
        counts.append(np.diff(offsets) + 1)
    return np.concatenate(streams), np.concatenate(counts)
