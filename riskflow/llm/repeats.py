"""Co-locate all occurrences of each duplicate window in a corpus so a matcher can verify them.

A window is a fixed number of consecutive units (bytes or words) in one document.

1. Each window is keyed by its *anchor* (minimizer), the smallest hash among its shorter n-grams.
   Adjacent windows usually share an anchor, and equal windows always do. Only anchors are shuffled.
2. A window with a unique anchor cannot be a duplicate. The rest are partitioned by the anchor's
   *leader*, the text block where the anchor first occurs. Windows of a copied passage share a
   leader, so they are merged into one *segment* and the text is shuffled roughly once.
3. Each task runs the matcher's exact comparison on the segments of a subset of leaders.

Skewed leaders are salted across several tasks, with the leader's own segments replicated to each.
Windows left unmatched in those tasks are retried with the full window hash as their anchor, so that
each candidate equals a window in its leader. Retried windows include their text to avoid rescanning
the corpus. Hashes are used only for partitioning; duplicates are confirmed by comparing content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm import arrays
from riskflow.llm.documents import doc_id, texts
from riskflow.llm.tasks import (
    Columns,
    grouped,
    map_batches,
    numbers,
    slice_batches,
    store_and_clean_shuffle,
    rebatch_by_group,
)
from riskflow.llm.words import text_or_empty
from riskflow.operators.joins import lookup, lookup_summary
from riskflow.settings import SEED
from riskflow.sources.scratch import materialize, store

SPANS = "array<struct<start: long, length: long>>"

_ANCHORS = (
    "anchor long, doc_id long, place long, start int, windows int, sightings byte"
)
_STRETCHES = "leader long, leads boolean, doc_id long, place long, content binary"
_VERDICTS = "doc_id long, place long, windows int, text binary"
# ``place`` is a unit's offset plus a multiple of this value that distinguishes texts sharing an id.
_PLACES_PER_TEXT = 2**32
_UNITS_AT_ONCE = 2**16
_BATCHES_PER_TASK = 8
_HOT_FROM_DRAWS = 10


class Units(NamedTuple):
    """A flattened batch of texts, where text ``i`` spans units ``offsets[i]:offsets[i + 1]``.

    Equal units have equal ``symbols``. Unit ``j`` is ``data[starts[j]:stops[j]]``, or byte ``j``
    if ``starts`` and ``stops`` are ``None``.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None

    def cut(self, unit_starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the bytes spanned by each range of units."""
        starts, stops = unit_starts, unit_starts + lengths
        if self.starts is not None:
            starts, stops = self.starts[starts], self.stops[stops - 1]
        data = memoryview(self.data)
        parts = [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return arrays.build_binary_array(
            b"".join(parts), arrays.lengths_to_offsets(stops - starts)
        )


class Matcher(Protocol):
    """Interface for splitting text into units and detecting duplicate windows across segments."""

    window: int
    anchor_width: int
    within_documents: bool

    def units(self, texts: pa.Array) -> Units: ...

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a 64-bit hash per unit, the text offsets, and the units covered by each hash."""

    def repeated(
        self, units: Units, doc_ids: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return a mask of duplicate window starts. Segments must be in corpus order."""


@dataclass(frozen=True)
class PartitionSettings:
    """Limits on the work done per task. They never affect the result.

    Attributes:
        block_units: leader block length, and the maximum number of windows per segment.
        batch_bytes: amount of text passed to the matcher per batch.
        leader_bytes: text size above which a leader is salted.
        leader_stretches: segment count above which a leader is salted, since even short segments
            have a fixed overhead.
        anchor_runs: approximate run count at which an anchor is treated as a hot key and uses
            partial aggregation.
    """

    block_units: int = 1024
    batch_bytes: int = 2**20
    leader_bytes: int = 2**19
    leader_stretches: int = 256
    anchor_runs: int = 10_000


def with_repeats(
    documents: DataFrame,
    matcher: Matcher,
    settings: PartitionSettings,
    *passthrough_cols: Column,
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``passthrough_cols`` and ``repeats`` for every row.

    ``repeats`` is the input to ``removal_mask``. Rows with a null id are excluded from matching.
    Rows with the same id and text count as one document; different texts that share an id are
    ordered by their hash.
    """
    passages = (
        texts(documents).filter("doc_id IS NOT NULL").withColumn("place", _origin())
    )
    block_size, results = settings.block_units, []
    for attempt in count():
        width = matcher.window if attempt else matcher.anchor_width
        anchors = _compute_anchors(passages, matcher, width, attempt, block_size)
        if attempt == 0:
            # For full texts ``start`` follows from ``place``; drop it to shrink the largest shuffle.
            anchors = anchors.drop("start")
        candidates = _find_candidate_runs(materialize(anchors), matcher, settings)
        segments = store_and_clean_shuffle(
            _extract_segments(passages, candidates, matcher, block_size)
        ).rows
        results.append(
            store_and_clean_shuffle(_match_segments(segments, matcher, settings)).rows
        )
        passages = results[-1].filter("text IS NOT NULL").drop("windows")
        if passages.isEmpty():
            break

    spans = _collect_per_text(
        reduce(DataFrame.union, results).filter("text IS NULL"), "repeats", "windows"
    )
    rows = documents.select(doc_id(), F.col("text").cast("string"), *passthrough_cols)
    return _join_per_text(rows.withColumn("place", _origin()), spans, "left").drop(
        "place"
    )


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``width`` units fits within its text."""
    starts = offsets[:-1]
    return arrays.coverage_mask(
        offsets[-1], starts, np.maximum(starts, offsets[1:] - width + 1)
    )


def removal_mask(
    repeats: pa.Array, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the units covered by each text's ``repeats``."""
    spans, span_offsets = arrays.unpack_list_array(repeats)
    starts = (
        offsets[arrays.segment_ids(np.diff(span_offsets))]
        + spans.field("start").to_numpy()
    )
    stops = starts + spans.field("windows").to_numpy() + window_size - 1
    return arrays.coverage_mask(offsets[-1], starts, stops)


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the ``start`` and ``length`` of each maximal run of true values, grouped by text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:])
    span_offsets = np.searchsorted(starts, offsets)
    fields = (
        starts - offsets[arrays.segment_ids(np.diff(span_offsets))],
        ends + 1 - starts,
    )
    return arrays.build_list_array(
        pa.StructArray.from_arrays(fields, ["start", "length"]), span_offsets
    )


def total_length(spans_col: str) -> Column:
    """Sum the span lengths in each row of a ``SPANS`` column."""
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )


def _origin() -> Column:
    return F.crc32(text_or_empty().cast("binary")) % 2**31 * _PLACES_PER_TEXT


def _collect_per_text(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Collect each text's rows into a set, whose size is bounded by the text's unit count.

    If a ``start`` column is present, it gives each row's offset within the passage it belongs to.
    """
    start = (
        F.col("start") if "start" in rows.columns else F.col("place") % _PLACES_PER_TEXT
    )
    entries = F.collect_set(F.struct(start.cast("int").alias("start"), *fields))
    origin = (F.col("place") - start).alias("origin")
    aggregated = rows.groupBy("doc_id", origin).agg(entries.alias(name))
    return aggregated.withColumnRenamed("origin", "place")


def _join_per_text(rows: DataFrame, per_text: DataFrame, how: str) -> DataFrame:
    """Join per-text data with a shuffle hash join to avoid sorting text. AQE splits skewed keys."""
    stored = store_and_clean_shuffle(per_text).rows
    return rows.join(stored.hint("shuffle_hash"), ["doc_id", "place"], how)


def _compute_anchors(
    passages: DataFrame, matcher: Matcher, width: int, seed: int, block_size: int
) -> DataFrame:
    """Return one row per run of windows that start in the same block and share an anchor.

    An anchor's ``sightings`` sum to more than 1 if it occurs more than once.
    """
    window_size = matcher.window
    ngrams_per_window = matcher.window - width + 1

    def find_anchors(batches):
        for batch in slice_batches(batches, "text"):
            hashes, offsets, hash_width = matcher.hashes(batch["text"])
            places = numbers(batch, "place")
            is_window_start = window_start_mask(offsets, window_size)
            is_block_start = _block_start_mask(offsets, places, block_size)
            runs = []
            for chunk_start in range(0, len(hashes) - window_size + 1, _UNITS_AT_ONCE):
                chunk = slice(
                    chunk_start,
                    min(chunk_start + _UNITS_AT_ONCE, len(hashes) - window_size + 1),
                )
                ngrams = (
                    hashes[chunk_start : chunk.stop + window_size - hash_width]
                    + np.uint64(seed)
                ) * arrays.MIX_MULTIPLIER
                ngrams = arrays.reduce_sliding_windows(
                    ngrams, width, arrays.mixed, hash_width
                ).view(np.int64)
                run_starts, *run_fields = _anchor_runs(
                    ngrams,
                    ngrams_per_window,
                    is_window_start[chunk],
                    is_block_start[chunk],
                )
                runs.append([run_starts + chunk_start, *run_fields])
            if runs:
                run_starts, window_counts, anchor, occurrences = np.concatenate(
                    runs, axis=1
                )
                text_idx = np.searchsorted(offsets, run_starts, "right") - 1
                start = run_starts - offsets[text_idx]
                yield {
                    "anchor": anchor,
                    "doc_id": batch["doc_id"].take(text_idx),
                    "place": places[text_idx] + start,
                    "start": start,
                    "windows": window_counts,
                    "sightings": occurrences,
                }

    return map_batches(
        passages.select("doc_id", "place", "text"), find_anchors, _ANCHORS
    )


def _block_start_mask(
    offsets: np.ndarray, places: np.ndarray, block_size: int
) -> np.ndarray:
    """Return a mask of the units that start a block, for texts beginning at ``places``."""
    first_block_offsets = -places % block_size
    block_counts = (
        np.diff(offsets) - first_block_offsets + block_size - 1
    ) // block_size
    steps = block_size * arrays.concat_ranges(np.zeros_like(block_counts), block_counts)
    mask = np.zeros(offsets[-1], bool)
    mask[np.repeat(offsets[:-1] + first_block_offsets, block_counts) + steps] = True
    return mask


def _anchor_runs(
    ngrams: np.ndarray,
    choices: int,
    is_window_start: np.ndarray,
    is_block_start: np.ndarray,
) -> np.ndarray:
    """Return the start, window count, anchor and occurrence count (``sightings``) of each run.

    ``choices`` is the number of n-grams per window.
    """
    anchor = arrays.reduce_sliding_windows(ngrams, choices, np.minimum)
    is_new = arrays.changes(anchor, is_window_start)
    starts = np.flatnonzero(is_new | is_block_start)
    # In periodic text, an anchor can recur within a single run.
    padded = np.pad(anchor, choices - 1, "edge")
    minimizers = ngrams[
        ngrams == arrays.reduce_sliding_windows(padded, choices, np.maximum)
    ]
    is_periodic = np.isin(anchor[starts], minimizers[~arrays.changes(minimizers)])
    occurrences = is_new[starts] + 2 * is_periodic
    runs = np.stack(
        [starts, np.diff(starts, append=len(anchor)), anchor[starts], occurrences]
    )
    return runs[:, is_window_start[starts]]


def _find_candidate_runs(
    anchors: DataFrame, matcher: Matcher, settings: PartitionSettings
) -> DataFrame:
    """Return the runs that may contain duplicate windows, each with its ``leader``.

    Most anchors are handled by a window function in a single shuffle. Hot anchors are detected by
    sampling, then aggregated separately and joined back to avoid skew.
    """
    block_key = F.struct(
        "doc_id", F.expr(f"place DIV {settings.block_units:d}").alias("block")
    )
    if matcher.within_documents:
        aggs, is_repeated = {
            "first": F.min(block_key),
            "total": F.sum("sightings"),
        }, "total > 1"
    else:
        aggs, is_repeated = {
            "first": F.min(block_key),
            "last": F.max("doc_id"),
        }, "first.doc_id < last"
    sample = anchors.sample(min(1.0, _HOT_FROM_DRAWS / settings.anchor_runs), SEED)
    hot_keys = store(
        sample.groupBy("anchor").count().filter(F.col("count") >= _HOT_FROM_DRAWS)
    )
    window_aggs = {
        name: agg.over(Window.partitionBy("anchor")) for name, agg in aggs.items()
    }
    annotated = lookup(anchors, hot_keys.rows, ["anchor"], "left_anti").withColumns(
        window_aggs
    )
    if hot_keys.row_count:
        hot_runs = materialize(lookup(anchors, hot_keys.rows, ["anchor"], "left_semi"))
        summary = hot_runs.groupBy("anchor").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        annotated = annotated.unionByName(lookup_summary(hot_runs, summary, ["anchor"]))
    leader = F.xxhash64("first").alias("leader")
    leads = (block_key == F.col("first")).alias("leads")
    return (
        annotated.filter(is_repeated)
        .select(*anchors.columns, leader, leads)
        .drop("anchor", "sightings")
    )


def _extract_segments(
    passages: DataFrame, candidates: DataFrame, matcher: Matcher, block_size: int
) -> DataFrame:
    """Merge adjacent runs with the same leader into segments and extract their text."""

    def slice_segments(batches):
        for batch in slice_batches(batches, "text"):
            runs, run_offsets = arrays.unpack_list_array(batch["runs"])
            text_idx = arrays.segment_ids(np.diff(run_offsets))
            order = np.lexsort([runs.field("start").to_numpy(), text_idx])
            start, window_counts, leader, leads = (
                c.to_numpy(False)[order] for c in runs.flatten()
            )
            gaps = start - arrays.lengths_to_offsets(window_counts)[:-1]
            place = numbers(batch, "place")[text_idx] + start
            first_runs = np.flatnonzero(
                arrays.changes(text_idx, leader, gaps, place // block_size)
            )
            lengths = np.add.reduceat(window_counts, first_runs) + matcher.window - 1
            text_idx = text_idx[first_runs]
            start = start[first_runs]
            units = matcher.units(batch["text"])
            yield {
                "leader": leader[first_runs],
                "leads": leads[first_runs],
                "doc_id": batch["doc_id"].take(text_idx),
                "place": place[first_runs],
                "content": units.cut(units.offsets[text_idx] + start, lengths),
            }

    runs = _collect_per_text(candidates, "runs", "windows", "leader", "leads")
    unique_passages = passages.dropDuplicates(["doc_id", "place"])
    return map_batches(
        _join_per_text(unique_passages, runs, "inner"), slice_segments, _STRETCHES
    )


def _match_segments(
    segments: DataFrame, matcher: Matcher, settings: PartitionSettings
) -> DataFrame:
    """Return runs of duplicate windows (null ``text``) and runs to retry (with their ``text``)."""
    sized = segments.withColumn("size", F.length("content"))
    size_sum = F.sum("size")
    load_factor = F.greatest(
        size_sum / settings.leader_bytes, F.count("*") / settings.leader_stretches
    )
    leader_stats = materialize(
        sized.groupBy("leader").agg(
            size_sum.alias("load"), F.ceil(load_factor).alias("salts")
        )
    )
    skewed_leaders = leader_stats.filter("salts > 1").drop("load")
    num_salts = F.coalesce("salts", F.lit(1))
    hash_salt = F.array(F.pmod(F.xxhash64("doc_id", "place"), num_salts))
    salt_values = F.when(F.col("leads"), F.sequence(F.lit(0), num_salts - 1)).otherwise(
        hash_salt
    )
    salted = lookup_summary(sized, skewed_leaders, ["leader"]).select(
        *sized.columns,
        (num_salts > 1).alias("partial"),
        F.explode(salt_values).alias("salt"),
    )

    def match_partition(batches):
        for batch in rebatch_by_group(
            batches, ["leader", "salt"], settings.batch_bytes, "size"
        ):
            yield from _match_batch(batch, matcher)

    total_bytes = leader_stats.agg(F.sum("load")).first()[0] or 0
    num_tasks = total_bytes / (_BATCHES_PER_TASK * PartitionSettings.batch_bytes)
    return map_batches(
        grouped(salted, ["leader", "salt"], num_tasks), match_partition, _VERDICTS
    )


def _match_batch(batch: pa.RecordBatch, matcher: Matcher) -> Iterator[Columns]:
    doc_ids = numbers(batch, "doc_id")
    places = numbers(batch, "place")
    order = np.lexsort([places, doc_ids])
    # Deduplicate: a batch may hold several salts of one leader, each with a copy of its segments.
    batch = batch.take(order[arrays.changes(doc_ids[order], places[order])])
    units = matcher.units(batch["content"])
    leads = numbers(batch, "leads")
    is_repeated = matcher.repeated(units, numbers(batch, "doc_id"), leads)
    needs_retry = np.repeat(numbers(batch, "partial") & ~leads, np.diff(units.offsets))
    needs_retry &= window_start_mask(units.offsets, matcher.window) & ~is_repeated
    for mask in (is_repeated, needs_retry):
        starts, window_counts = arrays.runs(mask)
        segment_idx = np.searchsorted(units.offsets, starts, "right") - 1
        lengths = window_counts + matcher.window - 1
        yield {
            "doc_id": batch["doc_id"].take(segment_idx),
            "place": numbers(batch, "place")[segment_idx]
            + starts
            - units.offsets[segment_idx],
            "windows": window_counts,
            "text": (
                units.cut(starts, lengths)
                if mask is needs_retry
                else pa.nulls(len(starts))
            ),
        }
