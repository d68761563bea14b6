"""A run-length index (r-index) over a batch of byte strings.

Stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at
run boundaries, following Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text
Searching in BWT-Runs Bounded Space" (2020). Matching statistics are streamed as in Boucher et al.,
"PHONI" (2021).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskflow.llm import arrays

# End-of-string sentinel that never matches. Other symbols are byte values plus one.
_END = 0
_ALPHABET_SIZE = 257
_COMPARE_CHUNK_SIZE = 16


class RunIndex:
    """Indexes strings ``data[offsets[i]:offsets[i + 1]]``, capping match lengths at ``limit``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, limit: int) -> None:
        text = np.insert(data.astype(np.uint16) + 1, offsets[1:], _END)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self.limit = limit
        self.size = len(text)
        self.text = np.append(
            text, np.full(max(limit, _COMPARE_CHUNK_SIZE), _END, np.uint16)
        )
        self.run_start = np.flatnonzero(arrays.changes(bwt) | (bwt == _END))
        self.run_length = np.diff(self.run_start, append=len(text))
        self.run_symbol = bwt[self.run_start]
        self.first_sample = suffix_array[self.run_start]
        self.last_sample = suffix_array[self.run_start + self.run_length - 1]

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest indexed match starting at each byte of the queries.

        All query strings are scanned backwards in lockstep. Each tracks the BWT row of its best
        matching suffix and extends the match by LF mapping. On a mismatch, it jumps to the nearest
        boundary of the previous or next run of the required symbol, and uses that suffix array
        sample to compute the remaining match length.
        """
        num_runs = len(self.run_start)
        runs_by_symbol = np.argsort(self.run_symbol, kind="stable")
        run_keys = (
            self.run_symbol[runs_by_symbol].astype(np.int64) * num_runs + runs_by_symbol
        )
        lf_shift = np.empty(num_runs, np.int64)
        lf_shift[runs_by_symbol] = arrays.lengths_to_offsets(
            self.run_length[runs_by_symbol]
        )[:-1]
        lf_shift -= self.run_start
        row_to_run = np.repeat(np.arange(num_runs, dtype=np.int32), self.run_length)

        pattern = np.append(
            data.astype(np.uint16) + 1, np.full(self.limit, _ALPHABET_SIZE, np.uint16)
        )
        pattern_windows, text_windows = (
            sliding_window_view(text, self.limit) for text in (pattern, self.text)
        )
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes)
        ends = offsets[1:][longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        row, length = np.zeros((2, len(sizes)), np.int64)
        match_lengths = np.zeros(len(data), np.int32)
        for step, num_active in enumerate(active_counts.tolist(), 1):
            pos = ends[:num_active] - step
            row = row[:num_active]
            length = length[:num_active]
            symbol, run = pattern[pos], row_to_run[row]
            mismatched = np.flatnonzero(self.run_symbol[run] != symbol)
            if len(mismatched):
                target_symbol = symbol[mismatched].astype(np.int64)
                next_idx = np.searchsorted(
                    run_keys, target_symbol * num_runs + run[mismatched]
                )
                candidates = runs_by_symbol[
                    np.stack([next_idx - 1, next_idx % num_runs])
                ]
                samples = np.stack(
                    [self.last_sample[candidates[0]], self.first_sample[candidates[1]]]
                )
                lcp = np.minimum(
                    _common_prefix_lengths(
                        text_windows[samples] != pattern_windows[pos[mismatched] + 1]
                    ),
                    length[mismatched],
                )
                lcp[self.run_symbol[candidates] != target_symbol] = -1
                use_next = lcp[1] > lcp[0]
                run[mismatched] = best_run = np.where(
                    use_next, candidates[1], candidates[0]
                )
                row[mismatched] = self.run_start[best_run] + np.where(
                    use_next, 0, self.run_length[best_run] - 1
                )
                length[mismatched] = lcp.max(axis=0)
            row = row + lf_shift[run]
            match_lengths[pos] = length = np.minimum(length + 1, self.limit)
        return match_lengths

    def repeats_within(self) -> np.ndarray:
        """Return a mask of the indexed positions whose ``limit``-byte window also occurs earlier.

        Between consecutive samples, a suffix and its lexicographic predecessor advance together and
        their longest common prefix (LCP) shrinks by one per position. The samples are therefore
        enough to find all of the text's self-matches.
        """
        order = np.argsort(self.first_sample)
        samples = self.first_sample[order]
        predecessors = np.roll(self.last_sample, 1)[order]
        window_counts = self._common_prefixes(samples, predecessors) - self.limit + 1
        window_counts = np.clip(window_counts, 0, np.diff(samples, append=self.size))
        src = arrays.concat_ranges(samples, window_counts)
        dst = arrays.concat_ranges(predecessors, window_counts)
        is_repeated = np.zeros(self.size, bool)
        is_repeated[arrays.component_minima(src, dst)[0]] = True
        return is_repeated[self.text[: self.size] != _END]

    def _common_prefixes(
        self, left_pos: np.ndarray, right_pos: np.ndarray
    ) -> np.ndarray:
        chunks = sliding_window_view(self.text, _COMPARE_CHUNK_SIZE)
        lcp = np.zeros(len(left_pos), np.int64)
        active = np.arange(len(left_pos))
        while len(active):
            left = chunks[left_pos[active] + lcp[active]]
            right = chunks[right_pos[active] + lcp[active]]
            chunk_lcp = _common_prefix_lengths((left != right) | (left == _END))
            lcp[active] += chunk_lcp
            active = active[chunk_lcp == _COMPARE_CHUNK_SIZE]
        return lcp


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each ends at its ``_END``; ties are broken by position."""
    size = len(text)
    position_bits = len(text).bit_length()
    ends = np.flatnonzero(text == _END)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(size)
    prefix_length = (63 - position_bits) // 9
    padded = np.append(text, np.zeros(prefix_length, text.dtype))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys = keys << 9 | padded[step : step + size] * (suffix_lengths > step)

    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int32)
    rows = pending = np.arange(size)
    while len(rows):
        if int(keys.max()).bit_length() + position_bits <= 63:
            keys = np.sort(keys << position_bits | pending)
            pending = keys & (1 << position_bits) - 1
            keys = keys >> position_bits
        else:
            order = np.lexsort([pending, keys])
            pending, keys = pending[order], keys[order]
        is_group_start = arrays.changes(keys) | (
            suffix_lengths[pending] < prefix_length
        )
        group_starts = np.maximum.accumulate(rows * is_group_start)
        suffix_array[rows], rank[pending] = pending, group_starts
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, pending = rows[tied], pending[tied]
        keys = group_starts[tied] << position_bits | rank[pending + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(mismatches: np.ndarray) -> np.ndarray:
    """Count the leading false values in each row."""
    first_idx = mismatches.argmax(axis=-1)
    return np.where(
        (first_idx == 0) & ~mismatches[..., 0], mismatches.shape[-1], first_idx
    )
