"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Mark which of ``size`` positions fall in any of the half-open ranges, which may overlap."""
    order = np.argsort(starts, kind="stable")
    max_stops = np.maximum.accumulate(np.concatenate([[0], stops[order]]))
    boundaries = np.column_stack(
        [np.maximum(starts[order], max_stops[:-1]), max_stops[1:]]
    ).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def pairs_within_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j`` whose elements belong to the same segment."""
    indices = np.arange(lengths.sum())
    num_following = np.repeat(np.cumsum(lengths), lengths) - indices - 1
    return np.repeat(indices, num_following), concat_ranges(indices + 1, num_following)


def component_minima(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each one's connected component.

    Nodes that are themselves the minimum of their component are omitted.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    src, dst = endpoints.reshape(2, -1)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    hashes = left * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    hashes += right
    hashes *= MIX_MULTIPLIER
    return hashes


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine, value_width: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by repeated doubling.

    ``combine`` must tolerate overlapping inputs. ``value_width`` is the number of positions that
    each input value already covers.
    """
    while value_width < width:
        step = min(value_width, width - value_width)
        values = combine(values[:-step], values[step:])
        value_width += step
    return values


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``unpack_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the items and offsets of an Arrow list array, treating nulls as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from items and offsets. Inverse of ``unpack_list_array``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)
