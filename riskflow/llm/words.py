"""Split text into words on ASCII whitespace: space, tab, LF, vertical tab, form feed and CR."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


class Words(NamedTuple):
    """The words of a batch of texts, flattened into one array.

    The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``. ``starts`` and ``stops`` are byte
    offsets into the concatenated texts.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array) -> Words:
    """Split string or binary texts into words. Null texts produce no words."""
    data, offsets = unpack_binary_array(texts)
    is_word_byte = (data != 32) & (data - 9 > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = build_binary_array(data[is_word_byte], lengths_to_offsets(stops - starts))
    return Words(values, np.searchsorted(starts, offsets), starts, stops)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
