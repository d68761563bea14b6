"""Split texts into the pre-tokens that BPE merges are applied to.

The rules come from a ``tokenizer.json``. Its normalizer and pre-tokenizer, as run by the
``tokenizers`` library, remain the source of truth for Unicode handling: their results are cached
per character, and they are called on whole words that contain context-dependent characters.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskflow.llm import arrays
from riskflow.llm.words import split_words

# Settings under which whitespace only separates words: normalizers that act on a single character
# and its combining marks, and the pattern for contractions, letter runs, digits and symbol runs.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Prefix that marks a pre-token as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _CONTEXTUAL = range(5)
_HANGUL_JAMO = range(0x1100, 0x1200)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the code points of a byte-level vocabulary back to bytes.

    Printable bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


_UNICODE_TO_BYTE = _build_unicode_to_byte_map()


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class PreTokens(NamedTuple):
    """Two-level dictionary encoding: texts to chunks, and distinct chunks to pre-tokens."""

    distinct: pa.Array
    in_chunks: np.ndarray
    chunk_offsets: np.ndarray
    chunks: np.ndarray
    text_offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text, given one value per distinct pre-token."""
        per_chunk = arrays.segment_sums(values[self.in_chunks], self.chunk_offsets)
        return arrays.segment_sums(per_chunk[self.chunks], self.text_offsets)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct pre-token across all texts."""
        lengths = np.diff(self.chunk_offsets)
        weights = np.repeat(np.bincount(self.chunks, minlength=len(lengths)), lengths)
        return np.bincount(self.in_chunks, weights, len(self.distinct)).astype(np.int64)

    def expand(
        self, items: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the sequences for each text, given one sequence per distinct pre-token."""
        levels = (self.in_chunks, self.chunk_offsets), (self.chunks, self.text_offsets)
        for indices, bounds in levels:
            lengths = np.diff(offsets)[indices]
            items = items[arrays.concat_ranges(offsets[indices], lengths)]
            offsets = arrays.lengths_to_offsets(lengths)[bounds]
        return items, offsets


class PreTokenizer:
    """Pre-tokenize batches of texts, processing each distinct word once per batch."""

    def __init__(self, config: Mapping[str, Any]) -> None:
        overrides = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps({**config, **overrides}))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = [token["content"] for token in config["added_tokens"]]
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")
        self._by_word = _separates_words(config) and not re.search(
            r"\s", "".join(special_tokens)
        )
        self._kind = np.zeros(sys.maxunicode + 1, np.uint8)
        self._folded = np.zeros(sys.maxunicode + 1, "<u4")
        self._kind[[ord(text[0]) for text in ["'", *special_tokens]]] = _CONTEXTUAL

    def split(self, texts: pa.Array) -> PreTokens:
        """Split valid UTF-8 texts into pre-tokens. Null text produces no pre-tokens."""
        if self._by_word:
            words = split_words(texts)
            (chunks, distinct), text_offsets = words.coded(), words.offsets
            pretokens, chunk_ids, fallback_ids = self._split_by_table(distinct)
        else:
            distinct = arrays.build_binary_array(*arrays.unpack_binary_array(texts))
            chunks = np.arange(len(texts))
            text_offsets = np.arange(len(texts) + 1)
            pretokens, chunk_ids, fallback_ids = distinct[:0], chunks[:0], chunks
        fallback_splits = [
            self._split_by_library(text.decode())
            for text in distinct.take(fallback_ids).to_pylist()
        ]
        fallback_pretokens, fallback_offsets = arrays.unpack_list_array(
            pa.array(fallback_splits, pa.list_(pa.binary()))
        )
        chunk_ids = np.concatenate(
            [chunk_ids, np.repeat(fallback_ids, np.diff(fallback_offsets))]
        )
        encoded = pa.concat_arrays([pretokens, fallback_pretokens]).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy()[np.argsort(chunk_ids, kind="stable")],
            arrays.lengths_to_offsets(np.bincount(chunk_ids, minlength=len(distinct))),
            chunks,
            text_offsets,
        )

    def _split_by_library(self, text: str) -> list[bytes]:
        pretokens = []
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                pretokens.append(SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                pretokens += [
                    spelled_bytes(token)
                    for token, _ in self._split(self._normalize(part))
                ]
        return pretokens

    def _split_by_table(
        self, words: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return pre-tokens, their word indices, and the words that need the library fallback."""
        data, offsets = arrays.unpack_binary_array(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        word_idx = arrays.segment_ids(
            arrays.segment_sums((data & 0xC0) != 0x80, offsets)
        )
        for code_point in np.unique(
            code_points[self._kind[code_points] == _UNSEEN]
        ).tolist():
            self._kind[code_point], self._folded[code_point] = self._probe(
                chr(code_point)
            )
        char_class = self._kind[code_points]
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[word_idx[char_class == _CONTEXTUAL]] = True
        use_table = ~needs_fallback[word_idx]
        code_points = code_points[use_table]
        word_idx = word_idx[use_table]
        char_class = char_class[use_table]
        is_start = arrays.changes(word_idx, char_class) | (char_class == _DIGIT)
        data = np.frombuffer(
            self._folded[code_points].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80)[is_start], len(data))
        return (
            arrays.build_binary_array(data, offsets),
            word_idx[is_start],
            np.flatnonzero(needs_fallback),
        )

    def _probe(self, character: str) -> tuple[int, int]:
        """Return a character's class and normalized code point, as determined by the library."""
        normalized = self._normalize(character)
        may_combine = unicodedata.category(character) in ("Mn", "Mc", "Cn")
        if may_combine or ord(character) in _HANGUL_JAMO or len(normalized) != 1:
            return _CONTEXTUAL, 0
        split_counts = len(self._split(normalized * 2)), len(
            self._split("a" + normalized)
        )
        char_classes = {(1, 1): _LETTER, (2, 2): _DIGIT, (1, 2): _SYMBOL}
        return char_classes.get(split_counts, _CONTEXTUAL), ord(normalized)


def get_stage_steps(stage: Mapping[str, Any] | None) -> list[Mapping[str, Any]]:
    """Return the steps of a normalizer or pre-tokenizer in a ``tokenizer.json``."""
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _separates_words(config: Mapping[str, Any]) -> bool:
    match get_stage_steps(config["pre_tokenizer"]):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            return all(
                step in _LOCAL_NORMALIZERS
                for step in get_stage_steps(config["normalizer"])
            )
    return False
