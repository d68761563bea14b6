"""Compile a byte-level BPE ``tokenizer.json`` once and broadcast it to the executors."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from riskflow.errors import MissingInputError, ModelTooLargeError
from riskflow.llm import arrays
from riskflow.llm.automaton import Label, TokenAutomaton
from riskflow.llm.pretokens import (
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    spelled_bytes,
    get_stage_steps,
)

DEFAULT_FILE = "word_bpe_49k.json"
MAX_TABLE_BYTES = 512 * 2**20

_broadcast_cache: dict[tuple[str, str], Broadcast[Vocabulary]] = {}


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Encodes and decodes Arrow batches. ``outputs`` maps each token id to its decoded bytes."""

    definition: dict[str, Any]
    automaton: TokenAutomaton
    outputs: pa.Array
    separator: bytes

    @cached_property
    def pre_tokenizer(self) -> PreTokenizer:
        return PreTokenizer(self.definition)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.automaton.encode(*arrays.unpack_binary_array(pre_tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pre_tokens = self.pre_tokenizer.split(texts)
        return pre_tokens.expand(*self.encode_pre_tokens(pre_tokens.distinct))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids, offsets = arrays.unpack_list_array(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        tokens = self.outputs.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.outputs)))
        )
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(tokens.is_valid().to_numpy(False))[
                offsets
            ]
            tokens = tokens.drop_null()
        texts = pc.binary_join(arrays.build_list_array(tokens, offsets), self.separator)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def default_path() -> str:
    """Return the path of ``DEFAULT_FILE`` in the directory given by ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def shared(spark: SparkSession, path: str | None = None) -> Broadcast[Vocabulary]:
    """Load the vocabulary from a local file and broadcast it once per application."""
    key = spark.sparkContext.applicationId, path or default_path()
    if key not in _broadcast_cache:
        vocabulary = load(key[1])
        if vocabulary.automaton.missing_arcs.nbytes > MAX_TABLE_BYTES:
            raise ModelTooLargeError(
                f"the automaton of {key[1]} is too large to broadcast"
            )
        _broadcast_cache[key] = spark.sparkContext.broadcast(vocabulary)
    return _broadcast_cache[key]


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Compile a local ``tokenizer.json``. Truncation, padding and templates are not applied."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition.pop("model")
    _require_supported(definition, model)
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    merged_ids = {token_id for _, _, token_id in merges}
    labels = {}
    for token, token_id in vocab.items():
        stem = token.removesuffix(suffix)
        if len(stem) == 1 or token_id in merged_ids:
            labels[token_id] = Label(
                spelled_bytes(stem), stem == token, token.endswith(suffix)
            )
    if sum(len(label.spelling) == 1 for label in labels.values()) != (
        512 if suffix else 256
    ):
        raise ValueError("the vocabulary must have a token for every byte")

    to_bytes, separator = (
        (spelled_bytes, b"") if definition["decoder"] else (str.encode, b" ")
    )
    outputs = {token_id: to_bytes(token) for token, token_id in vocab.items()}
    for special in definition["added_tokens"]:
        outputs[special["id"]] = special["content"].encode()
        labels[special["id"]] = Label(
            SPECIAL_TOKEN_MARKER + outputs[special["id"]], False, True
        )
    outputs_by_id = pa.array(
        [outputs.get(token_id) for token_id in range(max(outputs) + 1)], pa.binary()
    )
    return Vocabulary(
        definition, TokenAutomaton.compile(labels, merges), outputs_by_id, separator
    )


def _require_supported(definition: dict[str, Any], model: dict[str, Any]) -> None:
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [name for name in options if model.get(name)]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if [step["type"] for step in get_stage_steps(definition["pre_tokenizer"])][-1:] != [
        "ByteLevel"
    ]:
        unsupported.append("no byte-level pre-tokeniser")
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {definition['decoder']['type']} decoder")
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        definition["normalizer"]
    )
    if any(token[flag] for token in definition["added_tokens"] for flag in flags):
        unsupported.append("added tokens that depend on their context")
    if unsupported:
        raise ValueError("cannot compile a tokenizer with " + ", ".join(unsupported))
