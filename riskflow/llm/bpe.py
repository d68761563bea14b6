"""BPE encoding and decoding of whole documents using a tokenization automaton.

Both are map-only. ``tokenizer`` is the path of a local ``tokenizer.json``; the results match those
of the ``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm import arrays, vocabulary
from riskflow.llm.documents import doc_id, unicode_texts
from riskflow.llm.tasks import map_batches, slice_batches

# Larger slices repeat less work on common words; a slice takes about 25 times its size in memory.
ENCODE_BYTES = 3 * 2**20
DECODE_IDS = 2**19


def encode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids``.

    Null or empty text produces no tokens, and text is never truncated. Special tokens that appear
    literally in the text are mapped to their ids. Null and duplicate document ids are passed
    through unchanged, and other columns are ignored.
    """
    shared_vocab = vocabulary.shared(documents.sparkSession, tokenizer)

    def encode_texts(batches):
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids = arrays.build_list_array(*shared_vocab.value.encode(batch["text"]))
            yield {"doc_id": batch["doc_id"], "ids": ids}

    return map_batches(
        unicode_texts(documents), encode_texts, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    A null or empty list decodes to an empty string; null and unknown ids are skipped. If the
    tokenizer defines no decoder, tokens are joined with spaces. Other columns are ignored.
    """
    shared_vocab = vocabulary.shared(encoded_df.sparkSession, tokenizer)

    def decode_ids(batches):
        for batch in slice_batches(batches, "ids", DECODE_IDS):
            text = shared_vocab.value.decode(batch["ids"])
            yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": text}

    ids_df = encoded_df.select(doc_id(), F.col("ids").cast("array<int>"))
    return map_batches(ids_df, decode_ids, "doc_id long, ids array<int>, text string")


def round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Compute ``decode(encode(documents))`` with one Python worker per task instead of two."""
    shared_vocab = vocabulary.shared(documents.sparkSession, tokenizer)

    def encode_and_decode(batches):
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids = arrays.build_list_array(*shared_vocab.value.encode(batch["text"]))
            yield {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "text": shared_vocab.value.decode(ids),
            }

    schema = "doc_id long, ids array<int>, text string"
    return map_batches(unicode_texts(documents), encode_and_decode, schema)
