"""Corpus jobs on the command line. Each reads SOURCE and writes the new folder OUTPUT."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_type_hints

from pyspark.sql import SparkSession

from riskflow.errors import RiskflowError
from riskflow.llm import (
    bpe,
    byte_dedup,
    embedding_dedup,
    packing,
    phrase_dedup,
    quality,
    simhash,
    token_counts,
    top_k,
    warc,
)
from riskflow.llm.archive import UNKNOWN_DATE, Archive
from riskflow.llm.embedding_dedup import EmbeddingSettings
from riskflow.llm.packing import PackingSettings
from riskflow.llm.quality import QualitySettings, RuleEnsemble
from riskflow.llm.simhash import SimHashSettings
from riskflow.session import build_session
from riskflow.sources.files import SharedPath
from riskflow.sources.formats import load_required

log = logging.getLogger(__name__)

RULES_FILE = "rules.json"


class Jobs:
    """CLI jobs. Each public method is a subcommand, and its parameters define the options."""

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        self.spark = spark
        self.source = source
        self.output = output

    def archive_pages(self, crawled_at: str = UNKNOWN_DATE) -> None:
        """Store a table of page_id, url and html as WARC records in a content-addressed archive."""
        Archive(self.spark, self.output).store_pages(self._rows(), crawled_at)

    def archive_warc(self) -> None:
        """Store plain or gzipped WARC files in a content-addressed archive."""
        Archive(self.spark, self.output).store(warc.read_files(self.spark, self.source))

    def export_warc(self) -> None:
        """Write an archive's original records as gzipped WARC files."""
        warc.write_files(Archive(self.spark, self.source).records(), self.output)

    def learn_quality(
        self, labels: str, max_rows: int = QualitySettings.max_labelled_rows
    ) -> None:
        """Learn quality rules from documents and a table of doc_id and quality."""
        model = quality.fit(self._rows(), self._rows(labels), QualitySettings(max_rows))
        SharedPath(self.spark, f"{self.output}/{RULES_FILE}").create_text(
            model.to_json()
        )
        print(model)

    def filter_quality(self, model: str) -> None:
        """Keep the documents that the output of learn-quality accepts."""
        rules = RuleEnsemble.from_json(
            SharedPath(self.spark, f"{model}/{RULES_FILE}").read_text()
        )
        quality.filter_by_quality(self._rows(), rules).write.parquet(self.output)

    def dedup_simhash(
        self,
        shingle_words: int = SimHashSettings.shingle_words,
        max_distance: int = SimHashSettings.max_distance,
    ) -> None:
        """Keep one document of each group of near-duplicates."""
        settings = SimHashSettings(shingle_words, max_distance)
        simhash.deduplicate(self._rows(), settings).write.parquet(self.output)

    def dedup_passages(self, window: int = phrase_dedup.WINDOW_WORDS) -> None:
        """Cut from each document the passages of earlier ones."""
        phrase_dedup.deduplicate(self._rows(), window).write.parquet(self.output)

    def dedup_bytes(self, min_bytes: int = byte_dedup.MIN_BYTES) -> None:
        """Write each document's repeated spans of bytes, and the bytes that remain."""
        byte_dedup.remove_duplicate_bytes(self._rows(), min_bytes).write.parquet(
            self.output
        )

    def dedup_embeddings(
        self, threshold: float = EmbeddingSettings.threshold, by: str = ""
    ) -> None:
        """Group near-duplicate embeddings, within each value of the column --by if it is given."""
        groups_df = embedding_dedup.find_near_duplicates(
            self._rows(), EmbeddingSettings(threshold), by
        )
        groups_df.write.parquet(self.output)

    def search(self, queries: str, k: int = top_k.DEFAULT_K) -> None:
        """Find the embeddings with the largest inner products for each of a table of queries."""
        top_k.search(self._rows(queries), self._rows(), k).write.parquet(self.output)

    def encode(self, tokenizer: str = "") -> None:
        """Turn documents into token ids."""
        bpe.encode(self._rows(), tokenizer).write.parquet(self.output)

    def decode(self, tokenizer: str = "") -> None:
        """Turn token ids into texts."""
        bpe.decode(self._rows(), tokenizer).drop("ids").write.parquet(self.output)

    def count_tokens(self, tokenizer: str = "") -> None:
        """Count each document's bytes and tokens."""
        token_counts.count_tokens(self._rows(), tokenizer).write.parquet(self.output)

    def pack(
        self,
        tokenizer: str = "",
        capacity: int = PackingSettings.capacity,
        end_id: int = PackingSettings.end_id,
        pad_id: int = PackingSettings.pad_id,
    ) -> None:
        """Pack documents into training sequences; writes the tables pieces and sequences."""
        settings = PackingSettings(capacity, end_id, pad_id)
        pieces_path = f"{self.output}/pieces"
        packing.pack(self._rows(), tokenizer, settings).write.parquet(pieces_path)
        packing.build_sequences(self._rows(pieces_path), settings).write.parquet(
            f"{self.output}/sequences"
        )

    def _rows(self, path: str | None = None):
        return load_required(self.spark, path or self.source)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("riskflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in vars(Jobs).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source", metavar="SOURCE")
        subparser.add_argument("output", metavar="OUTPUT")
        for option in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                type=get_type_hints(job)[option.name],
                required=option.default is option.empty,
                default=option.default,
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session("riskflow-corpus")
    job = options.pop("job")
    jobs = Jobs(spark, options.pop("source"), options.pop("output"))
    try:
        job(jobs, **options)
    except (RiskflowError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0
