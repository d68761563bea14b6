"""Atomic, versioned outputs on plain shared storage.

A job writes its tables and reports to a dedicated folder, then publishes them by renaming a small
commit record into ``_commits``. Readers only follow commit records, so they never see partial
output from an interrupted job, and a rerun replaces an output without modifying files that may
still be in use. Only one application may write to a folder at a time.

    <folder>/_commits/0000000001.json
    <folder>/v-3f9c0a71d2e4/rows/part-*.parquet
    <folder>/v-3f9c0a71d2e4/report.json
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskflow.errors import MissingInputError
from riskflow.functions.literals import create_small_df
from riskflow.sources import formats
from riskflow.sources.files import SharedPath
from riskflow.sources.scratch import Stored, new_scratch_path

_publish_lock = threading.Lock()
_VERSION_CACHE_SIZE = 1000


@dataclass
class Version:
    """One version of a job's output: tables, JSON documents and provenance metadata (``facts``)."""

    spark: SparkSession
    folder: str
    name: str
    facts: dict[str, Any]
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    staging: str | None = None

    def path(self, subpath: str = "") -> str:
        """Return the path of a table or document in this version, or the version folder by default."""
        return (
            f"{self.staging}/{subpath}".rstrip("/")
            if self.staging
            else self.published_path(subpath)
        )

    def published_path(self, subpath: str = "") -> str:
        """Return what ``path`` resolves to once the version is published."""
        return f"{self.folder}/{self.name}/{subpath}".rstrip("/")

    def write(
        self,
        df: DataFrame,
        table: str = "rows",
        *,
        file_format: str = "parquet",
        measure: Mapping[str, Column] | None = None,
    ) -> dict[str, Any]:
        """Write a table and return its ``row_count`` and the aggregates in ``measure``.

        The metrics are observed on the rows as they are written, without a second pass.
        """
        aggregates = {"row_count": F.count("*"), **(measure or {})}
        observation = Observation()
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        formats.build_writer(observed_df, file_format).save(self.path(table))
        metrics = observation.get
        self.tables[table] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "row_count": metrics["row_count"],
        }
        return metrics

    def link(self, location: str, table: str = "rows") -> None:
        """Register an existing Parquet table without copying it. It must not change afterwards."""
        df = formats.load_required(self.spark, location)
        self.tables[table] = {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "row_count": df.count(),
            "location": location,
        }

    def location(self, table: str = "rows") -> str:
        return self.tables[table].get("location", self.path(table))

    def read(self, table: str = "rows") -> DataFrame:
        """Read a table from this version using the schema it was written with."""
        metadata = self.tables[table]
        reader = formats.build_reader(self.spark, metadata["format"])
        return reader.schema(StructType.fromJson(metadata["schema"])).load(
            self.location(table)
        )

    def row_count(self, table: str = "rows") -> int:
        return self.tables[table]["row_count"]

    def stored(self, table: str = "rows") -> Stored:
        return Stored(self.read(table), self.row_count(table))

    def write_document(self, name: str, document: Any) -> None:
        text = json.dumps(document, ensure_ascii=False, indent=2)
        SharedPath(self.spark, self.path(name)).create_text(text + "\n")

    def document(self, name: str) -> Any:
        return json.loads(SharedPath(self.spark, self.path(name)).read_text())

    def document_row(self, name: str, schema: str) -> DataFrame:
        """Read a JSON document as a single-row DataFrame."""
        return self.spark.read.json(self.path(name), schema, multiLine=True)


class VersionedFolder:
    """The published versions of one output."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._version = lru_cache(_VERSION_CACHE_SIZE)(self._read_version)
        self._known_count = 0

    def history(self) -> Iterator[Version]:
        """Iterate over published versions, newest first."""
        return map(self._version, range(self._count(), 0, -1))

    def latest(self, **facts: Any) -> Version | None:
        """Return the latest version matching all the given ``facts``, or ``None``."""
        matching = (
            version
            for version in self.history()
            if facts.items() <= version.facts.items()
        )
        return next(matching, None)

    def require(self) -> Version:
        """Return the latest version, or raise ``MissingInputError`` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"nothing has been published at {self.path}")
        return version

    @contextmanager
    def draft(self, **facts: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        version = Version(self.spark, self.path, f"v-{uuid.uuid4().hex[:12]}", facts)
        yield version
        commit_record = {
            "name": version.name,
            "facts": version.facts,
            "tables": version.tables,
        }
        pending_path = SharedPath(
            self.spark, f"{self.path}/_commits/{version.name}.pending"
        )
        pending_path.create_text(json.dumps(commit_record))
        with _publish_lock:
            if not pending_path.move_if_free(self._record(self._count() + 1)):
                raise OSError(
                    f"another writer published to {self.path} at the same time"
                )

    @contextmanager
    def staged_draft(self, **facts: Any) -> Iterator[Version]:
        """Yield a ``draft`` that is staged in scratch space and moved to this folder once complete.

        An interrupted job never leaves partial output in this folder. DataFrames read from the
        draft are invalid after the block exits.
        """
        with self.draft(**facts) as version:
            version.staging = new_scratch_path(self.spark, "draft")
            yield version
            staging_path, version.staging = (
                SharedPath(self.spark, version.staging),
                None,
            )
            if staging_path.exists():
                staging_path.move_folder(SharedPath(self.spark, version.path()))

    def read_all(
        self, table: str, schema: str, versions: Iterable[Version] | None = None
    ) -> DataFrame:
        """Read an append-only table across the given versions, or all versions by default."""
        versions = self.history() if versions is None else versions
        paths = [
            version.location(table) for version in versions if table in version.tables
        ]
        if not paths:
            return create_small_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _count(self) -> int:
        """Return the version count. Commits are listed once; later calls only check for newer ones."""
        count = self._known_count
        count = (
            count
            or SharedPath(self.spark, f"{self.path}/_commits/*.json").match_count()
        )
        while self._record(count + 1).exists():
            count += 1
        self._known_count = count
        return count

    def _read_version(self, version_number: int) -> Version:
        return Version(
            self.spark,
            self.path,
            **json.loads(self._record(version_number).read_text()),
        )

    def _record(self, version_number: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.path}/_commits/{version_number:010d}.json"
        )
