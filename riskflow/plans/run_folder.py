"""Folder layout of a single workflow run, used to pass data between its stages."""

from __future__ import annotations

import dataclasses
import json
import logging
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources.scratch import scratch_scope
from riskflow.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


class RunFolder:
    """Output locations for the stages of a run.

    With ``resume``, a stage that has already completed with the same inputs and settings is
    skipped. Otherwise, running a stage replaces its output. ``reused`` maps each stage name to
    whether its existing output was reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: RowSchema = APPLICATIONS,
        resume: bool = False,
    ) -> None:
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(
                f"a run name is made of letters, digits, '.', '-' and '_': {name!r}"
            )
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema
        self.resume = resume
        self.reused: dict[str, bool] = {}
        self.base = self._folder("data/raw/base")
        self.new = self._folder("data/raw/new")
        self.validated = self._folder("artifacts/validated")
        self.preprocessed = self._folder("artifacts/preprocessed")
        self.split = self._folder("artifacts/split")
        self.datasets = self._folder("artifacts/datasets")

    def model(self, family: str) -> VersionedFolder:
        return self._folder(f"artifacts/models/{family}")

    def stage(
        self,
        name: str,
        output_folder: VersionedFolder,
        build: Callable[[Version], None],
        inputs: dict[str, Any],
        run_once: bool = False,
    ) -> Version:
        """Run ``build`` and publish its output, or reuse a completed output with the same inputs.

        ``run_once`` reuses a completed output even without ``resume``.
        """
        inputs = json.loads(json.dumps(inputs, default=dataclasses.asdict))
        latest_version = (
            output_folder.latest(stage=name) if self.resume or run_once else None
        )
        self.reused[name] = (
            latest_version is not None and latest_version.facts["inputs"] == inputs
        )
        if self.reused[name]:
            log.info("%s: reusing the finished %s stage", self.name, name)
            return latest_version
        log.info("%s: running the %s stage", self.name, name)
        with scratch_scope(self.spark), output_folder.staged_draft(
            stage=name, inputs=inputs
        ) as version:
            build(version)
        return version

    def _folder(self, relative_path: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{relative_path}")
