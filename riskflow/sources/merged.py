"""A merge-on-read table that is updated incrementally from change sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.ranking import top_n_per_group
from riskflow.sources.versions import Version, VersionedFolder

SEQUENCE_COLUMN = "change_no"

# Takes the base rows and all later changes, sequenced by ``change_no``, and returns the current rows.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by_key(key: Sequence[str]) -> Merge:
    """Return a merge function in which the latest row per key fully replaces earlier ones."""

    def merge(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_group(
            changes_df, [F.desc(SEQUENCE_COLUMN)], key, 1, "_place"
        )
        unchanged_df = base_df.join(changes_df.select(*key), list(key), "left_anti")
        return unchanged_df.unionByName(
            latest_df.drop(SEQUENCE_COLUMN, "_place")
        ).select(*base_df.columns)

    return merge


def merge_by_reduction(reduce: Callable[[DataFrame], DataFrame]) -> Merge:
    """Return a merge function that applies ``reduce``, which must be order-independent."""
    return lambda base_df, changes_df: reduce(
        base_df.unionByName(changes_df.drop(SEQUENCE_COLUMN))
    )


class MergeOnReadTable:
    """A base snapshot plus pending change sets, merged at read time.

    Applying changes costs only as much as writing them. Once ``max_changes`` change sets accumulate,
    they are compacted into one. The base is rewritten only when the changes reach a quarter of its
    row count. Every step is an atomic commit, so readers never see a partial merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Merge, max_changes: int = 16
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._merge = merge
        self._max_changes = max_changes

    def initialise(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if self._folder.latest() is None:
            self._publish(df, "settled", None)

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a change set that is already deduplicated or aggregated. Skip a replayed batch."""
        latest = self._folder.latest()
        if latest and batch_id is not None and latest.facts["batch_id"] == batch_id:
            return
        self._publish(changes_df, "changes" if latest else "settled", batch_id)
        base, pending = self._live()
        if len(pending) < self._max_changes:
            return
        if 4 * sum(version.row_count() for version in pending) >= base.row_count():
            self._publish(self.read(), "settled", batch_id)
        else:
            empty_df = base.read().drop(SEQUENCE_COLUMN).limit(0)
            self._publish(
                self._merge(empty_df, self._changes(pending)), "combined", batch_id
            )

    def read(self) -> DataFrame:
        """Return the base snapshot merged with any pending changes."""
        base, pending = self._live()
        base_df = base.read().drop(SEQUENCE_COLUMN)
        return self._merge(base_df, self._changes(pending)) if pending else base_df

    def _publish(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        latest = self._folder.latest()
        sequence_number = latest.facts["number"] + 1 if latest else 1
        with self._folder.draft(
            kind=kind, number=sequence_number, batch_id=batch_id
        ) as version:
            version.write(
                df.withColumn(SEQUENCE_COLUMN, F.lit(sequence_number).cast("bigint"))
            )

    def _live(self) -> tuple[Version, list[Version]]:
        """Return the latest base version and the later change sets not superseded by compaction."""
        self._folder.require()
        pending = []
        for version in self._folder.history():
            if version.facts["kind"] == "settled":
                break
            if not pending or pending[-1].facts["kind"] != "combined":
                pending.append(version)
        return version, pending

    def _changes(self, pending: list[Version]) -> DataFrame:
        return self._folder.read_all("rows", pending[0].read().schema.toDDL(), pending)
