"""Streaming jobs that monitor logged predictions, audited labels and metric readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.parsing import utc_date
from riskflow.functions.values import is_valid_label
from riskflow.operators import evaluation, runs, suspects
from riskflow.operators.ranking import top_n_per_group
from riskflow.sources import score_log
from riskflow.sources.merged import MergeOnReadTable, merge_by_reduction
from riskflow.sources.versions import Version
from riskflow.streaming.bundles import bundle_rows
from riskflow.streaming.jobs import MicroBatchJob, StatefulJob

QUEUE_LENGTH = 1000


class DailyMetrics(StatefulJob):
    """Maintains daily confusion counts and log loss per model family over deduplicated records."""

    def fresh(self, stream_df: DataFrame) -> DataFrame:
        scores_df = score_log.usable(stream_df).withColumn("day", utc_date("scored_at"))
        return scores_df.select(
            "score_id", "day", *score_log.PREDICTION_COLUMNS
        ).dropDuplicates(["score_id"])

    def write_entry(self, batch_df: DataFrame, entry: Version) -> None:
        group_cols = ["day", "family"]
        self.add_up(
            entry,
            evaluation.aggregate_confusion_counts(
                score_log.unpivot_by_family(batch_df, "day"), group_cols
            ),
            "daily",
            group_cols,
        )

    def metrics(self) -> DataFrame:
        rates_df = evaluation.with_rates(self.log.require().read("daily"))
        metric_cols = [*evaluation.CONFUSION_COLUMNS, "precision", "recall", "log_loss"]
        return rates_df.select("day", "family", *metric_cols)


class ReviewQueues(MicroBatchJob):
    """Maintains the top ``length`` records by suspicion score for each run.

    No additional state is needed: a duplicate of a queued record is merged with it, and a
    duplicate of an evicted record is evicted again.
    """

    def __init__(
        self, spark: SparkSession, path: str, length: int = QUEUE_LENGTH
    ) -> None:
        super().__init__(spark, path)
        self.length = length
        self.table = MergeOnReadTable(
            spark, f"{self.path}/table", merge_by_reduction(self._queues)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(
            self._queues(suspects.with_suspicion(score_log.usable(batch_df))), batch_id
        )

    def _queues(self, df: DataFrame) -> DataFrame:
        detail_cols = ["application_id", "fraud_bool", "suspicion"]
        deduplicated_df = score_log.records(df, "workflow_name", *detail_cols)
        sort_order = suspects.review_order(["score_id"])
        top_n_df = top_n_per_group(
            deduplicated_df, sort_order, ["workflow_name"], self.length, "review_rank"
        )
        return top_n_df.select("workflow_name", "review_rank", "score_id", *detail_cols)


class FlipAlerts(StatefulJob):
    """Emits one alert per logged label that an audit contradicts, regardless of arrival order.

    The stream-stream join has overhead for every row held in state, so each batch's records are
    bundled by application before the join. This also reduces a hot key to a few bounded-size rows.
    """

    @staticmethod
    def interleave(scores_df: DataFrame, audits_df: DataFrame) -> DataFrame:
        """Union the score log and audit streams into this job's input, dropping invalid rows."""
        logged_labels_df = scores_df.drop("p_forest", "p_boosted", "logged_at")
        combined_df = logged_labels_df.unionByName(audits_df, allowMissingColumns=True)
        return combined_df.filter(
            f"application_id IS NOT NULL AND {is_valid_label('fraud_bool')}"
        )

    def fresh(self, stream_df: DataFrame) -> DataFrame:
        join_keys = ["application_id", "trusted_label"]
        scores_df = stream_df.filter("score_id IS NOT NULL").selectExpr(
            "application_id",
            "1 - fraud_bool AS trusted_label",
            "score_id",
            "workflow_name",
            "scored_at",
        )
        audits_df = stream_df.filter("score_id IS NULL").selectExpr(
            "application_id", "fraud_bool AS trusted_label", "verified_at"
        )
        output_cols = [
            "score_id",
            "workflow_name",
            "application_id",
            "kind",
            "scored_at",
            "verified_at",
        ]
        return (
            bundle_rows(scores_df, join_keys, "records")
            .join(audits_df, join_keys)
            .selectExpr(
                *join_keys,
                "1 - trusted_label AS fraud_bool",
                "verified_at",
                "inline(records)",
            )
            .withColumn("kind", suspects.label_audit_status())
            .select(*output_cols)
            .dropDuplicates(["score_id"])
        )

    def write_entry(self, batch_df: DataFrame, entry: Version) -> None:
        entry.write(batch_df, "alerts")


class CurrentMetrics(MicroBatchJob):
    """Maintains the current value of each metric for each run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = MergeOnReadTable(
            spark, f"{self.path}/table", merge_by_reduction(runs.current_readings)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(runs.current_readings(batch_df), batch_id)
