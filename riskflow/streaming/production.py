"""Streaming jobs that process production items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.functions.parsing import utc_date
from riskflow.functions.values import is_complete
from riskflow.operators import cleaning, encoding
from riskflow.operators.replay import SOURCE
from riskflow.plans.deployment import SCORES_SCHEMA, Registry, score_items
from riskflow.schema import APPLICATIONS
from riskflow.sources.merged import MergeOnReadTable, upsert_by_key
from riskflow.sources.production import conform_items
from riskflow.sources.versions import Version
from riskflow.streaming.jobs import (
    MicroBatchJob,
    ExactlyOnceJob,
    create_checkpointed_writer,
)


class Scorer:
    """Stateless job that scores each item once with a registered model version, via a file sink."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: Registry,
        name: str,
        version: int,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._model = (registry, name, version)

    def start(self, items_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or restart the job, failing fast if the model version is not ready."""
        scores_df = score_items(items_df, *self._model)
        return create_checkpointed_writer(scores_df, self.path, interval).start(
            f"{self.path}/scores", "parquet"
        )

    def scores(self) -> DataFrame:
        return self.spark.read.schema(SCORES_SCHEMA).parquet(f"{self.path}/scores")


class Ingestion(ExactlyOnceJob):
    """Appends conformed items to a table and maintains daily counts of usable training data."""

    def write_entry(self, batch_df: DataFrame, entry: Version) -> None:
        entry.write(conform_items(batch_df, keep=["submitted_at"]))
        day = F.coalesce(utc_date("submitted_at").cast("string"), F.lit("unknown"))
        counts_df = (
            entry.read()
            .groupBy(day.alias("day"))
            .agg(
                F.count("*").alias("item_count"),
                F.count(APPLICATIONS.label).alias("labelled_count"),
                F.count_if(F.col(APPLICATIONS.label) == 1).alias("fraud_count"),
                F.count_if(F.expr(is_complete(APPLICATIONS))).alias("complete_count"),
            )
        )
        self.add_up(entry, counts_df, "daily", ["day"])

    def daily_counts(self) -> DataFrame:
        daily_df = self.log.require().read("daily")
        return daily_df.withColumn("fraud_ratio", F.expr("fraud_count / item_count"))


class TrainingTable(MicroBatchJob):
    """Upserts incoming items by id into a copy of the base table."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame) -> None:
        super().__init__(spark, path)
        self.table = MergeOnReadTable(
            spark, f"{self.path}/table", upsert_by_key(APPLICATIONS.key)
        )
        self.table.initialise(self._marked(cleaning.conform_to_schema(base)[0], "old"))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(self._marked(conform_items(batch_df), "new"), batch_id)

    @staticmethod
    def _marked(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            *APPLICATIONS.key, F.lit(source).alias(SOURCE), *APPLICATIONS.columns
        )


class RunningScaler(MicroBatchJob):
    """Publishes scaler statistics over all complete base rows and items so far after each batch.

    The streaming state is one row of moments per feature; the base table is read only once.
    """

    _NUMERIC = APPLICATIONS.only(APPLICATIONS.numeric_features)

    def __init__(self, spark: SparkSession, path: str, base: DataFrame) -> None:
        super().__init__(spark, path)
        self.published = self.folder("scaler")
        self._base = self.folder("base_moments")
        if self._base.latest() is None:
            with self._base.draft() as version:
                version.write(self._moments(base))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        moments_df = self._moments(conform_items(stream_df))
        return self._writer(moments_df, interval).outputMode("complete").start()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        base_moments_df = self._base.require().read().withColumn("new_rows", F.lit(0))
        combined_df = base_moments_df.unionByName(
            batch_df.withColumn("new_rows", F.col("row_count"))
        )
        pooled_df = encoding.pool_moments(
            combined_df, F.sum("new_rows").alias("new_rows")
        )
        output_cols = ["feature", "row_count", "new_rows", "mean", "scale"]
        with self.published.draft(batch_id=batch_id) as version:
            version.write(encoding.with_scale(pooled_df).select(*output_cols))

    def scaler(self) -> DataFrame:
        return self.published.require().read()

    def _moments(self, df: DataFrame) -> DataFrame:
        return encoding.profile_features(
            cleaning.filter_complete_rows(df), self._NUMERIC
        )
