"""Retraining experiments: replay ratios, quarantining suspect labels and retraining frequency."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.functions import scores
from riskflow.functions.literals import create_small_df
from riskflow.models import learners, stored
from riskflow.models.ensemble import Ensemble
from riskflow.models.families import BOOSTED, FOREST
from riskflow.operators import cleaning, encoding, replay, scoring, suspects
from riskflow.operators.sampling import count_classes
from riskflow.plans import stages
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.session import run_concurrently
from riskflow.settings import REPLAY_RATIO, SEED, Settings
from riskflow.sources.scratch import materialize, scratch_scope
from riskflow.sources.versions import Version, VersionedFolder

PERIOD_COLUMN = "month"

_GENERATIONS_SCHEMA = """month int, generation int, new_records bigint, replayed_records bigint,
    total_records bigint, fraud_count bigint, unlabelled_count bigint, base_rows_left bigint"""
_SCORE_COLUMNS = (
    "train_rows bigint, train_frauds bigint, probability double, prediction int"
)


@dataclass(frozen=True)
class CandidateModel:
    """A model and its encoders, both fitted only on the model's own training set."""

    ensemble: Ensemble
    fitted: encoding.EncoderFit
    train_rows: int
    train_frauds: int

    @classmethod
    def train(
        cls, family: str, df: DataFrame, settings: Settings, schema: RowSchema
    ) -> CandidateModel:
        encoder_fit = encoding.fit(df, schema)
        with scratch_scope(df.sparkSession):
            encoded_df = encoder_fit.encoders.with_vector(df, schema.features)
            train_df = materialize(
                encoded_df.select(*schema.key, schema.label, encoding.VECTOR)
            )
            non_fraud_count, fraud_count = count_classes(train_df, schema.label)
            ensemble = learners.learn(family, train_df, settings, schema)
        return cls(ensemble, encoder_fit, non_fraud_count + fraud_count, fraud_count)

    def score(
        self, df: DataFrame, schema: RowSchema, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Score complete rows; return key, label, training counts, probability and prediction."""
        models_by_column = {"probability": self.ensemble}
        return scoring.with_probabilities(
            df, models_by_column, self.fitted.encoders, schema
        ).select(
            *schema.key,
            *extra_columns,
            schema.label,
            F.lit(self.train_rows).cast("bigint").alias("train_rows"),
            F.lit(self.train_frauds).cast("bigint").alias("train_frauds"),
            "probability",
            scores.prediction(F.col("probability")).alias("prediction"),
        )


def evaluate_quarantine(
    base_df: DataFrame,
    production_df: DataFrame,
    detectors: Mapping[str, Ensemble],
    settings: Settings = Settings(),
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Score production data with boosted trees trained with (``all``) and without suspect rows."""
    scored_df = scoring.with_detector_probabilities(
        cleaning.clean(base_df, schema), detectors, schema
    )
    scored_df = suspects.with_suspicion(scored_df, schema.label, settings.suspicion)
    flagged_df = suspects.with_flags(scored_df, schema.key, settings.review)
    variants = {
        "all": flagged_df,
        "quarantined": flagged_df.filter("NOT suspected_flip"),
    }
    holdout_df = materialize(cleaning.clean(production_df, schema))
    return _compare_variants("variant", variants, holdout_df, settings, schema, schema)


def evaluate_replay_ratios(
    base_df: DataFrame,
    production_df: DataFrame,
    replay_percents: Sequence[int] = (30, 100),
    settings: Settings = Settings(),
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Score the latest production month with boosted trees retrained at several replay ratios."""
    old_df = cleaning.clean(base_df, schema)
    new_df = materialize(cleaning.clean(production_df, schema))
    latest_month = new_df.agg(F.max(PERIOD_COLUMN)).first()[0]
    if latest_month is None:
        raise MissingInputError("production has no complete rows to hold out")
    prior_df = new_df.filter(F.col(PERIOD_COLUMN) < latest_month)
    holdout_df = new_df.filter(F.col(PERIOD_COLUMN) == latest_month)
    variants = {
        percent: materialize(
            replay.merge(prior_df, old_df, percent / 100, settings.seed, schema)
        )
        for percent in replay_percents
    }
    merged_schema = schema.keyed_by(*schema.key, replay.SOURCE)
    return _compare_variants(
        "replay_percent", variants, holdout_df, settings, merged_schema, schema
    )


def walk_forward(
    base_df: DataFrame,
    production_df: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Score each production month with a random forest trained on all earlier data.

    Each month's model, encoders and scores are published together, and a restart skips completed
    months. The monthly models are independent, so they are trained concurrently.
    """
    spark = base_df.sparkSession
    folder = VersionedFolder(spark, output_path)
    old_df = cleaning.clean(base_df, schema)
    new_df = materialize(cleaning.clean(production_df, schema))
    merged_schema = schema.keyed_by(*schema.key, replay.SOURCE)
    hyperparams = {"seed": settings.seed, **dataclasses.asdict(settings.forest)}

    def retrain(month: int) -> Version:
        if existing_version := folder.latest(month=month, **hyperparams):
            return existing_version
        with scratch_scope(spark), folder.draft(month=month, **hyperparams) as version:
            train_df = replay.union_with_source(
                new_df.filter(F.col(PERIOD_COLUMN) < month), old_df
            )
            candidate = CandidateModel.train(
                FOREST.name, train_df, settings, merged_schema
            )
            stages.save_encoders(version, candidate.fitted)
            model = stored.Model(candidate.ensemble, candidate.fitted.encoders)
            model_df = stored.model_to_row(
                spark, f"month/{month}", model, version.path("dictionary")
            )
            version.write(model_df, "model")
            holdout_df = new_df.filter(F.col(PERIOD_COLUMN) == month)
            version.write(
                candidate.score(holdout_df, schema, [PERIOD_COLUMN]), "scores"
            )
        return version

    versions = run_concurrently(
        spark,
        (functools.partial(retrain, month) for month in _count_rows_by_month(new_df)),
    )
    leading_columns_ddl = new_df.select(
        *schema.key, PERIOD_COLUMN, schema.label
    ).schema.toDDL()
    return folder.read_all(
        "scores", f"{leading_columns_ddl}, {_SCORE_COLUMNS}", versions
    )


def build_replay_generations(
    base_df: DataFrame,
    production_df: DataFrame,
    output_path: str,
    ratio: float = REPLAY_RATIO,
    seed: int = SEED,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Merge each month with a replay sample of the previous generation and summarize each result.

    Each generation is published as a table, which also truncates the lineage. A restart resumes
    from the last published generation.
    """
    spark = base_df.sparkSession
    folder = VersionedFolder(spark, output_path)
    new_df = materialize(production_df.filter(F.col(PERIOD_COLUMN).isNotNull()))
    old_df = cleaning.conform_to_schema(base_df, schema)[0].withColumn(
        "generation", F.lit(0)
    )
    generation_schema = schema.keyed_by(*schema.key, "generation")
    metrics = {
        "fraud_count": F.count_if(F.col(schema.label) == 1),
        "unlabelled_count": F.count_if(F.isnull(schema.label)),
        "base_rows_left": F.count_if(F.col("generation") == 0),
    }
    summaries, parent = [], None
    for generation, (month, new_count) in enumerate(
        _count_rows_by_month(new_df).items(), start=1
    ):
        metadata = {
            "month": month,
            "generation": generation,
            "parent": parent,
            "draw": [ratio, seed],
        }
        version = folder.latest(**metadata)
        if version is None:
            with scratch_scope(spark), folder.draft(**metadata) as version:
                month_df = new_df.filter(F.col(PERIOD_COLUMN) == month).withColumn(
                    "generation", F.lit(generation)
                )
                # Vary the seed per generation; otherwise the same rows would be sampled every time.
                merged_df = replay.merge(
                    month_df, old_df, ratio, seed + generation - 1, generation_schema
                )
                version.facts |= version.write(
                    merged_df.drop(replay.SOURCE), measure=metrics
                )
        total = version.row_count()
        record_counts = {
            "new_records": new_count,
            "replayed_records": total - new_count,
        }
        summaries.append(version.facts | record_counts | {"total_records": total})
        old_df, parent = version.read(), version.name
    return create_small_df(spark, summaries, _GENERATIONS_SCHEMA)


def _compare_variants(
    variant_column: str,
    variants: Mapping[object, DataFrame],
    holdout_df: DataFrame,
    settings: Settings,
    training_schema: RowSchema,
    schema: RowSchema,
) -> DataFrame:
    train = functools.partial(
        CandidateModel.train, settings=settings, schema=training_schema
    )
    training_tasks = [
        functools.partial(train, BOOSTED.name, train_df)
        for train_df in variants.values()
    ]
    scored_dfs = [
        candidate.score(holdout_df, schema).select(
            F.lit(variant).alias(variant_column), "*"
        )
        for variant, candidate in zip(
            variants, run_concurrently(holdout_df.sparkSession, training_tasks)
        )
    ]
    return functools.reduce(DataFrame.unionByName, scored_dfs)


def _count_rows_by_month(df: DataFrame) -> dict[int, int]:
    """Return the row count for each month, in ascending month order."""
    return dict(sorted(df.groupBy(PERIOD_COLUMN).count().collect()))
