"""Detect label errors without pre-trained detectors by training on the data being validated.

A model trained on a flipped label tends to memorize it, so the rows are split into folds and each
fold is scored by models trained on the other folds.
"""

from __future__ import annotations

import functools
import itertools
import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.errors import NotTrainableError
from riskflow.functions import growth
from riskflow.functions.draws import draw, uniform_hash
from riskflow.functions.trees import as_matrix
from riskflow.models import learners
from riskflow.models.ensemble import Ensemble, probability_by_model
from riskflow.models.families import FAMILIES
from riskflow.operators import cleaning, encoding, suspects
from riskflow.operators.encoding import VECTOR
from riskflow.operators.layout import repartition_small_input
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.session import run_concurrently
from riskflow.settings import BoostingSettings, ForestSettings, Settings
from riskflow.sources.scratch import materialize, store

log = logging.getLogger(__name__)

DEFAULT_FOLDS = 3
PROGRESS_COLUMNS = ("passes", "last_change", "settled")
_INTERNAL_COLUMNS = (VECTOR, "fold")
# Matches Spark ML's sample size for computing bin edges. Binning and training still use all rows.
_BINNING_SAMPLE_ROWS = 10_000

# Models keyed by (model family, held-out fold).
Detectors = dict[tuple[str, str], Ensemble]

# Keep the detectors small so they generalize rather than overfit individual labels.
DETECTOR_SETTINGS = Settings(
    forest=ForestSettings(trees=30, samples=1, max_depth=8),
    boosting=BoostingSettings(rounds=20, max_depth=3),
)


def cross_validate_labels(
    df: DataFrame,
    folds: int = DEFAULT_FOLDS,
    settings: Settings = DETECTOR_SETTINGS,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Return out-of-fold probabilities, ``suspicion`` and ``suspected_flip`` per complete row."""
    scored_df = _fit_and_score(
        _prepare_folds(df, folds, settings, schema), folds, settings, schema
    )
    return suspects.with_flags(
        scored_df.drop(*_INTERNAL_COLUMNS), schema.key, settings.review
    )


def clean_until_converged(
    df: DataFrame,
    max_passes: int | None = None,
    folds: int = 2,
    settings: Settings = DETECTOR_SETTINGS,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Flag suspect labels as in ``cross_validate_labels``, then rescore them until convergence.

    Each subsequent pass retrains without the flagged rows and unflags those whose label agrees
    with the new models. The flagged set only shrinks, so it must converge: once a pass changes
    nothing, later passes would train the same models. Adds ``times_flagged``, ``passes``,
    ``last_change`` (rows changed in the last pass) and ``settled`` (whether the set converged).
    Only reaching ``max_passes`` or losing an entire class can prevent convergence.
    """
    if max_passes is not None and max_passes < 1:
        raise ValueError("max_passes must be positive")
    scored_df = _fit_and_score(
        _prepare_folds(df, folds, settings, schema), folds, settings, schema
    )
    result_df = suspects.with_flags(scored_df, schema.key, settings.review)
    is_suspect = F.col("suspected_flip")
    result_df = result_df.withColumn("times_flagged", is_suspect.cast("int"))
    binned_df = _bin_features(result_df, settings.seed, schema).drop(
        "p_forest", "p_boosted", "suspicion"
    )
    trusted_df = materialize(binned_df.filter(~is_suspect))
    recheck_df, suspect_count = store(binned_df.filter(is_suspect))
    passes = 1
    changed_count = suspect_count
    detectors = None
    label_disagrees = (
        F.abs(F.col(schema.label) - F.expr("(p_forest + p_boosted) / 2")) >= 0.5
    )
    while changed_count and passes != max_passes:
        try:
            combined_df = trusted_df.unionByName(recheck_df)
            detectors = _train_detectors(
                combined_df, folds, settings, schema, steady=True
            )
        except NotTrainableError:
            log.warning(
                "stopping unsettled: without the suspects, a fold has only one class"
            )
            break
        recheck_df = materialize(
            _score_rows(recheck_df, detectors, settings, schema)
            .withColumn("suspected_flip", is_suspect & label_disagrees)
            .withColumn("times_flagged", F.expr("times_flagged + int(suspected_flip)"))
            .select(*trusted_df.columns)
        )
        changed_count = suspect_count - recheck_df.filter(is_suspect).count()
        passes = passes + 1
        suspect_count = suspect_count - changed_count
        log.info(
            "pass %d: %d suspects cleared, %d left",
            passes,
            changed_count,
            suspect_count,
        )
    if detectors:
        rescored_df = _score_rows(
            trusted_df.unionByName(recheck_df), detectors, settings, schema
        )
        result_df = rescored_df.select(*result_df.columns)
    progress = (
        F.lit(passes),
        F.lit(changed_count).cast("bigint"),
        F.lit(changed_count == 0),
    )
    return result_df.drop(*_INTERNAL_COLUMNS).withColumns(
        dict(zip(PROGRESS_COLUMNS, progress))
    )


def _prepare_folds(
    df: DataFrame, folds: int, settings: Settings, schema: RowSchema
) -> DataFrame:
    if folds < 2:
        raise ValueError("at least two folds are needed")
    complete_df = cleaning.filter_complete_rows(df, schema)
    encoders = encoding.fit(complete_df, schema).encoders
    fold = (
        F.pmod(draw(schema.key, settings.seed, "fold"), folds)
        .cast("string")
        .alias("fold")
    )
    encoded_df = encoders.with_vector(
        repartition_small_input(complete_df, *schema.key), schema.features
    )
    folds_df = materialize(encoded_df.select(*schema.key, schema.label, VECTOR, fold))
    return folds_df.withColumn("suspected_flip", F.lit(False))


def _bin_features(df: DataFrame, seed: int, schema: RowSchema) -> DataFrame:
    """Replace each feature with its bin index so that every fit uses the same split candidates.

    Otherwise, adding even one row makes the learner resample its bin edges. Each pass would then
    unflag a few rows by chance, and convergence would take longer as the dataset grows.
    """
    num_features = len(schema.features)
    is_sampled = (
        uniform_hash(schema.key, seed, "bins") < _BINNING_SAMPLE_ROWS / df.count()
    )
    sample = df.filter(is_sampled).select(VECTOR).toArrow()[VECTOR].combine_chunks()
    bin_edges = growth.compute_bin_edges(as_matrix(sample, num_features))

    @F.arrow_udf("array<double>")
    def to_bin_indices(vectors: pa.Array) -> pa.Array:
        bin_indices = growth.bin_features(
            as_matrix(vectors, num_features), bin_edges
        ).astype(np.float64)
        offsets = np.arange(len(bin_indices) + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(offsets, bin_indices.ravel())

    return df.withColumn(VECTOR, to_bin_indices(VECTOR))


def _fit_and_score(
    df: DataFrame, folds: int, settings: Settings, schema: RowSchema
) -> DataFrame:
    """Train detectors on unflagged rows, then add both probabilities and the suspicion score."""
    return _score_rows(
        df, _train_detectors(df, folds, settings, schema), settings, schema
    )


def _train_detectors(
    df: DataFrame,
    folds: int,
    settings: Settings,
    schema: RowSchema,
    steady: bool = False,
) -> Detectors:
    def train_detector(family: str, fold: str) -> Ensemble:
        train_df = df.filter((F.col("fold") != fold) & ~F.col("suspected_flip"))
        return learners.learn(family, train_df, settings, schema, steady)

    jobs = list(itertools.product(FAMILIES, map(str, range(folds))))
    models = run_concurrently(
        df.sparkSession, (functools.partial(train_detector, *job) for job in jobs)
    )
    return dict(zip(jobs, models))


def _score_rows(
    df: DataFrame, detectors: Detectors, settings: Settings, schema: RowSchema
) -> DataFrame:
    spark = df.sparkSession

    def predict_probability(family: str) -> Column:
        ensembles = {
            fold: model
            for (model_family, fold), model in detectors.items()
            if model_family == family
        }
        return probability_by_model(
            spark, ensembles, F.col("fold"), F.col(VECTOR), schema.features
        )

    scored_df = df.withColumns(
        {f"p_{family}": predict_probability(family) for family in FAMILIES}
    )
    return suspects.with_suspicion(scored_df, schema.label, settings.suspicion)
