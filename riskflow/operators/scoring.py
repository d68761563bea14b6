"""Score raw applications with stored models, and evaluate and compare those models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import scores
from riskflow.functions.literals import constant
from riskflow.functions.values import has_all_features
from riskflow.models.ensemble import Ensemble
from riskflow.models.shelf import ModelCache, process_model_groups
from riskflow.models.stored import Model
from riskflow.operators import encoding, evaluation
from riskflow.operators.encoding import VECTOR, Encoders
from riskflow.operators.joins import lookup_summary
from riskflow.operators.layout import repartition_small_input
from riskflow.operators.registry import get_ready_versions
from riskflow.schema import APPLICATIONS, RowSchema


def with_probabilities(
    df: DataFrame,
    ensembles: Mapping[str, Ensemble],
    encoders: Encoders,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Add one probability column per ensemble. Rows must have no missing features.

    Unseen categories are also scored, using the index after the last known category.
    """
    features = schema.only(df.columns).features
    probability_cols = {
        name: ensemble.probability(df.sparkSession, F.col(VECTOR), features)
        for name, ensemble in ensembles.items()
    }
    return (
        encoders.with_vector(df, features)
        .withColumns(probability_cols)
        .drop(VECTOR, "unseen_count")
    )


def with_detector_probabilities(
    complete_df: DataFrame,
    detectors: Mapping[str, Ensemble],
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Add ``p_forest`` and ``p_boosted``. Detectors expect encoders fitted on the rows they score."""
    encoders = encoding.fit(complete_df, schema).encoders
    detectors_by_col = {
        f"p_{family}": detector for family, detector in detectors.items()
    }
    return with_probabilities(
        repartition_small_input(complete_df, *schema.key),
        detectors_by_col,
        encoders,
        schema,
    )


def with_score(
    df: DataFrame, model: Model, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Add ``outcome``, ``probability`` and ``prediction`` to raw batch or streaming rows.

    Rows with a ``missing`` feature or an ``unseen`` category are kept with a null probability.
    """
    checked_df = df.withColumn("_whole", F.expr(has_all_features(schema)))
    outcome = (
        "CASE WHEN NOT _whole THEN 'missing' WHEN unseen_count > 0 THEN 'unseen' END"
    )
    vector = F.when(F.col("outcome") == "scored", F.col(VECTOR))
    probability = model.ensemble.probability(df.sparkSession, vector, schema.features)
    return (
        model.encoders.with_vector(checked_df, schema.features)
        .withColumn("outcome", F.coalesce(F.expr(outcome), F.lit("scored")))
        .withColumn("probability", probability)
        .withColumn("prediction", scores.prediction(F.col("probability")))
        .drop(VECTOR, "unseen_count", "_whole")
    )


def backtest(
    complete_df: DataFrame,
    versions: DataFrame,
    model_cache: ModelCache,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Evaluate each ready version that has a stored model on complete, labelled rows.

    A model shared by several versions is evaluated once, and the input is scanned once per model
    group.
    """
    metric_names = ["row_count", "recall", "precision", "roc_auc", "log_loss"]

    def evaluate_group(uris: list[str]) -> DataFrame:
        scored_df = _score_by_model(
            complete_df, model_cache.load(uris), schema
        ).selectExpr(
            "model_uri",
            f"{schema.label} AS label",
            "probability IS NULL AS skipped",
            "zeroifnull(probability) AS probability",
        )
        return (
            evaluation.evaluate(scored_df, ["model_uri", "skipped"])
            .groupBy("model_uri")
            .agg(
                F.expr("max(IF(skipped, row_count, NULL)) AS skipped_rows"),
                *(
                    F.expr(f"max(IF(skipped, NULL, {name})) AS {name}")
                    for name in metric_names
                ),
            )
        )

    ready_df = get_ready_versions(versions, model_cache.table)
    return (
        lookup_summary(
            ready_df,
            process_model_groups(model_cache.groups(ready_df), evaluate_group),
            ["model_uri"],
        )
        .fillna(0, ["row_count", "skipped_rows", "recall", "precision"])
        .selectExpr(
            "model_name",
            "version",
            "row_count scored_rows",
            "skipped_rows",
            *metric_names[1:],
        )
    )


def disagreement(
    df: DataFrame,
    challengers: DataFrame,
    model_cache: ModelCache,
    champion_uri: str,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Compare each ready challenger version's predictions with the champion's."""
    champion_prob = F.col("probabilities")[0]
    challenger_prob = F.col("probability")
    champion_fraud = scores.prediction(champion_prob) == 1
    challenger_fraud = scores.prediction(challenger_prob) == 1
    count_conditions = {
        "compared_rows": F.lit(True),
        "both_fraud": champion_fraud & challenger_fraud,
        "champion_only": champion_fraud & ~challenger_fraud,
        "challenger_only": ~champion_fraud & challenger_fraud,
        "neither": ~champion_fraud & ~challenger_fraud,
    }

    def compare_group(uris: list[str]) -> DataFrame:
        models = model_cache.load([champion_uri, *uris])
        return (
            _score_by_model(df.filter(has_all_features(schema)), models, schema)
            .withColumn("gap", F.abs(champion_prob - challenger_prob))
            .filter(F.col("gap").isNotNull() & F.col("model_uri").isin(uris))
            .groupBy("model_uri")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ),
                F.avg("gap").alias("mean_gap"),
                F.max("gap").alias("max_gap"),
            )
        )

    ready_df = get_ready_versions(challengers, model_cache.table)
    comparison_df = lookup_summary(
        ready_df,
        process_model_groups(model_cache.groups(ready_df), compare_group),
        ["model_uri"],
    )
    return comparison_df.fillna(0, list(count_conditions)).drop("model_uri")


def compute_round_losses(
    complete_df: DataFrame, model: Model, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Compute the log loss after each boosting round, skipping rows with unseen categories."""
    margins = model.ensemble.margins(
        complete_df.sparkSession, F.col(VECTOR), schema.features
    )
    probability = scores.clip_probability(1 / (1 + F.exp(-F.col("margin"))))
    true_class_prob = F.when(F.col(schema.label) == 1, probability).otherwise(
        1 - probability
    )
    return (
        model.encoders.with_vector(complete_df, schema.features)
        .filter("unseen_count = 0")
        .select(schema.label, margins.alias("margins"))
        .select(schema.label, F.posexplode("margins").alias("tree_no", "margin"))
        .groupBy(F.expr("tree_no + 1 AS round_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(-F.log(true_class_prob)).alias("log_loss"),
            F.expr("count_if(margin > 0) AS predicted_frauds"),
        )
    )


def _score_by_model(
    df: DataFrame, models: Mapping[str, Model], schema: RowSchema
) -> DataFrame:
    """Return one row per input row and ``model_uri``; unseen categories give a null ``probability``."""
    probability_cols = []
    for index, model in enumerate(models.values()):
        vector_col = f"_vector_{index}"
        df = model.encoders.with_vector(df, schema.features).selectExpr(
            f"* EXCEPT (unseen_count, {VECTOR})",
            f"IF(unseen_count = 0, {VECTOR}, NULL) {vector_col}",
        )
        probability_cols.append(
            model.ensemble.probability(
                df.sparkSession, F.col(vector_col), schema.features
            )
        )
    return (
        df.withColumn("probabilities", F.array(*probability_cols).cast("array<double>"))
        .select("*", F.posexplode("probabilities").alias("model_no", "probability"))
        .withColumn(
            "model_uri", F.get(constant(list(models), "array<string>"), "model_no")
        )
    )
