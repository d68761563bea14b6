"""Serve scoring requests whose bodies contain records of pre-encoded features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import scores
from riskflow.functions.literals import constant, quoted, create_small_df
from riskflow.functions.parsing import parse_json_object, string_struct_type
from riskflow.functions.values import has_null, parse_numbers
from riskflow.models.ensemble import probability_by_model
from riskflow.models.shelf import ModelCache, process_model_groups, group_models_by_size
from riskflow.operators.joins import lookup
from riskflow.operators.layout import repartition_small_input
from riskflow.operators.registry import with_version_check
from riskflow.schema import APPLICATIONS
from riskflow.sources.scratch import materialize

RECORDS_FIELD = "dataframe_records"
SIGNATURE = tuple(APPLICATIONS.features)
_REQUESTED_VERSION_COLUMNS = ("model_name", "model_version")


def responses(
    requests: DataFrame,
    versions: DataFrame,
    model_cache: ModelCache,
    signature: Sequence[str] = SIGNATURE,
) -> DataFrame:
    """Score each request, returning one row per record or a single row with the rejection reason.

    Only requested models are loaded, one group at a time. Duplicate requests produce identical
    responses and are deduplicated after scoring, so only the narrow response rows are shuffled.
    """
    requested_versions = with_version_check(
        requests.select(*_REQUESTED_VERSION_COLUMNS).distinct(), versions
    )
    requested_versions = materialize(
        lookup(requested_versions, model_cache.sizes(), ["model_uri"])
    )
    servable_versions = requested_versions.filter(
        "verdict = 'ready' AND node_count IS NOT NULL"
    )
    model_groups = group_models_by_size(
        servable_versions.select("model_uri", "node_count").distinct().collect()
    )

    fields_sql = ", ".join(f"r.{quoted(name)}" for name in signature)
    vectors_sql = f"transform(transform(records, r -> array({fields_sql})), v -> {parse_numbers('v')})"
    outcome = (
        F.when(
            F.expr("NOT verdict <=> 'ready'"), F.coalesce("verdict", F.lit("not_found"))
        )
        .when(F.col("node_count").isNull(), "no_model")
        .when(F.col("vectors").isNull(), "bad_body")
        .when(F.expr(has_null("flatten(vectors)")), "bad_record")
        .otherwise("ok")
    )
    records = (
        _with_records(
            lookup(
                repartition_small_input(requests),
                requested_versions,
                _REQUESTED_VERSION_COLUMNS,
            ),
            signature,
        )
        .withColumn("vectors", F.expr(vectors_sql))
        .select(
            "request_id",
            "received_at",
            "model_uri",
            "vectors",
            outcome.alias("outcome"),
        )
        .selectExpr(
            "* EXCEPT (vectors)",
            "posexplode_outer(IF(outcome = 'ok', vectors, NULL)) AS (place, vector)",
        )
    )
    records = materialize(records) if len(model_groups) > 1 else records

    def score_group(uris: list[str]) -> DataFrame:
        ensembles = {
            uri: model.ensemble for uri, model in model_cache.load(uris).items()
        }
        probability = probability_by_model(
            requests.sparkSession,
            ensembles,
            F.col("model_uri"),
            F.col("vector"),
            signature,
        )
        group_records = records
        if len(model_groups) > 1:
            # Rejected requests need no model, so emit them with the first group.
            in_group = F.when(F.col("outcome") == "ok", F.col("model_uri").isin(uris))
            group_records = records.filter(in_group.otherwise(uris == model_groups[0]))
        return group_records.select(
            "request_id",
            "received_at",
            F.expr("coalesce(place + 1, 0) AS record_no"),
            "outcome",
            probability.alias("probability"),
        )

    return (
        process_model_groups(model_groups, score_group)
        .groupBy("request_id", "received_at", "record_no", "outcome")
        .agg(F.max("probability").alias("probability"))
        .withColumn("prediction", scores.prediction(F.col("probability")))
    )


def summarize_requested_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Count distinct requests per model name and version, and report whether each is servable."""
    request_counts = (
        requests.select("request_id", "model_name", "model_version")
        .fillna("")
        .distinct()
        .groupBy("model_name", "model_version")
        .agg(F.count("*").alias("request_count"))
    )
    return with_version_check(
        request_counts, versions.filter("model_name <> ''")
    ).select(
        *request_counts.columns,
        "version",
        "status",
        "current_stage",
        "model_uri",
        "verdict",
    )


def build_signature_report(
    requests: DataFrame, signature: Sequence[str] = SIGNATURE
) -> DataFrame:
    """Report each feature's missing count, invalid count and range across well-formed requests."""
    fields_sql = ", ".join(f"record.{quoted(name)}" for name in signature)
    count_cols = ["record_count", "absent_count", "invalid_count"]
    bodies = repartition_small_input(
        requests.select("request_id", "body").distinct(), sized_like=requests
    )
    feature_stats = (
        _with_records(bodies, signature)
        .selectExpr("explode(records) AS record")
        .selectExpr(f"array({fields_sql}) AS texts")
        .selectExpr("texts", f"{parse_numbers('texts')} AS numbers")
        .selectExpr("texts", "posexplode(numbers) AS (slot, number)")
        .withColumn("text", F.expr("texts[slot]"))
        .groupBy("slot")
        .agg(
            F.count("*").alias("record_count"),
            F.expr("count(*) - count(text) AS absent_count"),
            F.expr("count(text) - count(number) AS invalid_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .withColumn("feature", F.get(constant(signature, "array<string>"), "slot"))
    )
    feature_rows = [{"feature": name} for name in signature]
    features = create_small_df(requests.sparkSession, feature_rows, "feature string")
    return (
        features.join(F.broadcast(feature_stats), "feature", "left")
        .fillna(0, count_cols)
        .drop("slot")
    )


def _with_records(requests: DataFrame, signature: Sequence[str]) -> DataFrame:
    """Replace ``body`` with its parsed, string-valued ``records``, or null if it is malformed."""
    body = parse_json_object(
        F.col("body"),
        f"struct<{RECORDS_FIELD}: array<{string_struct_type(signature)}>>",
    )
    well_formed = "size(records) > 0 AND forall(records, r -> r IS NOT NULL)"
    return (
        requests.select("*", F.explode(F.array(body[RECORDS_FIELD])).alias("records"))
        .withColumn("records", F.expr(f"IF({well_formed}, records, NULL)"))
        .drop("body")
    )
