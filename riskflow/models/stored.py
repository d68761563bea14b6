"""Serialize and load ensembles and their preprocessing as rows of the ``stored_models`` table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import (
    MissingInputError,
    ModelTooLargeError,
    VersionNotServableError,
)
from riskflow.functions.literals import constant
from riskflow.models.ensemble import MAX_NODES, Ensemble
from riskflow.models.families import FAMILIES
from riskflow.operators import registry
from riskflow.operators.encoding import DICTIONARY_SCHEMA, Encoders, Scale, fits_inline

_ENCODERS = "array<struct<feature string, classes array<string>>>"
_SCALER = "array<struct<feature string, mean double, scale double>>"


@dataclass(frozen=True)
class Model:
    """A tree ensemble and the encoders for its input features."""

    ensemble: Ensemble
    encoders: Encoders


def model_to_row(
    spark: SparkSession, uri: str, model: Model, dictionary_path: str | None = None
) -> DataFrame:
    """Serialize a model to a single ``stored_models`` row."""
    classes = model.encoders.classes
    is_inline = not isinstance(classes, DataFrame)
    encoders = (
        [{"feature": n, "classes": list(v)} for n, v in classes.items()]
        if is_inline
        else []
    )
    scaler = [
        {"feature": n, **scale._asdict()} for n, scale in model.encoders.scales.items()
    ]
    nodes = model.ensemble.nodes.to_struct_array().combine_chunks()
    nodes_table = pa.table({"nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes)})
    return spark.createDataFrame(nodes_table).select(
        F.lit(uri).alias("model_uri"),
        F.lit(model.ensemble.family).alias("family"),
        "nodes",
        constant(encoders, _ENCODERS).alias("encoders"),
        constant(scaler, _SCALER).alias("scaler"),
        F.lit(None if is_inline else dictionary_path)
        .cast("string")
        .alias("dictionary_path"),
    )


def load(stored_models: DataFrame, uris: Iterable[str]) -> dict[str, Model]:
    """Load models by URI, skipping any that are not stored.

    An oversized model raises ``ModelTooLargeError`` without its nodes being collected.
    """
    nodes_within_limit = F.when(F.size("nodes") <= MAX_NODES, F.col("nodes"))
    requested_df = stored_models.filter(F.col("model_uri").isin(list(uris)))
    table = requested_df.withColumn("nodes", nodes_within_limit).toArrow()
    models = {}
    for row, nodes in zip(table.drop_columns("nodes").to_pylist(), table["nodes"]):
        if not nodes.is_valid:
            raise ModelTooLargeError(
                f"{row['model_uri']} has more than {MAX_NODES} nodes"
            )
        ensemble = Ensemble(row["family"], pa.Table.from_struct_array(nodes.values))
        models[row["model_uri"]] = Model(ensemble, _load_encoders(stored_models, row))
    return models


def load_detectors(stored_models: DataFrame) -> dict[str, Ensemble]:
    """Load the pre-trained detectors for the label check, keyed by family name."""
    uris = {name: family.detector_uri for name, family in FAMILIES.items()}
    models = load(stored_models, uris.values())
    missing_uris = [uri for uri in uris.values() if uri not in models]
    if missing_uris:
        raise MissingInputError(f"no stored detector at {', '.join(missing_uris)}")
    return {name: models[uri].ensemble for name, uri in uris.items()}


def load_version(
    versions: DataFrame, stored_models: DataFrame, name: str, version: int
) -> Model | None:
    """Load a registered version's model regardless of status, or return ``None`` if not found."""
    record = registry.find_version(versions, name, version)
    return record and load(stored_models, [record.model_uri]).get(record.model_uri)


def load_ready_version(
    versions: DataFrame, stored_models: DataFrame, name: str, version: int
) -> Model:
    """Load a version's model, raising an error with the reason if it cannot be served."""
    uri = registry.require_ready(versions, name, version).model_uri
    model = load(stored_models, [uri]).get(uri)
    if model is None:
        raise VersionNotServableError(
            f"version {version} of {name} has no stored model at {uri}"
        )
    return model


def known_categories(stored_models: DataFrame) -> DataFrame:
    """Return ``model_uri``, ``feature`` and ``category`` from inline and external dictionaries."""
    categories_df = stored_models.select("model_uri", F.inline("encoders")).select(
        "model_uri", "feature", F.explode_outer("classes").alias("category")
    )
    external_paths_df = stored_models.filter("dictionary_path IS NOT NULL").select(
        "model_uri", "dictionary_path"
    )
    for uri, path in external_paths_df.collect():
        dictionary = _read_dictionary(stored_models.sparkSession, path)
        categories_df = categories_df.union(
            dictionary.select(F.lit(uri), "feature", "category")
        )
    return categories_df


def _load_encoders(stored_models: DataFrame, row: Mapping) -> Encoders:
    scales = {
        entry["feature"]: Scale(entry["mean"], entry["scale"])
        for entry in row["scaler"]
    }
    if path := row.get("dictionary_path"):
        return Encoders.joined(
            scales, _read_dictionary(stored_models.sparkSession, path)
        )
    classes = {entry["feature"]: entry["classes"] for entry in row["encoders"]}
    if fits_inline(
        [category for categories in classes.values() for category in categories]
    ):
        return Encoders.inline(scales, classes)
    encoders_df = stored_models.filter(F.col("model_uri") == row["model_uri"]).select(
        F.inline("encoders")
    )
    dictionary = encoders_df.select(
        "feature", F.posexplode("classes").alias("code", "category")
    )
    return Encoders.joined(scales, dictionary)


def _read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path)
