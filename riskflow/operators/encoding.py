"""Label encoding of text features and standard scaling of numeric features.

A text value is encoded as its index among the feature's categories in code point order. A number
becomes ``(value - mean) / scale``, where the scale is the population standard deviation, or 1 for
a constant feature. Label codes are not scaled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.literals import constant, quoted, create_small_df
from riskflow.operators.cleaning import replace_columns
from riskflow.operators.joins import lookup_summary
from riskflow.operators.layout import with_optimizer_barrier
from riskflow.operators.ranking import with_rank
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources.scratch import Stored, materialize, store

UnseenPolicy = Literal["error", "keep", "skip"]

VECTOR = "features"
DICTIONARY_SCHEMA = "feature string, category string, code int, row_count bigint"
SCALER_SCHEMA = (
    "feature string, row_count bigint, mean double, std double, scale double"
)

# Dictionaries within these limits are inlined in the query plan; larger ones are joined.
MAX_INLINE_CATEGORIES = 1000
MAX_INLINE_CATEGORY_BYTES = 8192

# Scale feature ``x`` by entry ``i`` of the joined scaler, in steps small enough for codegen.
_SCALING_STEPS = (
    "{x} - get(_scales, {i}).mean",
    "{x} / get(_scales, {i}).scale",
    "rint({x} * 1e9) / 1e9 + 0D",
)


class Scale(NamedTuple):
    mean: float
    scale: float


@dataclass(frozen=True)
class Encoders:
    """Fitted label encoders and scaling parameters.

    Attributes:
        scales: the mean and scale of each numeric feature.
        class_counts: the number of known categories for each text feature.
        classes: each text feature's categories in code order, or a dictionary table if too large
            to inline.
    """

    scales: Mapping[str, Scale]
    class_counts: Mapping[str, int]
    classes: Mapping[str, Sequence[str]] | DataFrame

    @classmethod
    def inline(
        cls, scales: Mapping[str, Scale], classes: Mapping[str, Sequence[str]]
    ) -> Encoders:
        return cls(
            scales,
            {name: len(categories) for name, categories in classes.items()},
            classes,
        )

    @classmethod
    def joined(cls, scales: Mapping[str, Scale], dictionary: DataFrame) -> Encoders:
        return cls(
            scales, dict(dictionary.groupBy("feature").count().collect()), dictionary
        )

    @classmethod
    def load(cls, dictionary: DataFrame, scaler: DataFrame) -> Encoders:
        """Load encoders from saved dictionary and scaler tables."""
        scales = {row.feature: Scale(row.mean, row.scale) for row in scaler.collect()}
        entries = _collect_if_small(dictionary, MAX_INLINE_CATEGORIES)
        if entries is None:
            return cls.joined(scales, dictionary)
        classes: dict[str, list[str]] = {}
        for entry in sorted(entries, key=lambda entry: entry["code"]):
            classes.setdefault(entry["feature"], []).append(entry["category"])
        return cls.inline(scales, classes)

    def apply(self, rows: DataFrame, unseen: UnseenPolicy = "error") -> DataFrame:
        """Replace features with their encoded values, preserving nulls.

        An unseen category fails the job (``error``), drops its row (``skip``), or is encoded as
        the number of known categories and counted in ``unseen_count`` (``keep``).
        """
        if unseen not in ("error", "keep", "skip"):
            raise ValueError(f"unknown policy for unseen values: {unseen!r}")
        indexed_df = self._with_codes(rows)
        expressions = {
            name: self._encoded(name) for name in [*self.scales, *self.class_counts]
        }
        if unseen == "skip":
            indexed_df = indexed_df.filter("unseen_count = 0")
        elif unseen == "error":
            for name, count in self.class_counts.items():
                error_expr = f"raise_error(concat('unseen category: ', {quoted(name)}))"
                expressions[name] = (
                    f"IF({_code_column(name)} = {count}, {error_expr}, {_code_column(name)})"
                )
        output_columns = (
            [*rows.columns, "unseen_count"] if unseen == "keep" else rows.columns
        )
        return replace_columns(indexed_df, expressions).selectExpr(
            *map(quoted, output_columns)
        )

    def with_vector(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add an array of the encoded ``features`` and ``unseen_count``, keeping the raw columns."""
        feature_exprs = ", ".join(f"double({self._encoded(name)})" for name in features)
        return self._with_codes(rows).selectExpr(
            *map(quoted, rows.columns),
            "unseen_count",
            f"array({feature_exprs}) AS {VECTOR}",
        )

    def _encoded(self, name: str) -> str:
        if name in self.class_counts:
            return _code_column(name)
        mean, scale = self.scales[name]
        return f"({quoted(name)} - double('{mean!r}')) / double('{scale!r}')"

    def _with_codes(self, rows: DataFrame) -> DataFrame:
        rows, codes = with_optimizer_barrier(rows), {}
        for name, count in self.class_counts.items():
            value = F.col(quoted(name))
            if isinstance(self.classes, DataFrame):
                rows = _join_codes(rows, self.classes, name)
                matched_code = F.col(_code_column(name))
                codes[f"_code_{name}"] = F.when(
                    value.isNotNull(), F.coalesce(matched_code, F.lit(count))
                )
            else:
                # array_position returns 0 for an unseen category, which pmod maps to code `count`.
                position = F.array_position(
                    constant(self.classes[name], "array<string>"), value
                )
                codes[f"_code_{name}"] = F.pmod(position - 1, count + 1).cast("int")
        unseen_flags = [
            f"int({_code_column(name)} <=> {count})"
            for name, count in self.class_counts.items()
        ]
        return rows.withColumns(codes).withColumn(
            "unseen_count", F.expr("+".join(unseen_flags) or "0")
        )


@dataclass(frozen=True)
class EncoderFit:
    """Fitted encoders and the two tables that ``Encoders.load`` needs to restore them."""

    encoders: Encoders
    dictionary: DataFrame
    scaler: DataFrame


def fit(rows: DataFrame, schema: RowSchema = APPLICATIONS) -> EncoderFit:
    """Fit encoders and scaler on complete rows, in one pass for all features."""
    schema = schema.only(rows.columns)
    profile = profile_features(rows, schema)
    limit = len(schema.numeric_features) + MAX_INLINE_CATEGORIES
    entries = _collect_if_small(with_scale(profile), limit)
    if entries is not None:
        return _build_inline_fit(rows.sparkSession, entries, schema)
    dictionary, scaler = _build_encoder_tables(store(profile), schema)
    return EncoderFit(Encoders.load(dictionary, scaler), dictionary, scaler)


def fits_inline(categories: Sequence[str]) -> bool:
    """Return whether the categories are within the limits for inlining in a query plan."""
    return len(categories) <= MAX_INLINE_CATEGORIES and all(
        len(category.encode()) <= MAX_INLINE_CATEGORY_BYTES for category in categories
    )


def profile_features(
    rows: DataFrame, schema: RowSchema, by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per numeric feature and row counts per text feature category.

    Numeric features use an empty string as their category. Also supports streaming DataFrames.
    """
    numeric_cols = schema.numeric_features
    text_cols = schema.text_features
    value_exprs = ", ".join(
        [f"double({quoted(name)})" for name in numeric_cols] + ["0D"] * len(text_cols)
    )
    when_clauses = [
        f"WHEN {len(numeric_cols) + i} THEN {quoted(name)}"
        for i, name in enumerate(text_cols)
    ]
    category_expr = (
        f"CASE _slot {' '.join(when_clauses)} ELSE '' END" if text_cols else "''"
    )
    return (
        rows.selectExpr(
            *map(quoted, [*by, *text_cols]),
            f"posexplode(array({value_exprs})) AS (_slot, _x)",
        )
        .groupBy(*by, "_slot", F.expr(category_expr).alias("category"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("_x").alias("mean"),
            F.var_pop("_x").alias("variance"),
            F.min("_x").alias("low"),
            F.max("_x").alias("high"),
        )
        .withColumn(
            "feature",
            F.get(constant(numeric_cols + text_cols, "array<string>"), "_slot"),
        )
        .drop("_slot")
    )


def pool_moments(profiles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge a small number of numeric feature profiles into statistics for their combined rows."""
    sum_squares_expr = (
        "(total, p) -> total + p.row_count * (p.variance + pow(p.mean - mean, 2))"
    )
    return (
        profiles.groupBy("feature")
        .agg(
            F.collect_list(F.struct("row_count", "mean", "variance")).alias("parts"),
            F.sum("row_count").alias("row_count"),
            F.expr("sum(row_count * mean) / sum(row_count)").alias("mean"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *extra_aggs,
        )
        .withColumn(
            "variance", F.expr(f"aggregate(parts, 0D, {sum_squares_expr}) / row_count")
        )
        .drop("parts")
    )


def with_scale(profile: DataFrame) -> DataFrame:
    """Add ``std`` and ``scale`` to a feature profile.

    A constant feature uses its exact value as the mean to avoid floating-point error.
    """
    return profile.withColumns(
        {
            "mean": F.expr("IF(low = high, low, mean)"),
            "std": F.expr("IF(low = high, 0D, sqrt(variance))"),
            "scale": F.expr("IF(low = high OR variance = 0, 1D, sqrt(variance))"),
        }
    )


def encode_by_group(
    rows: DataFrame, by: Sequence[str], schema: RowSchema = APPLICATIONS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit and encode each group of complete rows separately; return rows, dictionary and scaler.

    Scaled values are rounded to nine decimals. The fitted parameters are joined to the rows, so
    no group has to be collected on a single node.
    """
    dictionary, scaler = _build_encoder_tables(
        store(profile_features(rows, schema, by)), schema, by
    )
    scales = scaler.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("feature", "mean", "scale"))).alias(
            "_scales"
        )
    )
    encoded_df = lookup_summary(rows, scales, by, "inner")
    feature_indices = {
        name: index for index, name in enumerate(sorted(schema.numeric_features))
    }
    for step in _SCALING_STEPS:
        step_exprs = {
            name: step.format(x=quoted(name), i=index)
            for name, index in feature_indices.items()
        }
        encoded_df = replace_columns(with_optimizer_barrier(encoded_df), step_exprs)
    encoded_df = with_optimizer_barrier(encoded_df.drop("_scales"))
    for name in schema.text_features:
        encoded_df = _join_codes(encoded_df, dictionary, name, by)
    encoded_df = replace_columns(
        encoded_df, {name: _code_column(name) for name in schema.text_features}
    )
    return encoded_df.selectExpr(*map(quoted, rows.columns)), dictionary, scaler


def _build_encoder_tables(
    profile: Stored, schema: RowSchema, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    is_text = F.col("feature").isin(schema.text_features)
    categories = Stored(profile.rows.filter(is_text), profile.row_count)
    dictionary = with_rank(categories, ["category"], [*by, "feature"]).select(
        *by, "feature", "category", F.expr("int(rank - 1) AS code"), "row_count"
    )
    scaler = with_scale(profile.rows.filter(~is_text))
    scaler = scaler.select(*by, "feature", "row_count", "mean", "std", "scale")
    return materialize(dictionary), scaler


def _build_inline_fit(
    spark: SparkSession, entries: list[dict], schema: RowSchema
) -> EncoderFit:
    classes: dict[str, list[str]] = {name: [] for name in schema.text_features}
    scales = dict.fromkeys(schema.numeric_features, Scale(0.0, 1.0))
    for entry in sorted(entries, key=lambda entry: entry["category"]):
        name = entry["feature"]
        if name in classes:
            entry["code"] = len(classes[name])
            classes[name].append(entry["category"])
        else:
            scales[name] = Scale(entry["mean"], entry["scale"])
    return EncoderFit(
        Encoders.inline(scales, classes),
        create_small_df(
            spark, [entry for entry in entries if "code" in entry], DICTIONARY_SCHEMA
        ),
        create_small_df(
            spark, [entry for entry in entries if "code" not in entry], SCALER_SCHEMA
        ),
    )


def _collect_if_small(categories_df: DataFrame, limit: int) -> list[dict] | None:
    """Collect the category rows, or return ``None`` if they exceed the row or byte limit."""
    category_within_limit = F.when(
        F.octet_length("category") <= MAX_INLINE_CATEGORY_BYTES, F.col("category")
    )
    entries = [
        row.asDict()
        for row in categories_df.withColumn("category", category_within_limit).take(
            limit + 1
        )
    ]
    if len(entries) > limit or any(entry["category"] is None for entry in entries):
        return None
    return entries


def _join_codes(
    rows: DataFrame, dictionary: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    codes = dictionary.filter(F.col("feature") == name).select(
        *by, F.col("category").alias(name), F.col("code").alias(f"_code_{name}")
    )
    return lookup_summary(rows, codes, [*by, name])


def _code_column(name: str) -> str:
    return quoted(f"_code_{name}")
