"""Interpretable text quality classifier based on a sparse rule ensemble (RuleFit).

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Each decision path in
a shallow random forest is a conjunctive rule over text statistics. Lasso logistic regression
selects a few of these rules, which are compiled into a single column expression. Scoring is a
row-wise projection with no Python UDFs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.literals import constant, quoted
from riskflow.llm.documents import doc_id, row_as_struct
from riskflow.llm.vectors import to_matrix
from riskflow.llm.words import WHITESPACE_PATTERN, text_or_empty
from riskflow.operators.layout import with_optimizer_barrier, repartition_small_input
from riskflow.settings import SEED
from riskflow.sources.scratch import materialize

ACCEPTANCE_THRESHOLD = 0.5

# Raw counts over the full ``text``, its ``words`` and its non-empty ``lines``.
_COUNTS = {
    "n_characters": "length(text)",
    "n_words": "size(words)",
    "n_lines": "size(lines)",
    "distinct_words": "size(array_distinct(words))",
    "distinct_lines": "size(array_distinct(lines))",
    "short_words": "size(filter(words, word -> length(word) BETWEEN 2 AND 3))",
    "doubled_words": "size(filter(words, (word, place) -> word = get(words, place + 1)))",
    "marks": "length(marks)",
    "capitals": r"length(regexp_replace(marks, '\\P{Lu}+', ''))",
    "digits": r"length(regexp_replace(marks, '\\P{N}+', ''))",
    "stops": "length(regexp_replace(marks, '[^.,]+', ''))",
}

# Features available to the rules. Ratios are 0 for empty text.
STATISTICS = {
    "words": "n_words",
    "characters_per_word": "n_characters / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "vocabulary_growth": "ln(1 + distinct_words) / ln(2 + n_words)",
    "repeated_line_share": "(n_lines - distinct_lines) / greatest(n_lines, 1)",
    "short_word_share": "short_words / greatest(n_words, 1)",
    "doubled_word_share": "doubled_words / greatest(n_words, 1)",
    "stops_per_word": "stops / greatest(n_words, 1)",
    "capital_share": "capitals / greatest(n_characters, 1)",
    "digit_share": "digits / greatest(n_characters, 1)",
    "symbol_share": "(marks - capitals - digits - stops) / greatest(n_characters, 1)",
}


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{quoted(self.statistic)} {'>' if self.above else '<='} {self.threshold:.17e}"

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. ``max_labelled_rows`` caps the training set, which is sampled by hash."""

    max_labelled_rows: int = 12_000
    trees: int = 24
    depth: int = 4
    penalty: float = 0.0005
    seed: int = SEED


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...] = ()

    def probability(self) -> Column:
        """Return the quality score as an expression over the ``STATISTICS`` columns."""
        terms = (
            f"IF({_rule_to_sql(rule)}, {weight:.17e}, 0)" for weight, rule in self.rules
        )
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept:.17e}", *terms]))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        payload = json.loads(text)
        rules = (
            (weight, tuple(map(Condition._make, rule)))
            for weight, rule in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from document text, joining on ``doc_id``.

    Labels other than 0 and 1 and labels with no matching document are ignored; duplicates count
    once. Unless both classes are present, the model predicts the smoothed positive rate.
    """
    sample_key = F.xxhash64("doc_id", F.lit(settings.seed))
    sampled_labels = (
        labels.select(doc_id(), F.col("quality").cast("double").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(sample_key, "doc_id", "label")
        .limit(settings.max_labelled_rows)
    )
    labelled = repartition_small_input(documents.select(doc_id(), "text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Train on one sorted partition so random sampling does not depend on the input partitioning.
    examples = materialize(
        with_statistics(labelled, sample_key.alias("draw"), F.col("label"))
    )
    examples = examples.orderBy(*examples.columns).limit(settings.max_labelled_rows)
    examples = materialize(examples.drop("draw")).coalesce(1)
    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    rules = _candidate_rules(examples, settings) if 0 < positives < total else []
    if not rules:
        return RuleEnsemble(math.log((positives + 1) / (total - positives + 1)))
    return _fit_lasso(examples, rules, settings.penalty)


def score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, a full-text ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Null text is scored as an empty string. Null and duplicate ids pass through unchanged, and all
    other columns are ignored.
    """
    scored = with_statistics(
        repartition_small_input(documents.select(doc_id(), "text")), F.col("doc_id")
    )
    scored = scored.select("doc_id", model.probability().alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def filter_by_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows that ``score`` classifies as good quality, preserving all columns."""
    features = with_statistics(
        repartition_small_input(documents), row_as_struct(documents).alias("row")
    )
    return features.filter(model.probability() >= ACCEPTANCE_THRESHOLD).select("row.*")


def with_statistics(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols`` and the ``STATISTICS`` features for each document."""
    text = text_or_empty()
    tokenized = documents.select(
        F.struct(*passthrough_cols).alias("carried"),
        text.alias("text"),
        F.array_remove(F.split(text, WHITESPACE_PATTERN), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # Stripping whitespace and lowercase or caseless letters leaves little to scan in prose.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    counts = tokenized.select(
        "carried", *(F.expr(sql).alias(name) for name, sql in _COUNTS.items())
    )
    feature_cols = (
        F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()
    )
    return with_optimizer_barrier(counts).select("carried.*", *feature_cols)


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule)


def _fit_lasso(examples: DataFrame, rules: list[Rule], penalty: float) -> RuleEnsemble:
    """Fit rule weights with lasso, keeping only the first of any rules matching the same examples.

    Rule features are not standardised, so low-support rules are effectively penalised more.
    """
    rule_matches = materialize(
        examples.select("label", _array_expr(map(_rule_to_sql, rules)).alias("holds"))
    )
    match_matrix = to_matrix(
        rule_matches.distinct().toArrow()["holds"].combine_chunks(), np.uint8
    )
    unique_indices = np.sort(
        np.unique(match_matrix, return_index=True, axis=1)[1]
    ).tolist()
    values = F.transform(
        constant(unique_indices, "array<int>"), lambda rule: F.get("holds", rule)
    )
    estimator = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
        maxIter=60,
    )
    model = estimator.fit(_with_features(rule_matches.coalesce(1), values))
    weighted = zip(
        model.coefficients.toArray().tolist(), (rules[i] for i in unique_indices)
    )
    selected = sorted(
        (pair for pair in weighted if pair[0]), key=lambda pair: -abs(pair[0])
    )
    return RuleEnsemble(model.intercept, tuple(selected))


def _array_expr(values: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(values)})")


def _with_features(examples: DataFrame, values: Column) -> DataFrame:
    return examples.select(
        "label", array_to_vector(values.cast("array<double>")).alias("features")
    )


def _candidate_rules(examples: DataFrame, settings: QualitySettings) -> list[Rule]:
    """Fit a shallow random forest and return the distinct rules of its nodes, shortest first."""
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=256,
        seed=settings.seed,
    )
    model = forest.fit(_with_features(examples, _array_expr(STATISTICS)))
    rules = {
        rule
        for tree in model.trees
        for rule in _extract_rules(tree._java_obj.rootNode(), {})
    }
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _extract_rules(node: Any, bounds: dict[tuple[str, bool], float]) -> Iterator[Rule]:
    """Yield the rule for each descendant of ``node``. Deeper splits override looser bounds."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    statistic = list(STATISTICS)[split.featureIndex()]
    threshold = split.threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        child_bounds = bounds | {(statistic, above): threshold}
        yield tuple(
            sorted(Condition(*key, value) for key, value in child_bounds.items())
        )
        yield from _extract_rules(child, child_bounds)
