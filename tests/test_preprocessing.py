"""Tests for cleaning, encoding and scaling on a schema other than the application table's."""

import statistics

import pytest
from pyspark.errors import PySparkException

from riskflow.errors import MissingColumnsError
from riskflow.operators import cleaning, encoding
from riskflow.queries.preprocessing import preprocess_fit_on_train
from riskflow.schema import APPLICATIONS, RowSchema
from tests.support import make_df, collect_sorted_tuples

CLAIMS_DDL = "claim long, bad int, `net.amount` double, age int, town string, old int, paid boolean"
CLAIMS = [
    (1, 0, 1e9 + 1, 7, "b", None, True),
    (2, 1, 1e9 + 2, 7, "\U0001f600", 5, None),
    (3, 0, 1e9 + 3, 7, "ｗ", 5, False),
    (4, 0, 1e9 + 4, 7, "B", 5, False),
    (5, 2, 1.0, 7, "only here", 5, False),
    (6, 0, 1.0, 999, "b", 5, False),
    (7, 0, float("nan"), 7, "b", 5, False),
    (8, 0, 1.0, 7, "N/A", 5, False),
]


@pytest.fixture(scope="module")
def claims(spark):
    return make_df(spark, CLAIMS, CLAIMS_DDL)


@pytest.fixture(scope="module")
def schema(claims):
    return RowSchema.of(
        claims, ["claim"], "bad", retired=["old"], sentinels={"age": 999}
    )


@pytest.fixture(params=["in the plan", "joined"])
def fitted(request, monkeypatch, claims, schema):
    """Fit encoders with a category dictionary that is inlined or treated as too large to inline."""
    if request.param == "joined":
        monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 2)
    return encoding.fit(cleaning.clean(claims, schema), schema)


def test_columns_are_classified_by_type(schema):
    assert schema.numeric_features == ["net.amount", "age"]
    assert schema.text_features == ["town"]


def test_cleaning_keeps_complete_rows_and_ignores_nulls_in_retired_columns(
    claims, schema
):
    cleaned_df = cleaning.clean(claims, schema)
    assert "old" not in cleaned_df.columns
    assert collect_sorted_tuples(cleaned_df, "claim") == [(1,), (2,), (3,), (4,)]
    assert cleaning.count_complete_rows(claims, schema) == (8, 4, 1)


def test_only_non_strict_cleaning_allows_missing_columns(claims, schema):
    with pytest.raises(MissingColumnsError, match="old, age"):
        cleaning.clean(claims.drop("old", "age"), schema)
    assert cleaning.clean(claims.drop("old", "age"), schema, strict=False).count() == 5
    with pytest.raises(MissingColumnsError, match="bad"):
        cleaning.clean(claims.drop("bad"), schema, strict=False)


def test_encoders_use_code_point_order_and_population_stddev(claims, schema, fitted):
    loaded_encoders = encoding.Encoders.load(fitted.dictionary, fitted.scaler)
    stddev = statistics.pstdev([1, 2, 3, 4])
    for encoders in (fitted.encoders, loaded_encoders):
        encoded_df = encoders.apply(cleaning.clean(claims, schema))
        _, _, amounts, ages, towns, paid = zip(*collect_sorted_tuples(encoded_df))
        assert amounts == pytest.approx([(n - 2.5) / stddev for n in (1, 2, 3, 4)])
        assert (ages, towns, paid) == (
            (0, 0, 0, 0),
            (1, 3, 2, 0),
            (True, None, False, False),
        )


def test_unseen_category_policies(spark, fitted):
    towns = enumerate(["b", "new town", None])
    df = make_df(spark, [{"claim": n, "town": town} for n, town in towns], CLAIMS_DDL)
    encoded_df = fitted.encoders.apply(df, unseen="keep")
    assert collect_sorted_tuples(encoded_df, "claim", "town", "unseen_count") == [
        (0, 1, 0),
        (1, 4, 1),
        (2, None, 0),
    ]
    assert collect_sorted_tuples(fitted.encoders.apply(df, unseen="skip"), "claim") == [
        (0,),
        (2,),
    ]
    with pytest.raises(PySparkException, match="unseen category: new town"):
        fitted.encoders.apply(df).collect()
    with pytest.raises(ValueError, match="policy"):
        fitted.encoders.apply(df, unseen="guess")


def test_fit_on_train_has_no_test_data_leakage(spark, odd):
    encoded_pdf = (
        preprocess_fit_on_train(spark, odd.folder)
        .toPandas()
        .set_index("application_id")
    )
    raw_pdf = odd.complete_base().toPandas().set_index("application_id")
    assert sorted(encoded_pdf.index) == sorted(raw_pdf.index)
    raw_pdf = raw_pdf.loc[encoded_pdf.index]
    train_pdf = raw_pdf[encoded_pdf["split"] == "train"]
    for name in APPLICATIONS.numeric_features:
        expected = (raw_pdf[name] - train_pdf[name].mean()) / (
            train_pdf[name].std(ddof=0) or 1
        )
        assert encoded_pdf[name].tolist() == pytest.approx(expected.tolist())
    for name in APPLICATIONS.text_features:
        codes = {value: code for code, value in enumerate(sorted(set(train_pdf[name])))}
        assert encoded_pdf[name].tolist() == [
            codes.get(value, len(codes)) for value in raw_pdf[name]
        ]
    assert set(raw_pdf["source"]) - set(train_pdf["source"])
