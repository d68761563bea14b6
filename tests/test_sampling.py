"""Tests that sampling, splitting and shuffling are exact in size, unbiased and deterministic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskflow.errors import NotTrainableError
from riskflow.functions.draws import draw
from riskflow.operators import replay, sampling, splitting
from riskflow.queries import sampling as queries
from tests.support import configured, make_df, collect_sorted_tuples


def labelled(spark, label_counts: dict):
    """Build a DataFrame with the given number of rows per label."""
    labels = Counter(label_counts).elements()
    return make_df(spark, enumerate(labels), "application_id long, fraud_bool int")


def assert_uncorrelated(left, right) -> None:
    assert abs(left.rank().corr(right.rank())) < 5 / math.sqrt(len(left))


@pytest.mark.parametrize("partitions, broadcast_limit", [(1, "10MB"), (17, "-1")])
def test_quota_sample_selects_lowest_draws_per_stratum(
    spark, partitions, broadcast_limit
):
    df = spark.range(60_000).selectExpr("id", "IF(id < 6, id DIV 2, -1) AS stratum")
    draws = collect_sorted_tuples(df.select("stratum", draw(["id"], 7, "test"), "id"))
    ranks = Counter()
    stratum_sizes = Counter(row[0] for row in draws)
    expected = []
    for stratum, _, key in draws:
        ranks[stratum] += 1
        expected.append((key, ranks[stratum] <= stratum_sizes[stratum] // 2))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = sampling.with_quota_sample(
            df.repartition(partitions),
            ["id"],
            ["stratum"],
            lambda n: F.floor(n / 2),
            7,
            "test",
        )
        assert collect_sorted_tuples(result_df, "id", "sampled") == sorted(expected)


@pytest.mark.parametrize(
    "ratio, quotas",
    [(0.3, {0: 4, 1: 2}), (0.5, {0: 8, 1: 2}), (0, {}), (1, {0: 15, 1: 5, 7: 1})],
)
def test_replay_quotas_round_half_to_even(spark, ratio, quotas):
    old_df = labelled(spark, {0: 15, 1: 5, 7: 1, None: 9})
    assert (
        Counter(row.fraud_bool for row in replay.replayed(old_df, ratio).collect())
        == quotas
    )


def test_unlabelled_replay_quota_rounds_down(spark):
    assert (
        replay.replayed(labelled(spark, {0: 19}).drop("fraud_bool"), 0.3).count() == 5
    )


@pytest.mark.parametrize("ratio", [-0.1, 1.1, math.nan])
def test_merge_rejects_invalid_ratio(spark, ratio):
    with pytest.raises(ValueError, match="between 0 and 1"):
        replay.merge(labelled(spark, {0: 1}), None, ratio)


def test_merge_aligns_columns_by_name(spark):
    new_df = make_df(spark, [(1, "x")], "application_id long, only_new string")
    old_df = make_df(spark, [(1, 1), (None, 2)], "fraud_bool int, application_id long")
    assert collect_sorted_tuples(replay.merge(new_df, old_df, 1)) == [
        ("new", 1, "x", None),
        ("old", 1, None, 1),
    ]
    assert collect_sorted_tuples(replay.merge(new_df, None)) == [(1, "x")]


def test_stratified_replay_sample_is_exact_and_unbiased(spark, project):
    pdf = queries.replay_sample_stratified(spark, project.folder).toPandas()
    assert len(pdf) == project.base().where("fraud_bool IS NOT NULL").count()
    for _, group in pdf.groupby("fraud_bool"):
        assert set(group["class_rows"]) == {len(group)}
        assert {group["sampled"].sum(), *group["class_quota"]} == {
            round(3 * len(group) / 10)
        }
    assert_uncorrelated(pdf["sampled"], pdf["application_id"])


def test_each_unlabelled_file_gets_its_own_quota(spark, odd):
    pdf = queries.replay_sample_plain(spark, odd.folder).toPandas()
    assert {"a/b", "dirty"} & set(pdf["workflow_name"]) == {"a/b"}
    for _, group in pdf.groupby("workflow_name"):
        assert set(group["file_rows"]) == {len(group)}
        assert {group["sampled"].sum(), *group["quota"]} == {3 * len(group) // 10}


def test_bernoulli_sample_is_independent_of_other_rows(spark, project):
    full_df = queries.approx_replay_sample(spark, project.folder)
    pdf = full_df.toPandas()
    assert abs(pdf["sampled"].sum() - 0.3 * len(pdf)) < 5 * math.sqrt(0.21 * len(pdf))
    assert_uncorrelated(pdf["sampled"], pdf["application_id"])
    fraud_df = full_df.where("fraud_bool = 1")
    fraud_ids_df = make_df(
        spark, collect_sorted_tuples(fraud_df, "application_id"), "application_id long"
    )
    resampled_df = sampling.with_bernoulli_sample(fraud_ids_df, ["application_id"], 0.3)
    assert collect_sorted_tuples(resampled_df) == collect_sorted_tuples(
        fraud_df, "application_id", "sampled"
    )


@pytest.mark.parametrize(
    "honest, frauds, in_test", [(5, 5, {0: 2, 1: 1}), (96, 5, {0: 29, 1: 2})]
)
def test_split_rounds_test_size_up_and_fraud_count_half_down(
    spark, honest, frauds, in_test
):
    split_rows = splitting.with_split(labelled(spark, {0: honest, 1: frauds})).collect()
    assert len(split_rows) == honest + frauds
    assert (
        Counter(row.fraud_bool for row in split_rows if row.split == "test") == in_test
    )


def test_split_rejects_single_row_class(spark):
    with pytest.raises(NotTrainableError, match="1 frauds"):
        splitting.with_split(labelled(spark, {0: 9, 1: 1}))


def test_split_depends_on_seed_but_not_partitioning(spark, project):
    split_df = queries.stratified_split(spark, project.folder)
    pdf = split_df.toPandas()
    assert (pdf["split"] == "test").sum() == math.ceil(3 * len(pdf) / 10)
    assert_uncorrelated(pdf["split"], pdf["application_id"])
    repartitioned_df = split_df.select("application_id", "fraud_bool").repartition(5)
    assert collect_sorted_tuples(
        splitting.with_split(repartitioned_df)
    ) == collect_sorted_tuples(split_df)
    assert collect_sorted_tuples(
        splitting.with_split(repartitioned_df, seed=1)
    ) != collect_sorted_tuples(split_df)


def test_balanced_samples_keep_all_frauds_and_undersample_non_frauds(spark, project):
    pdf = queries.balanced_training_samples(spark, project.folder).toPandas()
    labels = dict(
        collect_sorted_tuples(project.complete_base(), "application_id", "fraud_bool")
    )
    fraud_ids = sorted(key for key, label in labels.items() if label == 1)
    assert pdf["application_id"].map(labels).tolist() == pdf["fraud_bool"].tolist()
    draws = pdf.groupby(["fraud_bool", "sample_no"]).agg(sorted)
    assert draws["draw_no"].tolist() == [list(range(1, len(fraud_ids) + 1))] * 200
    assert draws.loc[1, "application_id"].tolist() == [fraud_ids] * 100
    assert len(set(map(tuple, draws.loc[0, "application_id"]))) == 100
    assert pdf["application_id"].nunique() > 0.95 * len(labels)


@pytest.mark.parametrize("sizes, count", [({0: 2, 1: 6}, 12), ({0: 4}, 0)])
def test_balanced_samples_are_sized_by_minority_class(spark, sizes, count):
    assert sampling.sample_balanced_keys(labelled(spark, sizes), 3).count() == count


def test_shuffle_is_permutation_uncorrelated_with_source_and_id(spark, project):
    pdf = queries.shuffle_merged_rows(spark, project.folder).toPandas()
    assert sorted(pdf["position"]) == list(range(1, len(pdf) + 1))
    assert_uncorrelated(pdf["position"], pdf["application_id"])
    assert_uncorrelated(pdf["position"], pdf["data_source"])
