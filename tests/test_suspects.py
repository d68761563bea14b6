"""Tests for flagging suspected label flips, compared with a brute-force search of review sizes."""

import random

import pytest

from riskflow.operators import suspects
from riskflow.queries.label_checks import approx_suspicion_cutoff
from riskflow.settings import ReviewPolicy
from tests.support import make_df, collect_sorted_tuples

POLICY = ReviewPolicy(first_size=10, size_step=5)
SCHEMA = "id long, suspicion double, true_flip boolean, run string"

# Each value is (row count, review ranks of the true label flips).
RUNS = {
    "no flips": (52, []),
    "caught at once": (52, [1, 2]),
    "caught on the grid": (52, [3, 25]),
    "exactly the target is not enough": (52, [1, 2, 3, 4, 31]),
    "only all rows would do": (50, [47]),
    "too few rows to review any": (4, [1]),
}


def make_run_rows(run: str) -> list[tuple]:
    """Build shuffled rows whose id is their review rank, with scores tied in groups of three."""
    row_count, flip_ranks = RUNS[run]
    rows = [
        (rank, 1 - rank // 3 / 100, rank in flip_ranks, run)
        for rank in range(1, row_count + 1)
    ]
    return random.Random(0).sample(rows, row_count)


def expected_review_size(run: str) -> int:
    row_count, flip_ranks = RUNS[run]
    sufficient_sizes = (
        k
        for k in range(10, row_count, 5)
        if 5 * sum(rank <= k for rank in flip_ranks) > 4 * len(flip_ranks)
    )
    return next(sufficient_sizes, row_count // 5)


@pytest.mark.usefixtures("short_ranges")
@pytest.mark.parametrize("run", RUNS)
def test_flags_top_ranked_rows(spark, run):
    flagged_df = suspects.with_flags(
        make_df(spark, make_run_rows(run), SCHEMA), ["id"], POLICY
    )
    expected = sorted(
        (row[0], row[0] <= expected_review_size(run)) for row in make_run_rows(run)
    )
    assert collect_sorted_tuples(flagged_df, "id", "suspected_flip") == expected


@pytest.mark.usefixtures("short_ranges")
def test_review_size_is_tuned_per_run_and_ignores_unscored_rows(spark):
    rows = [row for run in RUNS for row in [*make_run_rows(run), (0, None, True, run)]]
    flagged_df = suspects.with_flags_by_group(
        make_df(spark, rows, SCHEMA), ["id"], ["run"], POLICY
    )
    expected = sorted(
        (run, rank, 0 < rank <= expected_review_size(run)) for rank, _, _, run in rows
    )
    assert collect_sorted_tuples(flagged_df, "run", "id", "suspected_flip") == expected


def test_suspicion_score_combines_error_disagreement_and_uncertainty(spark):
    cases = [
        (0, 0.0, 0.0, 0.0),
        (1, 0.0, 0.0, 0.65),
        (0, 0.5, 0.5, 0.425),
        (1, 0.0, 1.0, 0.675),
    ]
    df = make_df(spark, cases, "fraud_bool int, p_forest double, p_boosted double")
    assert collect_sorted_tuples(suspects.with_suspicion(df)) == sorted(cases)


def test_approx_cutoffs_flag_about_20_percent_of_each_run(spark, odd):
    scores_by_run = (
        odd.scored_records("workflow_name")
        .toPandas()
        .groupby("workflow_name")["suspicion"]
    )
    cutoffs = approx_suspicion_cutoff(spark, odd.folder).collect()
    assert len(cutoffs) == scores_by_run.ngroups
    for run, row_count, cutoff, flagged_count in cutoffs:
        run_scores = scores_by_run.get_group(run)
        assert (row_count, flagged_count) == (
            len(run_scores),
            (run_scores >= cutoff).sum(),
        )
        assert cutoff in set(run_scores)
        assert (run_scores > cutoff).sum() <= 0.205 * row_count + 1
        assert flagged_count >= 0.195 * row_count - 1
