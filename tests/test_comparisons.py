"""Tests for edge cases in cross-run reports that randomly generated tables rarely cover."""

from judgeworks.learning.strengths import compute_deployment_strengths
from judgeworks.operators.comparisons import compare_consecutive_runs, worst_regressions
from judgeworks.operators.judge_checks import length_bias
from tests.support.awkward import EPOCH
from tests.support.warehouse import make_table_df


def make_eval_runs(spark, *run_ids):
    defaults = {"dataset_id": 1, "pv_deployment": "plain", "started_at": EPOCH}
    rows = [
        defaults | {"run_id": run_id, "ft_deployment": f"tuned-{run_id}"}
        for run_id in run_ids
    ]
    return make_table_df(spark, "eval_runs", rows)


def make_answer_scores(spark, *rows):
    columns = ("run_id", "record_index", "base_answer_score", "fine_tuned_answer_score")
    verdicts = [
        {"verdict_id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)
    ]
    return make_table_df(spark, "answer_scores", verdicts)


def test_runs_without_a_common_record_are_still_compared(spark):
    scores_df = make_answer_scores(
        spark, (1, 0, 0, 0.25), (3, 1, 0, 0.5), (4, 0, 0, 1.0), (4, 1, 0, 0.75)
    )
    comparison_df = compare_consecutive_runs(
        scores_df, make_eval_runs(spark, 1, 2, 3, 4)
    )
    assert sorted(comparison_df.collect()) == [
        (3, 1, 1, 0, 0, 0, 0, None),
        (4, 3, 1, 1, 1, 0, 0, 0.25),
    ]


def test_loss_that_rounds_to_zero_is_not_a_regression(spark):
    scores_df = make_answer_scores(
        spark, (1, 0, 0.5000001, 0.5), (1, 1, 0.3, 0.1), (1, 2, 0.9, 0.7)
    )
    regressions_df = worst_regressions(
        scores_df, make_table_df(spark, "saved_answers", [])
    )
    assert sorted(regressions_df.select("place", "verdict_id", "loss").collect()) == [
        (1, 1, 0.2),
        (2, 2, 0.2),
    ]


def test_length_bias_is_null_when_lengths_or_scores_are_constant(spark):
    answers = [
        {
            "run_id": 1,
            "record_index": i,
            "o4_pv_answer": "a" * (i + 1),
            "o4_ft_answer": "same",
        }
        for i in range(3)
    ]
    scores_df = make_answer_scores(
        spark, (1, 0, 0.1, 0.2), (1, 1, 0.1, 0.4), (1, 2, 0.1, 0.9)
    )
    bias_df = length_bias(
        scores_df,
        make_table_df(spark, "saved_answers", answers),
        make_eval_runs(spark, 1),
    )
    assert (
        bias_df.select("n", "correlation", "slope").collect() == [(3, None, None)] * 2
    )


def test_deployment_without_valid_comparisons_is_not_rated(spark):
    scores_df = make_answer_scores(spark, (1, 0, 0.5, 0.5), (2, 0, 0.5, 8.0))
    strengths_df = compute_deployment_strengths(
        scores_df, make_eval_runs(spark, 1, 2, 3)
    )
    assert sorted(strengths_df.collect()) == [
        ("plain", 1, 0.5, 1.0),
        ("tuned-1", 1, 0.5, 1.0),
    ]
