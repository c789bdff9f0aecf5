"""Tests for statistics and chart data, checked against hand-computed values and NumPy."""

import numpy as np
import pytest
from judgeworks.operators.judge_checks import review_sample
from judgeworks.vocabulary import SCORE_COLUMNS
from tests.support.warehouse import make_table_df


def make_answer_scores(spark, rows):
    columns = (*SCORE_COLUMNS.values(), "best_answer")
    keyed_rows = [
        {"verdict_id": i, "run_id": 1, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]
    return make_table_df(spark, "answer_scores", keyed_rows)


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


@pytest.fixture
def five(spark):
    return make_answer_scores(
        spark,
        [
            (0.8, 0.1, 0.9, "fine_tuned_answer"),
            (1.0, 0.2, 0.2, "reference_answer"),
            (0.5, 0.7, 0.6, "base_answer"),
            (0.7, 1.0, 0.0, "reference_answer"),
            (0.0, None, 0.8, None),
        ],
    )


def test_review_sample_is_uniform_and_independent_of_row_order(spark):
    scores_df = make_answer_scores(spark, [(0.5,)] * 2000)
    sampled_ids = collect_column(
        review_sample(scores_df, size=500), "verdict_id", "pick_no"
    )
    shuffled_df = scores_df.repartition(7).sortWithinPartitions(
        "verdict_id", ascending=False
    )
    assert (
        collect_column(review_sample(shuffled_df, size=500), "verdict_id", "pick_no")
        == sampled_ids
    )
    assert np.histogram(sampled_ids, 4, (0, 2000))[0] == pytest.approx(
        [125] * 4, abs=30
    )
