"""Test model fitting on small tables with known solutions and synthetic judge reasoning."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from judgeworks.learning.bootstrap import bootstrap_mean_gain
from judgeworks.learning.difficulty import fit_difficulty
from judgeworks.learning.rubric_weights import fit_rubric_weights
from judgeworks.learning.score_model import train_and_validate
from judgeworks.learning.strengths import (
    compute_deployment_strengths,
    fit_bradley_terry,
)
from judgeworks.learning.themes import cluster_reasoning
from judgeworks.operators.rubric import CRITERIA
from judgeworks.sources.tables import read_tables
from tests.support.warehouse import make_table_df

RUN = {"run_id": 1, "dataset_id": 1, "ft_deployment": "tuned", "pv_deployment": "plain"}


@pytest.mark.parametrize("games", [1, 1e3, 1e7, 1e11])
@pytest.mark.parametrize("seed", range(5))
def test_bradley_terry_converges_across_game_counts(games, seed):
    rng = np.random.default_rng(seed)
    wins = np.rint(rng.random((12, 12)) * games) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(wins, 0)
    wins[:, 0] = 0
    row_idx, col_idx = np.triu_indices(12, 1)
    strength = fit_bradley_terry(
        row_idx, col_idx, wins[row_idx, col_idx], wins[col_idx, row_idx]
    )
    expected_wins = ((wins + wins.T) / (1 + strength / strength[:, None])).sum(axis=1)
    expected_with_prior = expected_wins + strength / (strength + 1)
    assert expected_with_prior == pytest.approx(
        wins.sum(axis=1) + 0.5, rel=1e-9, abs=games * 1e-14
    )


def test_models_scale_to_many_deployments_sharing_questions(spark):
    abilities = {f"tuned-{n}": 0.2 + n % 5 / 10 for n in range(6000)}
    runs = [
        RUN | {"run_id": n, "ft_deployment": name} for n, name in enumerate(abilities)
    ]
    verdicts = [
        {"verdict_id": 2 * n + index, "run_id": n, "record_index": index}
        | {"base_answer_score": 0.45 + ease, "fine_tuned_answer_score": ability + ease}
        for n, ability in enumerate(abilities.values())
        for index, ease in enumerate([-0.1, 0.1])
    ]
    tables = make_table_df(spark, "answer_scores", verdicts), make_table_df(
        spark, "eval_runs", runs
    )
    fitted = dict(
        fit_difficulty(*tables).abilities.select("deployment", "ability").collect()
    )
    assert fitted == pytest.approx(abilities | {"plain": 0.45})

    ratings = {
        row.deployment: row for row in compute_deployment_strengths(*tables).collect()
    }
    for row in map(ratings.get, abilities):
        opponent_strengths = [1, *[ratings["plain"].strength] * 2]
        expected = sum(
            row.strength / (row.strength + other) for other in opponent_strengths
        )
        assert row.points + 0.5 == pytest.approx(expected)


@pytest.mark.parametrize(
    ("clarity", "determined"),
    [
        (lambda m: m[3], True),
        (lambda m: 0.1, False),
        (lambda m: (m[0] + m[1]) / 2, False),
    ],
)
def test_rubric_weights_are_recovered_unless_marks_are_collinear(
    spark, clarity, determined
):
    weights = [2.0, 0.5, 0.0, 1.0]
    marks = [
        [*row[:3], clarity(row)]
        for row in np.random.default_rng(0).uniform(0, 0.25, (40, 4))
    ]
    mark_rows = [
        {"verdict_id": i, "candidate": "base_answer", **dict(zip(CRITERIA, row))}
        for i, row in enumerate(marks)
    ]
    score_rows = [
        {"verdict_id": i, "run_id": 1, "base_answer_score": 0.1 + np.dot(weights, row)}
        for i, row in enumerate(marks)
    ]
    tables = make_table_df(spark, "rubric_marks", mark_rows), make_table_df(
        spark, "answer_scores", score_rows
    )
    fit = list(fit_rubric_weights(*tables).first()[2:])
    assert fit == (
        pytest.approx([0.1, *weights, 0], abs=1e-7) if determined else [None] * 6
    )


def test_bootstrap_of_two_values_is_binomial_and_deterministic(spark):
    rows = [
        {"run_id": 1, "base_answer_score": 0.0, "fine_tuned_answer_score": 0.0}
    ] * 29
    scores_df = make_table_df(
        spark, "answer_scores", [*rows, rows[0] | {"fine_tuned_answer_score": 1.0}]
    )
    runs_df = make_table_df(spark, "eval_runs", [RUN])
    row = bootstrap_mean_gain(scores_df, runs_df).first()
    assert (row.ci_low, row.ci_high) == (0.0, 3 / 30)
    assert bootstrap_mean_gain(scores_df.repartition(5), runs_df).first() == row


def test_bootstrap_does_not_round_small_gains(spark):
    rows = [
        {"run_id": 1, "base_answer_score": 0.0, "fine_tuned_answer_score": 0.0}
    ] * 29
    scores_df = make_table_df(
        spark, "answer_scores", [*rows, rows[0] | {"fine_tuned_answer_score": 0.0002}]
    )
    row = bootstrap_mean_gain(
        scores_df, make_table_df(spark, "eval_runs", [RUN])
    ).first()
    assert (row.ci_low, row.ci_high) == (0, pytest.approx(0.0006 / 30))


def test_bootstrap_split_across_blocks_matches_normal_interval(spark):
    gains = 0.5 + np.random.default_rng(0).random(900) / 1000
    rows = [
        {"run_id": 1, "base_answer_score": 0.0, "fine_tuned_answer_score": g}
        for g in gains
    ]
    tables = make_table_df(spark, "answer_scores", rows), make_table_df(
        spark, "eval_runs", [RUN]
    )
    row = bootstrap_mean_gain(*tables, values_per_block=50).first()
    z_scores = (np.array([row.ci_low, row.ci_high]) - gains.mean()) / (gains.std() / 30)
    assert z_scores == pytest.approx([-1.96, 1.96], abs=0.2)


def test_predictions_are_independent_of_held_out_scores_and_partitioning(
    spark, sample, tmp_path
):
    answers_df, verdicts_df = read_tables(
        spark, sample.dir, "saved_answers", "answer_scores"
    )
    score = col("base_answer_score")
    flipped_df = verdicts_df.withColumn(
        "base_answer_score",
        when(col("record_index") % 5 == 0, 1 - score).otherwise(score),
    )
    baseline_df = train_and_validate(
        answers_df, verdicts_df, f"{tmp_path}/first"
    ).predictions
    perturbed_df = train_and_validate(
        answers_df.repartition(3), flipped_df, f"{tmp_path}/second"
    ).predictions
    assert sorted(perturbed_df.drop("score").collect()) == sorted(
        baseline_df.drop("score").collect()
    )


def test_clustering_recovers_known_themes(spark):
    rng = random.Random(0)
    theme_phrases = [
        ["omits deadline", "skips limit", "forgets exemption"],
        ["wrong rate", "incorrect amount", "false total"],
        ["rambling prose", "vague wording", "messy layout"],
    ]
    reasons = [
        ". ".join(rng.sample(phrases, 2))
        for size, phrases in zip((90, 60, 30), theme_phrases)
        for _ in range(size)
    ]
    rows = [
        {"fine_tuned_answer_score": 0.3, "fine_tuned_answer_scoring_reasoning": reason}
        for reason in [*reasons, None, "It is."]
    ]
    themes_df = cluster_reasoning(
        make_table_df(spark, "answer_scores", rows), n_themes=3
    ).orderBy("theme")
    assert [row.n_verdicts for row in themes_df.collect()] == [90, 60, 30, 2]
    for row, phrases in zip(themes_df.collect(), theme_phrases):
        assert set(row.top_terms.split(", ")) == set(" ".join(phrases).split())


def test_identical_reasons_form_single_theme(spark):
    row = {
        "fine_tuned_answer_score": 0.3,
        "fine_tuned_answer_scoring_reasoning": "Too short.",
    }
    (theme,) = cluster_reasoning(
        make_table_df(spark, "answer_scores", [row] * 3)
    ).collect()
    assert (theme.n_verdicts, theme.pct, theme.typical_reason) == (
        3,
        100.0,
        "Too short.",
    )


def test_theme_summary_uses_most_frequent_reason(spark):
    reasons = ["Wrong rate."] * 3 + ["A wrong rate!"] + ["Wrong amount."] * 2
    rows = [
        {"fine_tuned_answer_score": 0.3, "fine_tuned_answer_scoring_reasoning": reason}
        for reason in reasons
    ]
    theme = cluster_reasoning(
        make_table_df(spark, "answer_scores", rows), n_themes=1, n_terms=2
    ).first()
    assert (theme.top_terms, theme.typical_reason) == ("wrong, rate", "Wrong rate.")
