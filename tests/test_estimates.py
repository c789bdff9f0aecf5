"""Test approximate queries, sampling and fitted models against their statistical guarantees."""

import math
from collections import Counter

import numpy as np
import pytest

from judgeworks.plans.calls import queries as calls
from judgeworks.plans.comparisons import queries as comparisons
from judgeworks.plans.models import queries as models
from judgeworks.plans.statements import expand_includes
from judgeworks.vocabulary import CANDIDATES
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, collect_rows

PAIRWISE_GAINS_SQL = """
    SELECT ft_deployment, pv_deployment, fine_tuned - base AS gain
    FROM {{finite_scores}} JOIN eval_runs USING (run_id)
    WHERE base BETWEEN 0 AND 1 AND fine_tuned BETWEEN 0 AND 1
"""


def run_sql(warehouse, sql):
    return warehouse.sql(expand_includes(sql))


def assert_within_rank_error(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_approximate_latency_percentiles(spark, warehouse):
    groups = warehouse.sql(
        """SELECT deployment, stage, count(*) AS n, max(latency_ms) AS max_ms,
            list(latency_ms) AS latencies
        FROM (SELECT DISTINCT * FROM model_calls)
        WHERE success AND latency_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    result = calls.latency_percentiles_approx(spark, warehouse.dir)
    assert_same_rows(result.select("deployment", "stage", "n", "max_ms"), groups)
    for row, group in zip(collect_rows(result.orderBy("deployment", "stage")), groups):
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert_within_rank_error(row[name], group["latencies"], quantile, 0.002)


def test_approximate_question_coverage(spark, warehouse):
    exact = warehouse.sql(
        """SELECT if(grouping(r.ft_deployment) = 1, 'all', 'deployment') AS grain,
            coalesce(r.ft_deployment, '') AS ft_deployment, count(*) AS n_answers,
            count(DISTINCT extracted_question) AS n_questions
        FROM saved_answers JOIN eval_runs AS r USING (run_id)
        WHERE extracted_question <> '' AND o4_ft_answer <> ''
        GROUP BY ROLLUP (r.ft_deployment) HAVING count(*) > 0 ORDER BY 1, 2"""
    )
    result = comparisons.question_coverage_approx(spark, warehouse.dir)
    assert_same_rows(result.drop("n_questions"), exact)
    for row, exact_row in zip(
        collect_rows(result.orderBy("grain", "ft_deployment")), exact
    ):
        assert row["n_questions"] == pytest.approx(
            exact_row["n_questions"], rel=0.05, abs=2
        )


def test_review_sample_covers_every_stratum(spark, warehouse):
    known_labels = {label: label for label in CANDIDATES}
    stratum_by_verdict = {
        v["verdict_id"]: (v["run_id"], known_labels.get(v["best_answer"], "other"))
        for v in warehouse.rows("answer_scores")
    }
    sizes = Counter(stratum_by_verdict.values())
    sampled = group_rows(
        collect_rows(comparisons.review_sample(spark, warehouse.dir)),
        "run_id",
        "stratum",
    )
    assert sampled.keys() == sizes.keys()
    for stratum, rows in sampled.items():
        assert (
            sorted(row["pick_no"] for row in rows) == [1, 2, 3, 4, 5][: sizes[stratum]]
        )
        assert len({row["verdict_id"] for row in rows}) == len(rows)
        assert {stratum_by_verdict[row["verdict_id"]] for row in rows} == {stratum}
        assert {row["n_stratum"] for row in rows} == {sizes[stratum]}
        assert sum(row["weight"] for row in rows) == pytest.approx(sizes[stratum])


def test_bootstrap_matches_row_level_resampling(spark, warehouse):
    pairs_by_deployment = group_rows(
        run_sql(warehouse, PAIRWISE_GAINS_SQL), "ft_deployment"
    )
    result = collect_rows(models.bootstrap_mean_gain(spark, warehouse.dir))
    assert len(result) == len(pairs_by_deployment)
    for row in result:
        gains = np.sort(
            [pair["gain"] for pair in pairs_by_deployment[row["ft_deployment"],]]
        )
        assert row["n_pairs"] == len(gains)
        assert row["mean_gain"] == pytest.approx(gains.mean(), abs=1e-12)
        if len(gains) < 30:
            assert row["ci_low"] is None and row["ci_high"] is None
            continue
        means = (
            np.random.default_rng(1).choice(gains, (10_000, len(gains))).mean(axis=1)
        )
        bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995])
        assert bounds[0] <= row["ci_low"] <= bounds[1]
        assert bounds[2] <= row["ci_high"] <= bounds[3]


def test_strengths_equate_expected_and_observed_points(spark, warehouse):
    ratings = {
        r["deployment"]: r
        for r in collect_rows(models.deployment_strengths(spark, warehouse.dir))
    }
    game_counts = Counter()
    observed_points = Counter()
    expected_points = Counter()
    for game in run_sql(
        warehouse, PAIRWISE_GAINS_SQL + "AND ft_deployment <> pv_deployment"
    ):
        tuned, base, gain = game.values()
        for deployment, opponent, margin in ((tuned, base, gain), (base, tuned, -gain)):
            game_counts[deployment] += 1
            observed_points[deployment] += (np.sign(margin) + 1) / 2
            expected_points[deployment] += 1 / (
                1 + ratings[opponent]["strength"] / ratings[deployment]["strength"]
            )
    assert ratings.keys() == game_counts.keys()
    for name, row in ratings.items():
        assert (row["n_games"], row["points"]) == (
            game_counts[name],
            observed_points[name],
        )
        prior_term = row["strength"] / (row["strength"] + 1)
        assert expected_points[name] + prior_term == pytest.approx(
            observed_points[name] + 0.5, abs=1e-9
        )


def test_fitted_ability_and_saved_ease_minimise_loss(spark, warehouse, tmp_path):
    observations = run_sql(
        warehouse,
        """SELECT * FROM (
            SELECT dataset_id, record_index, unnest([ft_deployment, pv_deployment]) AS deployment,
                unnest([fine_tuned, base]) AS score
            FROM {{finite_scores}} JOIN eval_runs USING (run_id)
        ) WHERE record_index IS NOT NULL AND score BETWEEN 0 AND 1""",
    )
    result = models.difficulty_adjusted_scores(spark, warehouse.dir, str(tmp_path))
    fitted = {row["deployment"]: row for row in collect_rows(result)}
    ease_rows = collect_rows(spark.read.parquet(f"{tmp_path}/question_ease"))
    ease = {(row["dataset_id"], row["record_index"]): row["ease"] for row in ease_rows}
    for obs in observations:
        ability = fitted[obs["deployment"]]["ability"]
        obs["residual"] = (
            obs["score"] - ability - ease[obs["dataset_id"], obs["record_index"]]
        )

    # The loss is strictly convex, so a zero gradient identifies the global minimum.
    by_question = group_rows(observations, "dataset_id", "record_index")
    by_deployment = group_rows(observations, "deployment")
    assert (len(by_question), len(by_deployment)) == (len(ease_rows), len(fitted))
    for question, rows in by_question.items():
        assert sum(row["residual"] for row in rows) == pytest.approx(
            ease[question], abs=1e-9
        )
    for (name,), rows in by_deployment.items():
        assert sum(row["residual"] for row in rows) == pytest.approx(0, abs=1e-9)
        assert fitted[name]["n"] == len(rows)
        assert fitted[name]["raw_mean"] == pytest.approx(
            np.mean([row["score"] for row in rows])
        )


def test_rubric_weights_match_least_squares(spark, warehouse):
    examples = run_sql(
        warehouse,
        """SELECT candidate, score, [1, fidelity, accuracy, coverage, clarity] AS terms
        FROM (SELECT DISTINCT * FROM rubric_marks)
        JOIN {{rubric_scores}} USING (verdict_id, candidate)
        JOIN {{candidate_scores}} USING (verdict_id, candidate)
        WHERE total IS NOT NULL AND cap = 1 AND score BETWEEN 0 AND 1""",
    )
    result = models.learn_rubric_weights(spark, warehouse.dir)
    expected = []
    for (candidate,), rows in group_rows(examples, "candidate").items():
        features, scores = (
            np.array([row[name] for row in rows]) for name in ("terms", "score")
        )
        weights, _, rank, _ = np.linalg.lstsq(features, scores)
        fit = [*weights, math.sqrt(np.mean((features @ weights - scores) ** 2))]
        fit = fit if rank == 5 else [None] * 6
        expected.append(dict(zip(result.columns, [candidate, len(rows), *fit])))
    assert_same_rows(result, expected, tolerance=1e-7)


def test_every_held_out_example_gets_a_prediction(spark, warehouse):
    expected = run_sql(
        warehouse,
        """SELECT run_id, record_index, candidate, score FROM (
            SELECT * FROM {{candidate_scores}} JOIN saved_answers USING (run_id, record_index)
            QUALIFY rank() OVER (PARTITION BY run_id, record_index ORDER BY verdict_id DESC) = 1
        ) WHERE record_index % 5 = 0 AND score BETWEEN 0 AND 1 AND CASE candidate
            WHEN 'base_answer' THEN o4_pv_answer WHEN 'fine_tuned_answer' THEN o4_ft_answer
        END <> ''""",
    )
    result = models.predict_judge_score(spark, warehouse.dir)
    assert_same_rows(result.drop("predicted"), expected)
    assert all(0 <= row["predicted"] <= 1 for row in collect_rows(result))


def test_score_model_beats_mean_baseline_on_held_out_answers(spark, sample, tmp_path):
    rows = collect_rows(models.predict_judge_score(spark, sample.dir, str(tmp_path)))
    report = spark.read.json(f"{tmp_path}/held_out_error").first()
    rmse = math.sqrt(np.mean([(row["score"] - row["predicted"]) ** 2 for row in rows]))
    assert report.n_training >= 1000
    assert report.model_rmse == pytest.approx(rmse)
    assert rmse <= 0.7 * report.training_mean_rmse


def test_themes_cover_all_low_scoring_verdicts(spark, warehouse):
    low_scores = run_sql(
        warehouse,
        "SELECT fine_tuned FROM {{finite_scores}} WHERE fine_tuned BETWEEN 0 AND 0.6",
    )
    themes = collect_rows(
        models.cluster_judge_reasoning(spark, warehouse.dir).orderBy("theme")
    )
    sizes = [theme["n_verdicts"] for theme in themes]
    assert [theme["theme"] for theme in themes] == list(range(1, len(themes) + 1))
    assert sizes == sorted(sizes, reverse=True)
    assert sum(sizes) == len(low_scores)
    total_score = sum(theme["n_verdicts"] * theme["mean_score"] for theme in themes)
    assert total_score == pytest.approx(sum(row["fine_tuned"] for row in low_scores))
