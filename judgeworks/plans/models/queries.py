"""Queries that fit a model to the verdicts."""

from pyspark.sql import DataFrame, SparkSession

from judgeworks.learning import (
    bootstrap,
    difficulty,
    rubric_weights,
    score_model,
    strengths,
    themes,
)
from judgeworks.runtime.scratch import new_scratch_path
from judgeworks.sources.tables import read_table, read_tables


def deployment_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all deployments on a common scale from their head-to-head results."""
    verdicts, runs = read_tables(spark, data_dir, "answer_scores", "eval_runs")
    return strengths.compute_deployment_strengths(verdicts, runs)


def difficulty_adjusted_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each deployment's difficulty-adjusted ability and save per-question easiness."""
    fit = difficulty.fit_difficulty(
        *read_tables(spark, data_dir, "answer_scores", "eval_runs")
    )
    fit.eases.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'difficulty')}/question_ease"
    )
    return fit.abilities


def bootstrap_mean_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each fine-tuned deployment's mean gain."""
    verdicts, runs = read_tables(spark, data_dir, "answer_scores", "eval_runs")
    return bootstrap.bootstrap_mean_gain(verdicts, runs)


def learn_rubric_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective weight of each rubric criterion in the judge's total scores."""
    marks, verdicts = read_tables(spark, data_dir, "rubric_marks", "answer_scores")
    return rubric_weights.fit_rubric_weights(marks, verdicts)


def predict_judge_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict judge scores from text; save the model and its held-out error."""
    path = output_dir or new_scratch_path(spark, "score-model")
    answers, verdicts = read_tables(spark, data_dir, "saved_answers", "answer_scores")
    validation = score_model.train_and_validate(answers, verdicts, f"{path}/model")
    validation.errors.write.json(f"{path}/held_out_error")
    return validation.predictions


def cluster_judge_reasoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the judge's reasoning for low fine-tuned scores into themes."""
    return themes.cluster_reasoning(read_table(spark, data_dir, "answer_scores"))
