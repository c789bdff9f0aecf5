"""Evaluation queries over the warehouse's records and saved answers.

Queries that call models default to offline mock clients. Pass a ``setup`` to use another client.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeworks.clients.prompts import MARKS_PROMPT, PAIRWISE_PROMPT
from judgeworks.clients.setup import DRY_RUN_SETUP, UNTHROTTLED_POLICY, EvaluationSetup
from judgeworks.clients.stand_in import (
    FlakyMockClient,
    MeteredMockClient,
    StageMockClient,
)
from judgeworks.jobs.detailed_judging import run_rubric_scoring, run_pairwise_judging
from judgeworks.jobs.evaluate import evaluate_with_shared_prompt
from judgeworks.jobs.rebuild import rebuild_logged_runs, rejudge_saved_answers
from judgeworks.jobs.resume import resume_stopped_runs
from judgeworks.operators import evaluation
from judgeworks.operators.replies import with_decoded_reply
from judgeworks.runtime.scratch import new_scratch_path
from judgeworks.sources.tables import read_table, read_tables
from judgeworks.vocabulary import (
    ANSWER_COLUMNS,
    CRITERIA,
    DEAD_LETTER_COLUMNS,
    DEFECTS,
    SCORE_COLUMNS,
)

_SCORE_COLUMN_NAMES = tuple(SCORE_COLUMNS.values())
_PAIRWISE_SETUP = replace(
    DRY_RUN_SETUP, judge_model="pairwise_judge", judge_prompt=PAIRWISE_PROMPT
)
_RUBRIC_SETUP = replace(DRY_RUN_SETUP, judge_model="rubric", judge_prompt=MARKS_PROMPT)
# The next two setups leave the model names empty because each run specifies its own.
_RESUME_SETUP = EvaluationSetup(StageMockClient(), "", "", policy=UNTHROTTLED_POLICY)
_METERED_SETUP = EvaluationSetup(
    MeteredMockClient(),
    "",
    "",
    policy=replace(UNTHROTTLED_POLICY, max_workers=8, max_attempts=3),
)
_FLAKY_SETUP = replace(
    DRY_RUN_SETUP,
    client=FlakyMockClient(),
    policy=replace(UNTHROTTLED_POLICY, max_attempts=3),
)


def generate_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = DRY_RUN_SETUP,
) -> DataFrame:
    """Generate fine-tuned and base answers for every record, keeping failed calls in the output."""
    records = read_table(spark, data_dir, "question_records")
    path = output_dir or new_scratch_path(spark, "replies")
    return evaluation.generate_candidates(records, setup, path).drop(
        "attempts", "history"
    )


def generate_with_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = _FLAKY_SETUP,
) -> DataFrame:
    """Generate a fine-tuned answer for every record, retrying transient failures."""
    records = read_table(spark, data_dir, "question_records")
    path = output_dir or new_scratch_path(spark, "replies")
    replies = evaluation.generate_replies(records, setup, setup.ft_model, path)
    return replies.select("record_id", "attempts", "success", "content", "error")


def judge_saved_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = DRY_RUN_SETUP,
) -> DataFrame:
    """Rerun the judge on saved answers without regenerating them."""
    answers = read_table(spark, data_dir, "saved_answers")
    judged = rejudge_saved_answers(
        answers, output_dir or new_scratch_path(spark, "results"), setup
    )
    return judged.select(
        "run_id", "record_index", "status", "best_answer", *_SCORE_COLUMN_NAMES
    )


def judge_saved_pairwise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = _PAIRWISE_SETUP,
) -> DataFrame:
    """Run the pairwise judge on each saved fine-tuned answer and its reference answer."""
    answers = read_table(spark, data_dir, "saved_answers")
    judged = run_pairwise_judging(
        answers, output_dir or new_scratch_path(spark, "two-way"), setup
    )
    return judged.drop(*DEAD_LETTER_COLUMNS)


def judge_rubric_marks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = _RUBRIC_SETUP,
) -> DataFrame:
    """Score each verdict's answers on the four rubric criteria and save the marks."""
    tables = read_tables(spark, data_dir, "answer_scores", "saved_answers")
    marks = run_rubric_scoring(
        *tables, output_dir or new_scratch_path(spark, "marks"), setup
    )
    return marks.select(
        "verdict_id", "candidate", "status", *CRITERIA, *DEFECTS, "total", "is_best"
    )


def evaluate_shared_prompt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = DRY_RUN_SETUP,
) -> DataFrame:
    """Evaluate each dataset using the prompt from its first record, and return the summary."""
    records = read_table(spark, data_dir, "question_records")
    result = evaluate_with_shared_prompt(
        records, output_dir or new_scratch_path(spark, "results"), setup
    )
    return result.summary.drop("scores_shape", "answers_shape")


def evaluate_logged_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and save every run's results from the call log, without calling any model."""
    tables = read_tables(
        spark, data_dir, "eval_runs", "question_records", "model_calls"
    )
    outcomes = rebuild_logged_runs(
        *tables, output_dir or new_scratch_path(spark, "results")
    )
    return outcomes.select(
        "run_id",
        "record_id",
        "record_index",
        "status",
        "extracted_question",
        *ANSWER_COLUMNS,
        "best_answer",
        *_SCORE_COLUMN_NAMES,
    )


def resume_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setup: EvaluationSetup = _RESUME_SETUP,
) -> DataFrame:
    """Resume stopped runs, evaluating only records without a successful outcome."""
    tables = read_tables(
        spark, data_dir, "eval_runs", "question_records", "model_calls"
    )
    merged = resume_stopped_runs(
        *tables, output_dir or new_scratch_path(spark, "outcomes"), setup
    )
    return merged.select(
        "run_id",
        "record_id",
        "previous_status",
        "status",
        "n_new_calls",
        *_SCORE_COLUMN_NAMES,
    )
