"""Summaries, reconciliation and exports of saved runs."""

from pyspark.sql import DataFrame, SparkSession

from judgeworks.operators import grounding, saved_runs
from judgeworks.runtime.scratch import new_scratch_path
from judgeworks.sources import exports
from judgeworks.sources.tables import read_table, read_tables

_SAVED_TABLES = ("saved_answers", "answer_scores", "bad_responses")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved run: records, successes, dead letters and time per record."""
    return saved_runs.run_summary(
        *read_tables(spark, data_dir, *_SAVED_TABLES, "eval_runs")
    )


def reconcile_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's saved tables and count records with no verdict or dead letter."""
    return saved_runs.reconcile_records(*read_tables(spark, data_dir, *_SAVED_TABLES))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and populated columns in each run's saved tables."""
    return saved_runs.table_shapes(
        {t: read_table(spark, data_dir, t) for t in _SAVED_TABLES}
    )


def unanswered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List saved records with no base answer, flagging those that have a dead letter."""
    answers, dead_letters = read_tables(
        spark, data_dir, "saved_answers", "bad_responses"
    )
    return saved_runs.unanswered_records(answers, dead_letters)


def audit_answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text and numbers in each saved answer that do not appear in its input."""
    return grounding.audit_grounding(read_table(spark, data_dir, "saved_answers"))


def write_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export verdicts as CSV partitioned by run, and read the files back."""
    path = output_dir or new_scratch_path(spark, "scores")
    verdicts = read_table(spark, data_dir, "answer_scores")
    exports.write_scores(verdicts, path)
    return exports.read_csv(spark, path, verdicts.schema)


def write_dead_letter_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export dead letters as JSON partitioned by run, and read the files back."""
    path = output_dir or new_scratch_path(spark, "dead-letters")
    dead_letters = read_table(spark, data_dir, "bad_responses")
    exports.write_json(dead_letters, path, "run_id")
    return exports.read_json(spark, path, dead_letters.schema)
