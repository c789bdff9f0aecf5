"""Queries that decode logged model replies."""

from pyspark.sql import DataFrame, SparkSession

from judgeworks.operators import outcomes, replies
from judgeworks.runtime.scratch import materialize, new_scratch_path
from judgeworks.sources.exports import clear_stale_run_partitions, read_json, write_json
from judgeworks.sources.tables import read_table, read_tables


def decode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decode every reply from the candidate models."""
    return replies.decode_answers(read_table(spark, data_dir, "model_calls"))


def decode_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decode every judge reply into a typed verdict."""
    return replies.decode_verdicts(read_table(spark, data_dir, "model_calls"))


def verdict_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types returned by the judge in each run."""
    return replies.verdict_key_profile(read_table(spark, data_dir, "model_calls"))


def evaluate_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated pairwise judge replies and determine the winner of each."""
    return replies.score_pairwise(
        read_table(spark, data_dir, "pairwise_replies").distinct()
    )


def build_judge_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the judge's input message for each record with two usable answers."""
    calls, records = read_tables(spark, data_dir, "model_calls", "question_records")
    return outcomes.build_judge_inputs(calls, records)


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluated record's status, identifying the failed stage if there is one."""
    return outcomes.record_statuses(read_table(spark, data_dir, "model_calls"))


def route_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw non-JSON replies as dead letters partitioned by run, and read the files back."""
    path = output_dir or new_scratch_path(spark, "quarantine")
    calls, records = read_tables(spark, data_dir, "model_calls", "question_records")
    dead_letters = materialize(
        outcomes.extract_logged_dead_letters(calls, records), "letters"
    )
    clear_stale_run_partitions(
        dead_letters, path, calls.select("run_id").distinct(), "json"
    )
    write_json(dead_letters, path, "run_id")
    return read_json(spark, path, dead_letters.schema)
