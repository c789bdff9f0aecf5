"""Rebuild results from logged replies or saved answers, without regenerating the answers."""

from pyspark.sql import DataFrame

from judgeworks.clients.setup import EvaluationSetup
from judgeworks.jobs.results import outcome_count_aggregates, result_files
from judgeworks.operators.evaluation import judge_answers
from judgeworks.operators.outcomes import (
    extract_dead_letters,
    build_outcomes_from_log,
    extract_verdicts,
)
from judgeworks.operators.records import prepare_records
from judgeworks.runtime.scratch import materialize
from judgeworks.sources.exports import repartition_and_sort
from judgeworks.sources.result_folders import write_result_folders
from judgeworks.vocabulary import ANSWERS_FILE, RUN_KEY, DEAD_LETTERS_FILE, SCORES_FILE


def rebuild_logged_runs(
    runs: DataFrame, records: DataFrame, calls: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild the result folder for each of ``runs`` from the call log and return the outcomes.

    Makes no model calls. A run that selects no records gets a folder with only its summary, and
    other runs' folders are not modified. Each outcome includes its record's columns and sections.
    """
    outcomes = materialize(build_outcomes_from_log(runs, records, calls), "outcomes")
    counts = outcomes.groupBy("run_id").agg(*outcome_count_aggregates())
    summary = runs.select("run_id").join(counts, "run_id", "left").fillna(0)
    record_texts = records.drop("dataset_id")
    # The sections duplicate the record text, so extract them after the shuffle by run.
    outcomes_by_run = repartition_and_sort(
        outcomes.join(record_texts, "record_id"), "run_id"
    )
    files = result_files(outcomes_by_run, "run_id", records.columns)
    # Only the answers file needs the record text.
    files |= _build_verdict_files(outcomes)
    write_result_folders(output_dir, "run_id", summary, files, arranged=[ANSWERS_FILE])
    # Extract sections before this join so column pruning can shuffle only those the caller reads.
    return outcomes.join(prepare_records(record_texts), "record_id")


def rejudge_saved_answers(
    answers: DataFrame, output_dir: str, setup: EvaluationSetup
) -> DataFrame:
    """Rerun the judge on saved answers and write each run's new verdicts and dead letters."""
    judged = judge_answers(answers, setup)
    counts = judged.groupBy("run_id").agg(*outcome_count_aggregates())
    summary = (
        answers.select("run_id").distinct().join(counts, "run_id", "left").fillna(0)
    )
    write_result_folders(output_dir, "run_id", summary, _build_verdict_files(judged))
    return judged


def _build_verdict_files(outcomes: DataFrame) -> dict[str, DataFrame]:
    return {
        SCORES_FILE: extract_verdicts(outcomes, RUN_KEY),
        DEAD_LETTERS_FILE: extract_dead_letters(outcomes, RUN_KEY),
    }
