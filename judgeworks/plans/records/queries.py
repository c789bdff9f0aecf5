"""Queries on question records and their files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from judgeworks.operators import records
from judgeworks.runtime.scratch import new_scratch_path
from judgeworks.sources.exports import read_csv, write_csv
from judgeworks.sources.tables import read_table, read_tables
from judgeworks.vocabulary import SECTION_COLUMNS


def prepare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into its question, prompt, model input, context and answers."""
    prepared = records.prepare_records(read_table(spark, data_dir, "question_records"))
    return prepared.select("record_id", "dataset_id", "topic", *SECTION_COLUMNS)


def audit_record_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per dataset whose layout prevents a section from being extracted."""
    return records.audit_layout(read_table(spark, data_dir, "question_records"))


def validate_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record files that would fail strict parsing, before incurring model call costs."""
    return records.validate_lines(read_table(spark, data_dir, "record_lines"))


def index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record its index within its dataset, which saved results use as a key."""
    ids = read_table(spark, data_dir, "question_records").select(
        "record_id", "dataset_id"
    )
    return records.index_records(ids)


def limit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records each run evaluates after applying its record limit."""
    runs, questions = read_tables(spark, data_dir, "eval_runs", "question_records")
    return records.select_run_records(runs, questions).select(
        "run_id", "record_id", "record_index"
    )


def lookup_records(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 20)
) -> DataFrame:
    """Return the prompt and model input of the records at ``positions`` in each dataset."""
    matched = records.lookup_records(
        read_table(spark, data_dir, "question_records"), positions
    )
    return records.prepare_records(matched).select(
        "dataset_id", "record_index", "record_id", "prompt", "full_message"
    )


def write_answer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export prepared records as CSV partitioned by dataset, and read the files back."""
    path = output_dir or new_scratch_path(spark, "answers")
    questions = read_table(spark, data_dir, "question_records")
    prepared = records.with_blank_answers(records.prepare_records(questions))
    write_csv(prepared, path, "dataset_id")
    projected = prepared.select(
        *questions.columns, "extracted_question", "full_message"
    )
    return read_csv(spark, path, projected.schema)
