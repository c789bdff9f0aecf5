"""Standard evaluation outputs, derived from the outcome table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from judgeworks.functions.sections import DEFAULT_MARKERS, SectionMarkers
from judgeworks.operators.outcomes import extract_dead_letters, extract_verdicts
from judgeworks.operators.records import prepare_records
from judgeworks.vocabulary import (
    ANSWER_COLUMNS,
    ANSWERS_FILE,
    DEAD_LETTERS_FILE,
    SCORES_FILE,
    SECTION_COLUMNS,
)


def result_files(
    outcomes: DataFrame,
    key: str,
    record_columns: list[str],
    markers: SectionMarkers = DEFAULT_MARKERS,
) -> dict[str, DataFrame]:
    """Build the scores, answers and dead-letter tables for a result folder.

    The answers table includes every record, along with its original columns.
    """
    passthrough_columns = [
        name for name in record_columns if name not in (key, "record_index")
    ]
    answers = prepare_records(outcomes, markers).select(
        key, "record_index", *passthrough_columns, *SECTION_COLUMNS, *ANSWER_COLUMNS
    )
    return {
        SCORES_FILE: extract_verdicts(outcomes, [key]),
        ANSWERS_FILE: answers,
        DEAD_LETTERS_FILE: extract_dead_letters(outcomes, [key]),
    }


def outcome_count_aggregates() -> list[Column]:
    """Return summary aggregates that count all records, ``ok`` records and dead letters."""
    return [
        count("status").alias("n_records"),
        count_if(col("status") == "ok").alias("n_successes"),
        count("error").alias("n_dead_letters"),
    ]
