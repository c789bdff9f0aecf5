"""Summaries and reconciliation of each run's saved answers, verdicts and dead letters."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    try_divide,
    unix_micros,
    when,
)

from judgeworks.functions.scores import percent
from judgeworks.functions.text import has_text


def _union_saved_keys(
    answers: DataFrame, verdicts: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Union the three tables' keys with source flags, so one aggregation can replace joins."""
    tables = {
        "answer": answers,
        "verdict": verdicts,
        "letter": dead_letters.withColumnRenamed("line", "record_index"),
    }
    tagged_keys = [
        table.select(
            "run_id", "record_index", *[lit(tag == name).alias(tag) for tag in tables]
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_keys)


def with_summary_rates(counts: DataFrame, elapsed_seconds: Column) -> DataFrame:
    """Add success rate and timing columns to rows with ``n_records`` and ``n_successes``."""
    return counts.withColumns(
        {
            "success_pct": percent(col("n_successes"), col("n_records")),
            "elapsed_seconds": elapsed_seconds,
            "seconds_per_record": try_divide(elapsed_seconds, col("n_records")),
        }
    )


def run_summary(
    answers: DataFrame, verdicts: DataFrame, dead_letters: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return record counts, success rate and timing for each saved run.

    Only dead letters count as failures, so successes and failures may not sum to ``n_records``.
    """
    counts = (
        _union_saved_keys(answers, verdicts, dead_letters)
        .groupBy("run_id")
        .agg(
            count_if("answer").alias("n_records"),
            count_if("verdict").alias("n_successes"),
            count_if("letter").alias("n_failed"),
        )
    )
    elapsed_micros = unix_micros("finished_at") - unix_micros("started_at")
    timed_counts = counts.join(
        runs.select("run_id", elapsed_micros.alias("micros")), "run_id", "left"
    )
    return with_summary_rates(timed_counts, col("micros") / 1e6).drop("micros")


def reconcile_records(
    answers: DataFrame, verdicts: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count each run's records by which saved tables they appear in.

    ``n_silent`` counts records with neither a verdict nor a dead letter.
    """
    has_key = col("record_index").isNotNull()
    has_verdict = col("n_verdicts") > 0
    has_dead_letter = col("dead")
    conditions = {
        "n_records": lit(True),
        "n_scored": has_verdict & ~has_dead_letter,
        "n_dead": ~has_verdict & has_dead_letter,
        "n_both": has_verdict & has_dead_letter,
        "n_silent": ~has_verdict & ~has_dead_letter,
        "n_without_answer_row": ~col("saved"),
        "n_judged_twice": col("n_verdicts") > 1,
    }
    return (
        _union_saved_keys(answers, verdicts, dead_letters)
        .groupBy("run_id", "record_index")
        .agg(
            bool_or("answer").alias("saved"),
            count_if("verdict").alias("n_verdicts"),
            bool_or("letter").alias("dead"),
        )
        .groupBy("run_id")
        .agg(
            *[
                count_if(has_key & condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.sum(when(has_key, 0).otherwise(col("n_verdicts"))).alias(
                "n_keyless_verdicts"
            ),
        )
    )


def unanswered_records(answers: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return saved records with no base answer, flagging those that have a dead letter."""
    dead_letter_keys = dead_letters.select(
        "run_id", col("line").alias("record_index"), lit(True).alias("has_dead_letter")
    ).distinct()
    return (
        answers.filter(~has_text("o4_pv_answer"))
        .select("run_id", "record_index", "extracted_question")
        .join(dead_letter_keys, ["run_id", "record_index"], "left")
        .fillna(False, "has_dead_letter")
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, and columns with at least one non-null value, per run and table."""

    def compute_shape(name: str, table: DataFrame) -> DataFrame:
        non_null_flags = [
            (count(column) > 0).cast("int") for column in table.drop("run_id").columns
        ]
        return table.groupBy("run_id").agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            reduce(add, non_null_flags).alias("n_columns"),
        )

    return reduce(
        DataFrame.unionByName,
        [compute_shape(name, table) for name, table in tables.items()],
    )
