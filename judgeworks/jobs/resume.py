"""Resume interrupted runs without repeating model calls for records that already succeeded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from judgeworks import schemas
from judgeworks.clients.setup import EvaluationSetup
from judgeworks.operators.evaluation import evaluate_records
from judgeworks.operators.joins import attach_details, with_run_columns
from judgeworks.operators.outcomes import build_outcomes_from_log
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.vocabulary import DEPLOYMENT_COLUMNS, RECORD_KEY

_SCHEMA = f"""
    run_id bigint, record_id bigint, record_index bigint, previous_status string, n_new_calls int,
    {schemas.OUTCOME_SCHEMA}
"""


def get_outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the outcome table for resumed runs.

    ``previous_status`` holds a record's status before the most recent resume.
    """
    return KeyedTable(spark, path, _SCHEMA, RECORD_KEY)


def resume_stopped_runs(
    runs: DataFrame,
    records: DataFrame,
    calls: DataFrame,
    table_dir: str,
    setup: EvaluationSetup,
) -> DataFrame:
    """Retry every non-``ok`` record of the unfinished runs and return the outcome table.

    Missing outcomes are backfilled from the call log, which never overwrites existing rows, so the
    job is safe to interrupt and rerun. Each run uses its own deployments.
    """
    table = get_outcome_table(runs.sparkSession, table_dir)
    stopped_runs = runs.filter(col("finished_at").isNull())
    logged_outcomes = build_outcomes_from_log(stopped_runs, records, calls)
    table.upsert(
        table.without_saved_keys(logged_outcomes).withColumns(
            {"previous_status": col("status"), "n_new_calls": lit(0)}
        )
    )

    unsuccessful = table.read().filter(col("status") != "ok")
    pending = with_run_columns(unsuccessful, stopped_runs, *DEPLOYMENT_COLUMNS).select(
        *RECORD_KEY,
        *DEPLOYMENT_COLUMNS,
        "record_index",
        col("status").alias("previous_status"),
    )
    record_texts = records.select("record_id", "messages", "reference_answer")
    evaluate_records(
        attach_details(pending, record_texts, ["record_id"]),
        setup.with_run_deployments(),
        keep=pending.columns,
        on_stored=lambda batch: table.upsert(
            batch.withColumnRenamed("n_calls", "n_new_calls")
        ),
    )
    return table.read()
