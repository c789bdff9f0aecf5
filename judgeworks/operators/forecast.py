"""Forecasts of the cost to complete an unfinished run, extrapolated from its own call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, try_divide

from judgeworks.operators.calls import (
    MICROS_PER_MINUTE,
    deduplicate_calls,
    end_micros,
    start_micros,
    total_tokens,
)
from judgeworks.operators.outcomes import filter_calls_by_runs, record_statuses
from judgeworks.operators.records import select_run_records
from judgeworks.vocabulary import RECORD_KEY


def remaining_work(runs: DataFrame, records: DataFrame, calls: DataFrame) -> DataFrame:
    """Count each unfinished run's non-``ok`` records and estimate their calls, tokens and time.

    The time estimate assumes that all the run's workers are fully utilised. Estimates are null for
    runs with no logged calls.
    """
    unfinished_runs = runs.filter(col("finished_at").isNull())
    run_calls = filter_calls_by_runs(calls, unfinished_runs)
    pending_counts = (
        select_run_records(unfinished_runs, records.select("dataset_id", "record_id"))
        .join(record_statuses(run_calls), list(RECORD_KEY), "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_selected"),
            count_if(~col("status").eqNullSafe("ok")).alias("n_pending"),
        )
    )
    call_minutes = (end_micros() - start_micros()) / MICROS_PER_MINUTE
    costs = {"calls": lit(1), "tokens": total_tokens(), "minutes": call_minutes}
    avg_per_record = (
        deduplicate_calls(
            run_calls, *RECORD_KEY, *[cost.alias(name) for name, cost in costs.items()]
        )
        .groupBy("run_id")
        .agg(
            *[(F.sum(name) / count_distinct("record_id")).alias(name) for name in costs]
        )
    )
    n_pending = col("n_pending")
    return (
        pending_counts.join(unfinished_runs, "run_id")
        .join(avg_per_record, "run_id", "left")
        .select(
            "run_id",
            "n_selected",
            "n_pending",
            (n_pending * col("calls")).alias("expected_calls"),
            (n_pending * col("tokens")).alias("expected_tokens"),
            try_divide(n_pending * col("minutes"), "max_workers").alias(
                "expected_minutes"
            ),
        )
    )
