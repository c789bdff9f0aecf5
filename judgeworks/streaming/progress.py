"""Track the status of each record as its calls arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from judgeworks.functions.scores import percent
from judgeworks.operators.outcomes import (
    deciding_call_aggs,
    record_status_expr,
    with_reply_status,
)
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from judgeworks.vocabulary import RECORD_KEY


def live_status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of current statuses, keyed by run and record."""
    schema = "run_id bigint, record_id bigint, status string"
    return KeyedTable(spark, f"{output_dir}/outcomes", schema, RECORD_KEY)


def start_progress(
    calls: DataFrame, output_dir: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts record statuses into ``live_status_table``.

    The state for each record holds only the rank and status of its three deciding calls, not their
    text. Calls are chosen by rank, so arrival order and duplicates do not affect the result and the
    call log needs no deduplication.
    """
    statuses = (
        with_reply_status(calls)
        .select(*RECORD_KEY, "stage", "attempt", "call_id", "status")
        .groupBy(*RECORD_KEY)
        .agg(*deciding_call_aggs(["status"]))
        .select(*RECORD_KEY, record_status_expr())
    )

    def upsert_statuses(batch_df: DataFrame, _batch_id: int) -> None:
        live_status_table(batch_df.sparkSession, output_dir).upsert(batch_df)

    writer = statuses.writeStream.outputMode("update").foreachBatch(upsert_statuses)
    return start(calls.sparkSession, writer, output_dir, options)


def status_counts(statuses: DataFrame) -> DataFrame:
    """Count records by run and status, with each count as a percentage of the run total."""
    run_total = F.sum("n_records").over(Window.partitionBy("run_id"))
    counts = statuses.groupBy("run_id", "status").agg(count("*").alias("n_records"))
    return counts.withColumn("pct", percent(col("n_records"), run_total))
