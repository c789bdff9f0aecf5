"""Error rate, latency and token usage per deployment, in ten-minute tumbling windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from judgeworks.operators.call_timelines import time_bucket_start
from judgeworks.operators.calls import MICROS_PER_MINUTE, start_micros, total_tokens
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.streaming.runner import AVAILABLE_NOW, StreamOptions, start

WINDOW_MICROS = 10 * MICROS_PER_MINUTE

_WINDOW_KEY = ["window_start", "deployment"]
_TOTAL_COLUMNS = ("n_calls", "n_failed", "n_empty", "n_timed", "latency_ms", "tokens")


def read_health_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-window health metrics from the totals saved by the streaming job."""
    return _compute_window_metrics(_window_totals_table(spark, output_dir).read())


def call_health(calls: DataFrame) -> DataFrame:
    """Compute per-window health metrics for a table of calls, counting each ``call_id`` once."""
    return _compute_window_metrics(
        _aggregate_window_totals(_select_call_facts(calls).distinct())
    )


def start_call_health(
    calls: DataFrame, output_dir: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains the window totals behind ``read_health_windows``.

    Late and duplicate calls are handled correctly: the state tracks the first and last micro-batch
    in which each call was seen, and each micro-batch adds only new calls to their windows. Unlike
    ``dropDuplicates``, this aggregation combines duplicates before the shuffle, so a heavily
    duplicated call does not skew a single task.
    """
    facts = _select_call_facts(calls)
    new_calls = (
        facts.withColumn("batch_time", current_timestamp())
        .groupBy(facts.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def upsert_window_totals(batch_df: DataFrame, batch_id: int) -> None:
        table = _window_totals_table(batch_df.sparkSession, output_dir)
        existing = table.read().select(
            *_WINDOW_KEY, struct(*_TOTAL_COLUMNS, "batch_id").alias("saved")
        )
        sums = {
            name: col(name) + zeroifnull(f"saved.{name}") for name in _TOTAL_COLUMNS
        }
        # Skip windows already tagged with this batch ID so that replaying a batch is idempotent.
        not_applied = ~col("saved.batch_id").eqNullSafe(batch_id)
        updates = (
            _aggregate_window_totals(batch_df)
            .join(existing, _WINDOW_KEY, "left")
            .filter(not_applied)
        )
        table.upsert(updates.withColumns(sums | {"batch_id": lit(batch_id)}))

    writer = new_calls.writeStream.outputMode("update").foreachBatch(
        upsert_window_totals
    )
    return start(calls.sparkSession, writer, output_dir, options)


def _window_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    numeric_fields = ", ".join(
        f"{name} bigint" for name in (*_TOTAL_COLUMNS, "batch_id")
    )
    schema = f"window_start timestamp, deployment string, {numeric_fields}"
    return KeyedTable(spark, f"{output_dir}/windows", schema, _WINDOW_KEY)


def _select_call_facts(calls: DataFrame) -> DataFrame:
    window_start = timestamp_micros(time_bucket_start(start_micros(), WINDOW_MICROS))
    return calls.select(
        "call_id",
        "deployment",
        window_start.alias("window_start"),
        "success",
        "latency_ms",
        col("content").isNull().alias("no_content"),
        total_tokens().alias("tokens"),
    )


def _aggregate_window_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(_WINDOW_KEY).agg(
        count("*").alias("n_calls"),
        count_if(~col("success")).alias("n_failed"),
        count_if(col("success") & col("no_content")).alias("n_empty"),
        count("latency_ms").alias("n_timed"),
        F.sum(zeroifnull("latency_ms")).alias("latency_ms"),
        F.sum("tokens").alias("tokens"),
    )


def _compute_window_metrics(totals: DataFrame) -> DataFrame:
    mean_latency = try_divide("latency_ms", "n_timed").alias("mean_latency_ms")
    count_columns = ("n_calls", "n_failed", "n_empty")
    return totals.select(
        "deployment", "window_start", *count_columns, mean_latency, "tokens"
    )
