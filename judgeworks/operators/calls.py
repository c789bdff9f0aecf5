"""Cost and reliability reports on the model call log.

The log may contain duplicate entries, so every operator counts each ``call_id`` once. No operator
reads the reply text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
    when,
)

from judgeworks.operators.joins import join_null_safe
from judgeworks.operators.ordering import place
from judgeworks.vocabulary import TOKEN_LIMIT

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_RETRY_CHAIN_KEY = ("run_id", "record_id", "stage")


def deduplicate_calls(
    calls: DataFrame, *columns: Column | str, grouped: bool = False
) -> DataFrame:
    """Return one row per call, with ``call_id`` and ``columns``. Assumes duplicates are identical.

    Set ``grouped`` if the calls are already partitioned by a subset of ``columns``. A single sort
    then gives the same result, whereas ``distinct`` would build two hash tables in the same task.
    """
    entries = calls.select("call_id", *columns)
    if not grouped:
        return entries.distinct()
    numbered = entries.withColumn("_copy", place(entries.columns, "call_id"))
    return numbered.filter(col("_copy") == 1).drop("_copy")


def start_micros() -> Column:
    """Return a call's start time in microseconds since the epoch."""
    return unix_micros("started_at")


def end_micros() -> Column:
    """Return a call's end time in epoch microseconds. A null or negative latency counts as 0."""
    return start_micros() + greatest(col("latency_ms").cast("bigint"), lit(0)) * 1000


def token_count(column: str) -> Column:
    """Cast a token count to ``bigint``, treating null as 0."""
    return coalesce(col(column).cast("bigint"), lit(0))


def total_tokens() -> Column:
    """Return the sum of a call's prompt and completion tokens."""
    return token_count("prompt_tokens") + token_count("completion_tokens")


def call_metrics(calls: DataFrame) -> DataFrame:
    """Compute each run's call failure rate, and its throughput from first start to last end."""
    spans = deduplicate_calls(
        calls,
        "run_id",
        "record_id",
        "success",
        start_micros().alias("start"),
        end_micros().alias("end"),
    )
    n_failed = count_if(~col("success"))
    n_records = count_distinct("record_id")
    active_minutes = (F.max("end") - F.min("start")) / MICROS_PER_MINUTE
    return spans.groupBy("run_id").agg(
        count("*").alias("n_calls"),
        n_failed.alias("n_failed"),
        n_records.alias("n_records"),
        (n_failed / count("*")).alias("failed_ratio"),
        active_minutes.alias("active_minutes"),
        try_divide(n_records, active_minutes).alias("records_per_minute"),
    )


def token_usage(calls: DataFrame, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Aggregate token usage per run and stage, including tokens spent on superseded attempts."""
    unique_calls = deduplicate_calls(
        calls,
        *_RETRY_CHAIN_KEY,
        "attempt",
        "success",
        "prompt_tokens",
        "completion_tokens",
    )
    is_usage_missing = col("prompt_tokens").isNull() | col("completion_tokens").isNull()
    last_attempt_tokens = max_by(total_tokens(), struct("attempt", "call_id"))
    aggs = {
        "n_calls": count("*"),
        "prompt_tokens": F.sum(token_count("prompt_tokens")),
        "completion_tokens": F.sum(token_count("completion_tokens")),
        "superseded_tokens": F.sum(total_tokens()) - last_attempt_tokens,
        "n_at_limit": count_if(col("completion_tokens") >= token_limit),
        "n_unmetered": count_if(col("success") & is_usage_missing),
    }
    return (
        unique_calls.groupBy(*_RETRY_CHAIN_KEY)
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .groupBy("run_id", "stage")
        .agg(*[F.sum(name).alias(name) for name in aggs])
    )


def retry_recovery(calls: DataFrame) -> DataFrame:
    """Measure how often and how quickly retries recover from a failed first call.

    A retry chain is the calls of one run, record and stage, ordered by attempt and then ``call_id``.
    Each chain is aggregated to its first call and first success, so its length does not matter.
    """
    call = struct(
        "attempt", "call_id", "deployment", "success", start_micros().alias("start")
    )
    chains = (
        calls.groupBy(*_RETRY_CHAIN_KEY)
        .agg(
            F.min(call).alias("first"),
            F.min(when(col("success"), call)).alias("recovery"),
            (F.min("call_id") < F.max("call_id")).alias("retried"),
        )
        .filter(~col("first.success"))
    )
    failures = deduplicate_calls(
        calls.filter(~col("success")), *_RETRY_CHAIN_KEY, call.alias("failure")
    )

    # Count each chain once, on the row of its first call, which is always one of its failures.
    is_first_call = col("call_id") == col("first.call_id")
    n_recovered = count_if(is_first_call & col("recovery").isNotNull())
    n_prior_failures = count_if(col("failure") < col("recovery"))
    recovery_micros = when(is_first_call, col("recovery.start") - col("first.start"))
    # A null-safe join reshuffles both sides, which lets Spark split a very long (skewed) chain.
    return (
        join_null_safe(chains, failures, _RETRY_CHAIN_KEY)
        .groupBy("first.deployment", "stage")
        .agg(
            count_if(is_first_call).alias("n_chains"),
            count_if(is_first_call & col("retried")).alias("n_retried"),
            n_recovered.alias("n_recovered"),
            try_divide(n_prior_failures + n_recovered, n_recovered).alias("mean_calls"),
            (avg(recovery_micros) / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )


def latency_percentiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and tail latency of successful calls, with rank error <= 1 / ``accuracy``."""
    timed_calls = calls.filter(col("success") & col("latency_ms").isNotNull())
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = percentile_approx("latency_ms", list(quantiles.values()), accuracy)
    return (
        deduplicate_calls(timed_calls, "deployment", "stage", "latency_ms")
        .groupBy("deployment", "stage")
        .agg(
            count("*").alias("n"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
            F.max("latency_ms").alias("max_ms"),
        )
    )
