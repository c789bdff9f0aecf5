"""Time-series reports per deployment: failure bursts and peak load.

Calls can be heavily skewed towards one deployment, so a deployment's calls are never sorted in one
partition. They are pre-aggregated into time buckets, so that the size of a window partition depends
on the time range and not on the number of calls.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftright,
    struct,
    timestamp_micros,
    when,
)

from judgeworks.operators.calls import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    deduplicate_calls,
    end_micros,
    start_micros,
)
from judgeworks.operators.ordering import sum_preceding

_RATE_LIMIT_CODE = "429"
_LOAD_COLUMNS = ("in_flight", "per_minute")
# Time buckets of 2^20 and 2^38 microseconds: about a second and about three days.
_SECOND_BITS, _DAYS_BITS = 20, 38
# A period is about 4.5 minutes, so that all three load events of most calls fall in one period.
_PERIOD_BITS = 28
_PERIOD_KEY = ["period", "deployment"]
# Minimum number of calls that justifies the overhead of another task.
_MIN_TASK_CALLS = 25_000


def time_bucket_start(micros: Column, length: int) -> Column:
    """Round a timestamp down to the start of its bucket of ``length`` microseconds."""
    return micros - pmod(micros, lit(length))


def failure_bursts(
    calls: DataFrame, gap_seconds: int = 60, min_calls: int = 3
) -> DataFrame:
    """Find bursts of at least ``min_calls`` failures, each within ``gap_seconds`` of the previous.

    The bucket length equals the gap, so all failures in a bucket belong to one burst, and a burst
    can only start at the first failure of a bucket.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    failures = deduplicate_calls(
        calls.filter(~col("success")),
        "deployment",
        "run_id",
        start_micros().alias("start"),
        col("error").contains(_RATE_LIMIT_CODE).alias("rate_limited"),
    )
    buckets = failures.groupBy(
        "deployment", time_bucket_start(col("start"), gap_micros)
    ).agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        count("*").alias("n_calls"),
        count_if("rate_limited").alias("n_rate_limited"),
        collect_set("run_id").alias("runs"),
    )
    window = Window.partitionBy("deployment").orderBy("first")
    is_burst_start = col("first") - lag("last").over(window) > gap_micros
    sessionized = (
        buckets.withColumn("opens_burst", is_burst_start)
        .withColumn("burst", count_if("opens_burst").over(window))
        .select("*", posexplode("runs").alias("position", "run_id"))
    )

    def sum_once_per_bucket(name: str) -> Column:
        return F.sum(when(col("position") == 0, col(name))).alias(name)

    return (
        sessionized.groupBy("deployment", "burst")
        .agg(
            timestamp_micros(F.min("first")).alias("first_at"),
            timestamp_micros(F.max("last")).alias("last_at"),
            sum_once_per_bucket("n_calls"),
            count_distinct("run_id").alias("n_runs"),
            sum_once_per_bucket("n_rate_limited"),
        )
        .filter(col("n_calls") >= min_calls)
        .drop("burst")
    )


def peak_call_load(calls: DataFrame) -> DataFrame:
    """Compute each deployment's peak concurrency and peak calls started in any 60-second window.

    Both are running sums over one event timeline: a call increments both at its start, decrements
    the first at its end, and decrements the second a minute after its start. An interval is
    summarised by its net delta and local peak, so events can be merged into periods, periods into
    multi-day buckets and those into the overall result.

    A single shuffle co-locates the calls of a period, and one task deduplicates and aggregates them.
    A skewed period with too many calls for one task is split into one-second buckets, after
    pre-aggregating calls with identical start and end times. Calling this function triggers one
    count job to detect skewed periods.
    """
    event_periods = array_distinct(
        array(
            *[
                _period_id(delta["at"])
                for delta in _load_deltas(start_micros(), end_micros())
            ]
        )
    )
    period_calls = calls.select(
        "call_id",
        "deployment",
        "started_at",
        "latency_ms",
        explode(event_periods).alias("period"),
    )
    n_tasks, skewed_periods = _plan_tasks(period_calls)
    is_skewed = col("period").isin(skewed_periods).eqNullSafe(True)
    span_columns = (
        *_PERIOD_KEY,
        start_micros().alias("start"),
        end_micros().alias("end"),
    )

    unskewed_calls = period_calls.filter(~is_skewed).repartition(n_tasks, *_PERIOD_KEY)
    spans = deduplicate_calls(unskewed_calls, *span_columns, grouped=True)
    per_period = _merge_intervals(_explode_load_events(spans, lit(1)), _PERIOD_KEY)

    skewed_spans = deduplicate_calls(period_calls.filter(is_skewed), *span_columns)
    span_counts = skewed_spans.groupBy(*_PERIOD_KEY, "start", "end").count()
    per_second = _merge_time_buckets(
        _explode_load_events(span_counts, col("count")), _SECOND_BITS
    )

    intervals = per_period.drop("period").unionByName(per_second.drop("slice"))
    return _merge_intervals(
        _merge_time_buckets(intervals, _DAYS_BITS), ["deployment"]
    ).select(
        "deployment",
        "peak_in_flight",
        when(col("peak_in_flight") > 0, timestamp_micros("at")).alias("peak_at"),
        "peak_per_minute",
    )


def _period_id(micros: Column) -> Column:
    return shiftright(micros, _PERIOD_BITS)


def _load_deltas(start: Column, end: Column) -> list[Column]:
    """Return a call's three load deltas: at its start, at its end and a minute after its start."""

    def make_delta(at: Column, in_flight: int, per_minute: int) -> Column:
        return struct(
            at.alias("at"),
            lit(in_flight).alias("in_flight"),
            lit(per_minute).alias("per_minute"),
        )

    return [
        make_delta(start, 1, 1),
        make_delta(end, -1, 0),
        make_delta(start + MICROS_PER_MINUTE, 0, -1),
    ]


def _plan_tasks(period_calls: DataFrame) -> tuple[int, list[int]]:
    """Return the task count and the skewed periods, which exceed one task's share of the calls.

    There are always fewer skewed periods than tasks.
    """
    # Each call explodes into three rows after the shuffle, so allow three times the usual tasks.
    max_tasks = 3 * int(
        period_calls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = period_calls.groupingSets([_PERIOD_KEY, []], *_PERIOD_KEY).agg(
        count("*").alias("n")
    )
    # The grand total is the largest count, so it sorts first.
    top_counts = counts.orderBy(desc("n")).take(max_tasks)
    total = top_counts[0].n if top_counts else 0
    n_tasks = min(max(total // _MIN_TASK_CALLS + 1, 2), max_tasks)
    skew_threshold = max(total / n_tasks, _MIN_TASK_CALLS)
    skewed_periods = {row.period for row in top_counts if row.n > skew_threshold}
    return n_tasks, sorted(skewed_periods - {None})


def _explode_load_events(spans: DataFrame, n_calls: Column) -> DataFrame:
    """Explode spans into one interval row per load event.

    ``spans`` must list each span under every period in which it has an event.
    """
    deltas = explode(array(*_load_deltas(col("start"), col("end"))))
    return (
        spans.withColumn("change", deltas)
        .filter(_period_id(col("change.at")).eqNullSafe(col("period")))
        .withColumns({name: col("change")[name] * n_calls for name in _LOAD_COLUMNS})
        .select(*_PERIOD_KEY, "change.at", *_LOAD_COLUMNS)
        .withColumns({f"peak_{name}": col(name) for name in _LOAD_COLUMNS})
    )


def _net_delta_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _merge_time_buckets(intervals: DataFrame, bits: int) -> DataFrame:
    # Spark sorts fastest when the first key column has the highest cardinality.
    bucketed = intervals.withColumn("slice", shiftright("at", bits))
    return _merge_intervals(bucketed, ["slice", "deployment"])


def _merge_intervals(intervals: DataFrame, key: list[str]) -> DataFrame:
    """Merge each key's intervals into one row with its net deltas, peaks and peak time ``at``."""
    # At equal timestamps, apply decrements before increments to avoid overstating the peak.
    order = ("at", "in_flight")
    running_peaks = {
        f"peak_{n}": col(f"peak_{n}") + sum_preceding(n, key, *order)
        for n in _LOAD_COLUMNS
    }
    return (
        intervals.withColumns(running_peaks)
        .groupBy(key)
        .agg(
            *_net_delta_aggs(),
            *[F.max(name).alias(name) for name in running_peaks],
            min_by("at", struct(-col("peak_in_flight"), "at")).alias("at"),
        )
    )
