"""Tests for peak call load: results at period boundaries and shuffle partitioning."""

import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from judgeworks.operators import call_timelines
from judgeworks.operators.call_timelines import peak_call_load
from tests.support.compare import assert_same_rows
from tests.support.warehouse import make_table_df

PERIOD, MINUTE = 1 << 28, 60_000_000


def micros_to_datetime(micros):
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(0, 0, micros)
    )


def expected_peaks(calls, deployment):
    intervals = {
        (call_id, start, start + 1000 * max(latency or 0, 0))
        for call_id, name, start, latency in calls
        if name == deployment and start is not None
    }
    starts = sorted(start for _, start, _ in intervals)
    in_flight = {
        ts: sum(start <= ts < end for _, start, end in intervals) for ts in starts
    }
    per_minute = [sum(ts <= start < ts + MINUTE for start in starts) for ts in starts]
    peak_in_flight = max(in_flight.values(), default=0)
    return {
        "deployment": deployment,
        "peak_in_flight": peak_in_flight,
        "peak_at": (
            micros_to_datetime(max(in_flight, key=in_flight.get))
            if peak_in_flight
            else None
        ),
        "peak_per_minute": max(per_minute, default=0),
    }


def get_shuffle_keys(spark, start_millis_expr):
    calls_df = spark.range(200_000).selectExpr(
        "id AS call_id",
        "if(id % 10 = 0, 'rare', 'busy') AS deployment",
        f"timestamp_millis({start_millis_expr}) AS started_at",
        "int(id % 5000) AS latency_ms",
    )
    plan = peak_call_load(calls_df)._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize(
    "task_calls", [25_000, 1], ids=["whole periods", "crowded periods"]
)
def test_handles_boundaries_ties_nulls_and_duplicate_ids(
    spark, monkeypatch, task_calls
):
    monkeypatch.setattr(call_timelines, "_MIN_TASK_CALLS", task_calls, raising=False)
    rng = random.Random(0)
    offsets = [0, 1, -1, 1000, -1000, -2000, MINUTE, -MINUTE, 1 - MINUTE]
    latencies = [None, -5, 0, 1, 1, 2, 60_000, 900_000, 2**31 - 1]
    calls = [
        (
            rng.choice([i, i, 7, None]),
            rng.choice(["busy", "busy", None, f"rare-{i % 40}"]),
            PERIOD * rng.choice([-1, 0, 0, 0, 1, 1024]) + rng.choice(offsets),
            rng.choice(latencies),
        )
        for i in range(800)
    ]
    calls += [
        *calls[:100],
        (1, "busy", None, 5),
        (2, "undated", None, 5),
        (3, "idle", 0, 0),
    ]
    rows = [
        {
            "call_id": call_id,
            "deployment": name,
            "started_at": micros_to_datetime(start),
            "latency_ms": latency,
        }
        for call_id, name, start, latency in calls
    ]
    expected = [
        expected_peaks(calls, name) for name in {row["deployment"] for row in rows}
    ]
    assert_same_rows(
        peak_call_load(make_table_df(spark, "model_calls", rows)), expected
    )


def test_calls_are_shuffled_once_despite_deployment_skew(spark):
    keys = get_shuffle_keys(spark, "id * 1000")
    assert keys == ["deployment", "slice, deployment", "period, deployment"]


def test_skewed_minute_is_split_across_tasks(spark):
    keys = get_shuffle_keys(spark, "if(id % 3 = 0, id % 60000, id * 1000)")
    # Expect a shuffle on second-level slices in addition to the one on day-level slices.
    assert (
        keys.count("slice, deployment") == 2
        and "period, deployment, start, end" in keys
    )
