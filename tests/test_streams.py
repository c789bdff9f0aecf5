"""Tests that streaming results match batch results regardless of arrival order or restarts.

All calls, replies and records are synthetic.
"""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from judgeworks.operators.outcomes import record_statuses
from judgeworks.operators.tallies import means_and_win_rate, verdict_total_aggs
from judgeworks.sources.record_files import read_record_files
from judgeworks.sources.tables import read_table
from judgeworks.streaming import (
    call_health,
    incremental,
    progress,
    reply_pairs,
    scoreboard,
)
from judgeworks.streaming.runner import StreamOptions, read_table_stream
from tests.support.awkward import EPOCH
from tests.support.clients import record, write_records
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.warehouse import make_arrow_table, make_table_df


class StreamFeeder:
    """Writes rows to a streaming query's input directory and restarts the query on each delivery."""

    def __init__(self, spark, folder, table_name, start):
        self.spark = spark
        self.folder = folder / "in"
        self.table = table_name
        self.start = start
        self.out = str(folder / "out")
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_name = f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(self.table, rows), self.folder / file_name)
        stream_df = read_table_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )
        query = self.start(stream_df, self.out, StreamOptions(state_partitions=2))
        query.awaitTermination()
        return query

    def deliver_in_three_batches(self, rows):
        self.deliver(rows[0::3], rows[1::3])
        delete_checkpoint_commit(self.folder.parent / "out", batch=1)
        self.deliver(rows[2::3])


def delete_checkpoint_commit(output_dir, batch):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    for name in (f"{batch}", f".{batch}.crc"):
        (output_dir / "progress" / "commits" / name).unlink(missing_ok=True)


def call(call_id, stage, minute, **overrides):
    started_at = EPOCH + timedelta(minutes=minute)
    defaults = {
        "run_id": 1,
        "record_id": 1,
        "attempt": 1,
        "deployment": "d",
        "success": True,
    }
    fields = {
        "call_id": call_id,
        "stage": stage,
        "started_at": started_at,
        "content": '{"answer": 1}',
    }
    return defaults | fields | overrides


def test_window_metrics_match_hand_computed_values(spark):
    calls = [
        call(1, "ft", 0, latency_ms=10, prompt_tokens=5, completion_tokens=2),
        call(2, "ft", 5, latency_ms=30, prompt_tokens=4, content=None),
        call(3, "ft", 9.99, success=False, content=None),
        call(4, "ft", 10),
    ]
    windows_df = call_health.call_health(make_table_df(spark, "model_calls", calls * 2))
    assert [
        tuple(row.values()) for row in collect_rows(windows_df.orderBy("window_start"))
    ] == [
        ("d", EPOCH, 3, 1, 1, 20.0, 11),
        ("d", EPOCH + timedelta(minutes=10), 1, 0, 0, None, 0),
    ]


def test_call_health_counts_late_and_duplicate_calls_once(spark, tmp_path, awkward):
    feeder = StreamFeeder(spark, tmp_path, "model_calls", call_health.start_call_health)
    feeder.deliver_in_three_batches(awkward.rows("model_calls"))
    expected_df = call_health.call_health(read_table(spark, awkward.dir, "model_calls"))
    windows_df = call_health.read_health_windows(spark, feeder.out)
    assert_same_rows(windows_df, collect_rows(expected_df))
    n_calls = len({row["call_id"] for row in awkward.rows("model_calls")})
    assert sum(row["n_calls"] for row in collect_rows(windows_df)) == n_calls


def test_progress_stream_matches_batch_statuses(spark, tmp_path, awkward):
    feeder = StreamFeeder(spark, tmp_path, "model_calls", progress.start_progress)
    feeder.deliver_in_three_batches(awkward.rows("model_calls"))
    expected_df = record_statuses(read_table(spark, awkward.dir, "model_calls"))
    assert_same_rows(
        progress.live_status_table(spark, feeder.out).read(), collect_rows(expected_df)
    )


def test_status_percentages_are_computed_per_run(spark):
    rows = [(1, "ok")] * 3 + [(1, "incomplete"), (2, "ok")]
    counts_df = progress.status_counts(
        spark.createDataFrame(rows, "run_id int, status string")
    )
    assert [row.pct for row in counts_df.orderBy("run_id", "status").collect()] == [
        25,
        75,
        100,
    ]


def test_only_a_higher_attempt_updates_status(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "model_calls", progress.start_progress)
    steps = [
        ([call(1, "ft", 0, attempt=2), call(2, "base", 0)], "incomplete"),
        ([call(3, "judge", 1), call(9, "ft", 0, success=False)], "ok"),
        ([call(4, "judge", 2, attempt=2, content="[]")], "verdict_bad_shape"),
    ]
    for rows, expected_status in steps:
        feeder.deliver(rows)
        counts_df = progress.status_counts(
            progress.live_status_table(spark, feeder.out).read()
        )
        assert counts_df.collect() == [(1, expected_status, 1, 100.0)]


def test_unmatched_replies_are_paired_across_restarts(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "model_calls", reply_pairs.start_reply_pairs)

    def collect_pairs():
        return sorted(
            row[:2] for row in reply_pairs.read_saved_pairs(spark, feeder.out).collect()
        )

    feeder.deliver(
        [call(1, "base", 115), call(2, "ft", 9000), call(3, "ft", 116, content=None)]
    )
    assert collect_pairs() == []
    feeder.deliver([call(4, "ft", 125), call(5, "ft", 105), call(6, "ft", 125.01)])
    delete_checkpoint_commit(tmp_path / "out", batch=1)
    query = feeder.deliver(
        [call(1, "base", 115), call(4, "ft", 125), call(7, "base", 8990)]
    )
    assert collect_pairs() == [(2, 7), (4, 1), (5, 1)]
    assert not query.lastProgress.stateOperators


def test_scoreboard_keeps_latest_verdict_regardless_of_arrival_order(spark, tmp_path):
    def make_verdict(verdict_id, record_index, ft_score):
        scores = {"base_answer_score": 0.5, "fine_tuned_answer_score": ft_score}
        return {
            "run_id": 1,
            "verdict_id": verdict_id,
            "record_index": record_index,
            **scores,
        }

    feeder = StreamFeeder(spark, tmp_path, "answer_scores", scoreboard.start_scoreboard)
    table = scoreboard.scoreboard_table(spark, feeder.out)
    feeder.deliver(
        [
            make_verdict(1, 0, 1.0),
            make_verdict(9, 5000, 1.0),
            make_verdict(0, None, 0.25),
        ]
    )
    assert table.read().collect() == [(1, 3, 0, None, 0.5, 0.75, 200 / 3)]
    delete_checkpoint_commit(tmp_path / "out", batch=0)
    feeder.deliver(
        [
            make_verdict(2, 0, None),
            make_verdict(3, 5000, 0.0),
            make_verdict(4, None, 0.25),
        ]
    )
    assert table.read().collect() == [(1, 4, 2, None, 0.5, 0.5, 25.0)]


def test_scoreboard_stream_matches_batch_aggregates(spark, tmp_path, awkward):
    verdicts = awkward.rows("answer_scores")
    feeder = StreamFeeder(spark, tmp_path, "answer_scores", scoreboard.start_scoreboard)
    feeder.deliver_in_three_batches(verdicts)

    sorted_rows = sorted(verdicts, key=lambda row: row["verdict_id"])
    null_key_rows = [row for row in sorted_rows if row["record_index"] is None]
    latest_by_key = {
        (row["run_id"], row["record_index"]): row
        for row in sorted_rows
        if row not in null_key_rows
    }
    deduplicated_df = make_table_df(
        spark, "answer_scores", [*null_key_rows, *latest_by_key.values()]
    )
    expected_df = (
        deduplicated_df.groupBy("run_id")
        .agg(*verdict_total_aggs())
        .select("*", *means_and_win_rate())
    )
    scoreboard_df = scoreboard.scoreboard_table(spark, feeder.out).read()
    assert_same_rows(scoreboard_df.drop("n_replaced"), collect_rows(expected_df))
    assert (
        sum(row.n_replaced for row in scoreboard_df.collect())
        == len(verdicts) - deduplicated_df.count()
    )


def test_incremental_evaluation_does_not_repeat_model_calls(spark, tmp_path, call_log):
    def run_evaluation():
        stream_df = incremental.read_record_stream(spark, f"{tmp_path}/in")
        query = incremental.start_evaluation(
            stream_df, f"{tmp_path}/out", call_log.setup()
        )
        query.awaitTermination()

    write_records(
        tmp_path / "in" / "a.jsonl", [record(record_id) for record_id in range(30)]
    )
    run_evaluation()
    delete_checkpoint_commit(tmp_path / "out", batch=0)
    invalid_records = [{"topic": "no id"}, {"record_id": 99, "messages": "not a list"}]
    write_records(
        tmp_path / "in" / "b.jsonl",
        [*map(record, [*range(20, 50), 49]), *invalid_records],
    )
    run_evaluation()

    outcomes = collect_rows(incremental.outcomes_table(spark, f"{tmp_path}/out").read())
    assert sorted(row["record_id"] for row in outcomes) == list(range(50))
    assert sum(logged_call["model"] == "ft" for logged_call in call_log.calls()) == 50
    dead_letters_df = spark.read.json(f"{tmp_path}/out/bad_responses").select(
        "record_id", "error"
    )
    assert_same_rows(dead_letters_df, [row for row in outcomes if row["error"]])
    assert spark.read.json(f"{tmp_path}/out/rejected").count() == 2


def test_stream_rejects_same_lines_as_batch_load(spark, tmp_path, call_log):
    lines = [
        '{"record_id": 1} x',
        '{"record_id": 2}{"record_id": 3}',
        "{'record_id': 4}",
    ]
    lines.append('{"record_id": 5, "reference_answer": {"answer": 7}}')
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text("\n\n".join(lines))
    stream_df = incremental.read_record_stream(spark, f"{tmp_path}/in")
    incremental.start_evaluation(
        stream_df, f"{tmp_path}/out", call_log.setup()
    ).awaitTermination()
    rejected_df = spark.read.json(f"{tmp_path}/out/rejected").select(
        "status", "raw_line"
    )
    assert_same_rows(
        rejected_df, collect_rows(read_record_files(spark, f"{tmp_path}/in"))
    )
    assert not call_log.calls()
