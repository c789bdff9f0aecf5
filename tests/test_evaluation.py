"""Test the model calls, call counts and saved output of evaluation jobs, using mock responses."""

import json
import time
from dataclasses import replace

import pandas as pd
import pytest

from judgeworks.clients.setup import DRY_RUN_SETUP
from judgeworks.jobs.evaluate import evaluate_files
from judgeworks.jobs.rebuild import rebuild_logged_runs
from judgeworks.jobs.resume import get_outcome_table, resume_stopped_runs
from judgeworks.operators.evaluation import evaluate_records, generate_candidates
from judgeworks.plans.calls.queries import call_metrics
from judgeworks.plans.comparisons.queries import deployment_leaderboard
from judgeworks.sources.record_files import BadRecordError
from tests.support.clients import record, write_records
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.warehouse import make_table_df

RECORDS = [record(number) for number in range(60)]


def make_logged_calls(run_id, record_id, judge_response="{}"):
    responses = {
        "ft": '{"answer": "f"}',
        "base": '{"answer": "b"}',
        "judge": judge_response,
    }
    call = {
        "run_id": run_id,
        "record_id": record_id,
        "attempt": 1,
        "call_id": 0,
        "success": True,
    }
    return [
        call | {"stage": stage, "content": content}
        for stage, content in responses.items()
    ]


def test_malformed_record_fails_job_before_any_call(spark, tmp_path, call_log):
    source = write_records(tmp_path / "set.jsonl", [*RECORDS, {"messages": "oops"}])
    with pytest.raises(BadRecordError, match="record 60 of set.jsonl"):
        evaluate_files(spark, source, f"{tmp_path}/out", call_log.setup())
    assert not call_log.calls()


def test_resume_evaluates_only_failed_new_and_changed_records(
    spark, tmp_path, call_log
):
    source = write_records(tmp_path / "set.jsonl", RECORDS)
    output_dir = f"{tmp_path}/out"
    initial_df = evaluate_files(
        spark, source, output_dir, DRY_RUN_SETUP, max_records=30
    ).outcomes
    assert initial_df.count() == 30
    edited_index, *reused_indices = [
        row.record_index for row in initial_df.where("status = 'ok'").collect()
    ]

    records = [
        record(999) if i == edited_index else row for i, row in enumerate(RECORDS)
    ]
    write_records(tmp_path / "set.jsonl", records)
    resumed_df = evaluate_files(
        spark, source, output_dir, call_log.setup(), resume=True
    ).outcomes
    assert sum(call["model"] == "ft" for call in call_log.calls()) == 60 - len(
        reused_indices
    )
    full_run_df = evaluate_records(
        make_table_df(spark, "question_records", records), DRY_RUN_SETUP
    )
    assert_same_rows(
        resumed_df.select("messages", "status", "base_answer_score"),
        collect_rows(full_run_df),
    )
    total_calls = sum(row.n_calls for row in initial_df.collect()) + len(
        call_log.calls()
    )
    assert call_metrics(spark, f"{output_dir}/_tables").first().n_calls == total_calls


@pytest.mark.parametrize(
    "policy",
    [
        {"max_workers": 1, "batch_size": 1000},
        {"max_workers": 3, "records_per_save": 7, "seconds_per_save": 0},
        {"max_workers": 20, "batch_size": 1},
    ],
)
def test_max_workers_limits_concurrency_without_changing_results(
    spark, call_log, policy
):
    records_df = make_table_df(spark, "question_records", RECORDS)
    result = evaluate_records(records_df, call_log.setup(seconds=0.02, **policy))
    assert_same_rows(
        result.drop("calls"), collect_rows(evaluate_records(records_df, DRY_RUN_SETUP))
    )
    calls = call_log.calls()
    peak_concurrency = max(
        sum(c["started"] <= call["started"] < c["ended"] for c in calls)
        for call in calls
    )
    assert min(policy["max_workers"], 2) <= peak_concurrency <= policy["max_workers"]
    assert len(calls) == sum(row["n_calls"] for row in collect_rows(result))


def test_fast_calls_are_batched_into_few_checkpoints(spark, tmp_path, call_log):
    setup = call_log.setup(max_workers=2, records_per_save=1, seconds_per_save=3600)
    generate_candidates(
        make_table_df(spark, "question_records", RECORDS), setup, str(tmp_path)
    )
    assert (len(list(tmp_path.glob("wave=*"))), len(call_log.calls())) == (2, 120)


def test_service_outage_does_not_fail_job(spark, tmp_path, call_log):
    def raise_connection_error(request):
        raise ConnectionError("down")

    setup = call_log.setup(raise_connection_error, max_attempts=2)
    responses_df = generate_candidates(
        make_table_df(spark, "question_records", RECORDS), setup, str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).count() == 60
    assert responses_df.groupBy("success", "error").count().collect() == [
        (False, "down", 120)
    ]
    assert responses_df.count() * 2 == len(call_log.calls())


def test_judge_defaults_to_base_model(spark, call_log):
    setup = replace(
        call_log.setup(lambda _: '{"answer": 1}'),
        judge_model=None,
        judge_prompt="Grade.",
    )
    evaluate_records(
        make_table_df(spark, "question_records", [{"record_id": 1}]), setup
    )
    (judge_call,) = [call for call in call_log.calls() if call["system"] == "Grade."]
    assert judge_call["model"] == "base"
    assert judge_call["user"] == (
        "question: Nonereference_answer: Nonebase_answer: 1fine_tuned_answer: 1context: "
    )


def test_rebuild_removes_stale_files_and_preserves_other_runs(spark, tmp_path):
    runs_df = make_table_df(
        spark, "eval_runs", [{"run_id": run, "dataset_id": 1} for run in (1, 2)]
    )
    records_df = make_table_df(spark, "question_records", RECORDS[:2])

    def rebuild(selected_runs_df, calls):
        rebuild_logged_runs(
            selected_runs_df,
            records_df,
            make_table_df(spark, "model_calls", calls),
            str(tmp_path),
        )
        return {
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/file=[ab]*")
        }

    initial_paths = rebuild(
        runs_df, make_logged_calls(1, 0, "oops") + make_logged_calls(2, 0, "oops")
    )
    assert initial_paths == {
        "run_id=1/file=bad_responses.json",
        "run_id=2/file=bad_responses.json",
    }
    rebuilt_paths = rebuild(runs_df.where("run_id = 1"), make_logged_calls(1, 0))
    assert rebuilt_paths == {
        "run_id=1/file=answer_scores.csv",
        "run_id=2/file=bad_responses.json",
    }
    empty_run_df = make_table_df(
        spark, "eval_runs", [{"run_id": 2, "dataset_id": 1, "max_records": -2}]
    )
    assert rebuild(empty_run_df, []) == {"run_id=1/file=answer_scores.csv"}
    assert not list(tmp_path.glob("run_id=2/file=*"))


def test_resume_completes_stopped_run_without_duplicate_calls(
    spark, tmp_path, call_log
):
    run = {
        "run_id": 1,
        "dataset_id": 1,
        "ft_deployment": "tuned",
        "pv_deployment": "plain",
    }
    tables = (
        make_table_df(spark, "eval_runs", [run]),
        make_table_df(spark, "question_records", RECORDS[:3]),
        make_table_df(
            spark,
            "model_calls",
            make_logged_calls(1, 0) + make_logged_calls(1, 1, "oops"),
        ),
    )
    setup = replace(call_log.setup(lambda _: '{"answer": "new"}'), judge_model=None)
    for _ in range(2):
        resume_stopped_runs(*tables, str(tmp_path), setup)
        outcomes_df = (
            get_outcome_table(spark, str(tmp_path)).read().orderBy("record_id")
        )
        assert outcomes_df.select(
            "previous_status", "status", "o4_ft_answer"
        ).collect() == [
            ("ok", "ok", "f"),
            ("verdict_bad_json", "ok", "new"),
            ("not_started", "ok", "new"),
        ]
        assert len(call_log.calls()) == 6
    stage_model_pairs = {(call["stage"], call["model"]) for call in call_log.calls()}
    assert stage_model_pairs == {("ft", "tuned"), ("base", "plain"), ("judge", "plain")}
