"""Tests for the command-line interface."""

import shutil

import pytest

from judgeworks.cli import build_parser, build_evaluation_setup, main
from judgeworks.jobs.latest_verdicts import get_latest_verdicts_table
from judgeworks.plans.catalog import named_queries
from judgeworks.streaming.scoreboard import scoreboard_table
from tests.support.clients import record, write_records


def test_evaluate_then_view(spark, tmp_path, capsys):
    input_path = write_records(tmp_path / "set.jsonl", [record(i) for i in range(20)])
    output_dir = f"{tmp_path}/out"
    path_args = ["--local-data", input_path, "--output-dir", output_dir]
    main(["evaluate", *path_args, "--max-records=-5", "--rehearse"])
    assert "|set.jsonl|15|" in capsys.readouterr().out.replace(" ", "")
    main(["view", output_dir, "--list"])
    assert "df_with_answers.csv|loaded|15|" in capsys.readouterr().out.replace(" ", "")
    main(["view", f"{output_dir}/dataset=set.jsonl"])
    assert "win_pct" in capsys.readouterr().out


def test_defaults_for_hosted_models(tmp_path):
    (tmp_path / "rubric.txt").write_text("Grade.")
    model_args = [
        "--endpoint=https://models.invalid",
        "--ft-model",
        "tuned",
        "--base-model",
        "plain",
    ]
    options = ["--max-attempts", "3", "--judge-prompt", f"{tmp_path}/rubric.txt"]
    args = build_parser().parse_args(["evaluate", "in.jsonl", *model_args, *options])
    setup = build_evaluation_setup(args)
    assert (setup.judge, setup.judge_prompt, args.max_records) == (
        "plain",
        "Grade.",
        None,
    )
    policy = setup.policy
    assert (policy.max_workers, policy.batch_size, policy.max_attempts) == (4, 10, 3)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["evaluate", "in.jsonl"], "--rehearse"),
        (["evaluate", "--rehearse"], "No input"),
        (["evaluate", "in.jsonl", "--rehearse", "--max-workers", "0"], "max_workers"),
        (["load", "/absent.jsonl", "--output-dir", "unused"], "Input not found"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert message in capsys.readouterr().err


def test_queries_are_listed_and_run(spark, sample, tmp_path, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    main(
        [
            "query",
            "generate_with_retry",
            sample.dir,
            "--rehearse",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    attempts_df = spark.read.parquet(f"{tmp_path}/out").select("attempts").distinct()
    assert sorted(attempts_df.collect()) == [(1,), (2,), (3,)]


def test_merge_and_stream(spark, awkward, tmp_path):
    main(["merge-verdicts", awkward.dir, "--output-dir", f"{tmp_path}/latest"])
    assert not get_latest_verdicts_table(spark, f"{tmp_path}/latest").read().isEmpty()
    (tmp_path / "in").mkdir()
    shutil.copy(f"{awkward.dir}/answer_scores.parquet", tmp_path / "in")
    main(
        ["stream", "scoreboard", f"{tmp_path}/in", "--output-dir", f"{tmp_path}/board"]
    )
    scoreboard_df = scoreboard_table(spark, f"{tmp_path}/board").read()
    totals_df = scoreboard_df.selectExpr("sum(n_verdicts + n_replaced)")
    assert totals_df.first()[0] == len(awkward.rows("answer_scores"))
