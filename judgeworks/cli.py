"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame

from judgeworks.clients.calling import CallPolicy
from judgeworks.clients.hosted import HostedChatClient
from judgeworks.clients.prompts import JSON_SUFFIX
from judgeworks.clients.setup import DRY_RUN_SETUP, EvaluationSetup
from judgeworks.jobs.evaluate import evaluate_files
from judgeworks.jobs.import_folders import import_folders
from judgeworks.jobs.latest_verdicts import merge_verdicts
from judgeworks.jobs.load_records import load_records
from judgeworks.jobs.viewer import analyze_folders, list_folders, report_tables
from judgeworks.plans.catalog import named_queries
from judgeworks.runtime.scratch import new_scratch_path
from judgeworks.runtime.session import build_session
from judgeworks.sources.record_files import BadRecordError, resolve_input_path
from judgeworks.sources.tables import read_tables
from judgeworks.streaming import (
    call_health,
    incremental,
    progress,
    reply_pairs,
    scoreboard,
)
from judgeworks.streaming.runner import StreamOptions, read_table_stream

log = logging.getLogger(__name__)

_MONITORS = {
    "call-health": ("model_calls", call_health.start_call_health),
    "progress": ("model_calls", progress.start_progress),
    "reply-pairs": ("model_calls", reply_pairs.start_reply_pairs),
    "scoreboard": ("answer_scores", scoreboard.start_scoreboard),
}

_POLICY_OPTIONS = {
    "max_workers": (int, "most calls in flight across the cluster"),
    "batch_size": (int, "records that a worker takes at a time"),
    "records_per_save": (int, "least records per worker between saves of the replies"),
    "seconds_per_save": (float, "least time between saves of the replies"),
    "requests_per_second": (float, "most calls per second across the cluster"),
    "pause_seconds": (float, "rest after each record"),
    "max_attempts": (int, "most attempts per call"),
    "retry_wait_seconds": (
        float,
        "wait before the second attempt, doubling after that",
    ),
    "timeout_seconds": (float, "longest wait for one reply"),
    "max_tokens": (int, "most tokens per reply"),
}


class UsageError(Exception):
    """Raised when command-line options are missing or invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("judgeworks").setLevel(logging.INFO)
    try:
        args.run(args)
    except (UsageError, FileNotFoundError, BadRecordError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="judgeworks", description="Evaluate answers on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        sub.set_defaults(run=handler)
        return sub

    sub = add_command("evaluate", _run_evaluate)
    _add_input_options(sub)
    sub.add_argument("--output-dir", default="results")
    sub.add_argument(
        "--max-records", type=int, help="per dataset; negative drops from the end"
    )
    sub.add_argument(
        "--resume", action="store_true", help="keep the good outcomes already saved"
    )
    sub.add_argument(
        "--shared-prompt",
        action="store_true",
        help="instruct the models as the first record does",
    )
    _add_model_options(sub)

    sub = add_command("load", _run_load)
    _add_input_options(sub)
    sub.add_argument("--output-dir", required=True)
    sub.add_argument("--strict", action="store_true", help="fail on any bad line")

    sub = add_command("view", _run_view)
    sub.add_argument(
        "root", nargs="?", default=".", help="a result folder, or a folder of them"
    )
    sub.add_argument(
        "--list", action="store_true", help="only list the folders and their files"
    )
    sub.add_argument("--output-dir", help="where to save the report and the chart data")

    sub = add_command("import", _run_import)
    sub.add_argument("root", help="a folder of result folders")
    sub.add_argument("--output-dir", required=True, help="the folder of the tables")

    add_command("queries", _list_queries)

    sub = add_command("query", _run_query)
    sub.add_argument("name", choices=named_queries(), metavar="NAME")
    sub.add_argument("data_dir", help="the folder that holds the tables")
    sub.add_argument("--save", metavar="PATH", help="write the whole result as Parquet")
    sub.add_argument("--output-dir", help="for queries that save files of their own")
    _add_model_options(sub)

    sub = add_command("merge-verdicts", _run_merge)
    sub.add_argument(
        "data_dir", help="a folder with the load's answer_scores and eval_runs"
    )
    sub.add_argument("--output-dir", required=True)

    sub = add_command("stream", _run_stream)
    sub.add_argument("job", choices=["evaluate", *_MONITORS])
    sub.add_argument("input", help="the folder in which files arrive")
    sub.add_argument("--output-dir", required=True)
    sub.add_argument(
        "--poll-seconds", type=int, help="keep running; default: stop when caught up"
    )
    sub.add_argument("--files-per-batch", type=int, default=1000)
    sub.add_argument("--state-partitions", type=int)
    _add_model_options(sub)
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input", nargs="?", help="path or URI of a JSON Lines file or a folder"
    )
    parser.add_argument(
        "--local-data", metavar="PATH", help="a local input to use instead"
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    model_group = parser.add_argument_group("models")
    model_group.add_argument(
        "--rehearse", action="store_true", help="use the offline stand-ins"
    )
    model_group.add_argument(
        "--endpoint", help="chat-completions URL, which may contain {model}"
    )
    model_group.add_argument(
        "--key-variable", help="the executors' environment variable with the key"
    )
    model_group.add_argument("--key-header", default="Authorization")
    model_group.add_argument("--ft-model")
    model_group.add_argument("--base-model")
    model_group.add_argument("--judge-model", help="default: the base model")
    model_group.add_argument("--answer-prompt", type=Path, metavar="FILE")
    model_group.add_argument("--judge-prompt", type=Path, metavar="FILE")
    policy_group = parser.add_argument_group("limits on calls")
    for field in fields(CallPolicy):
        arg_type, help_text = _POLICY_OPTIONS[field.name]
        flag = "--" + field.name.replace("_", "-")
        policy_group.add_argument(
            flag, type=arg_type, metavar="N", help=f"{help_text} ({field.default})"
        )


def build_evaluation_setup(
    args: argparse.Namespace, dry_run_setup: EvaluationSetup = DRY_RUN_SETUP
) -> EvaluationSetup:
    """Build an ``EvaluationSetup`` from the model options.

    The job's ``dry_run_setup`` provides the default judge prompt. If it specifies no models, the
    model options are optional and each run's own deployments are used.
    """
    if args.rehearse:
        setup = dry_run_setup
    elif args.endpoint and (
        not dry_run_setup.ft_model or (args.ft_model and args.base_model)
    ):
        client = HostedChatClient(args.endpoint, args.key_variable, args.key_header)
        models = args.ft_model, args.base_model, args.judge_model
        setup = EvaluationSetup(
            client, *models, judge_prompt=dry_run_setup.judge_prompt
        )
    else:
        raise UsageError(
            "give --endpoint, --ft-model and --base-model, or else --rehearse"
        )
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    policy_overrides = {
        name: provided_args[name] for name in _POLICY_OPTIONS if name in provided_args
    }
    prompt_overrides = {
        name: provided_args[name].read_text(encoding="utf-8")
        for name in ("answer_prompt", "judge_prompt")
        if name in provided_args
    }
    try:
        return replace(
            setup, policy=replace(setup.policy, **policy_overrides), **prompt_overrides
        )
    except ValueError as exc:
        raise UsageError(exc) from exc


def _resolve_input_path(args: argparse.Namespace) -> str:
    try:
        return resolve_input_path(args.input, args.local_data)
    except ValueError as exc:
        raise UsageError(exc) from exc


def _show_result(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=60)


def _run_evaluate(args: argparse.Namespace) -> None:
    """Ask both models about JSON Lines records, have the answers judged and save the results."""
    input_path = _resolve_input_path(args)
    setup = build_evaluation_setup(args)
    prompt_suffix = JSON_SUFFIX if args.shared_prompt else None
    result = evaluate_files(
        build_session(),
        input_path,
        args.output_dir,
        setup,
        args.max_records,
        prompt_suffix,
        args.resume,
    )
    _show_result(result.summary.orderBy("dataset"), args)


def _run_load(args: argparse.Namespace) -> None:
    """Load JSON Lines records into a table, setting bad lines aside."""
    lines_df = load_records(
        build_session(), _resolve_input_path(args), args.output_dir, strict=args.strict
    )
    _show_result(
        lines_df.groupBy("file_name", "status").count().orderBy("file_name", "status"),
        args,
    )


def _run_view(args: argparse.Namespace) -> None:
    """Report on saved result folders."""
    spark = build_session()
    if args.list:
        _show_result(
            list_folders(spark, args.root).orderBy("folder", "file_name"), args
        )
        return
    output_dir = args.output_dir or new_scratch_path(spark, "analysis")
    for report_df in report_tables(analyze_folders(spark, args.root, output_dir)):
        _show_result(report_df, args)
    log.info("Report and chart data saved to %s", output_dir)


def _run_import(args: argparse.Namespace) -> None:
    """Turn saved result folders into runs in the warehouse tables."""
    records_df = import_folders(build_session(), args.root, args.output_dir)
    _show_result(
        records_df.groupBy("folder", "status").count().orderBy("folder", "status"), args
    )


def _list_queries(_args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{query.__doc__}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query over the warehouse tables."""
    query = named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    query_kwargs = (
        {"output_dir": args.output_dir} if "output_dir" in query_params else {}
    )
    if "setup" in query_params:
        query_kwargs["setup"] = build_evaluation_setup(
            args, query_params["setup"].default
        )
    result_df = query(build_session(), args.data_dir, **query_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show_result(result_df, args)


def _run_merge(args: argparse.Namespace) -> None:
    """Merge a load of runs into the table of each record's latest verdict."""
    verdicts_df, runs_df = read_tables(
        build_session(), args.data_dir, "answer_scores", "eval_runs"
    )
    merge_verdicts(verdicts_df, runs_df, args.output_dir)


def _run_stream(args: argparse.Namespace) -> None:
    """Follow a folder of arriving files, carrying on from the last stop."""
    spark = build_session()
    options = StreamOptions(args.poll_seconds, args.state_partitions)
    if args.job == "evaluate":
        setup = build_evaluation_setup(args)
        records_df = incremental.read_record_stream(
            spark, args.input, args.files_per_batch
        )
        query = incremental.start_evaluation(
            records_df, args.output_dir, setup, options
        )
    else:
        table_name, start_monitor = _MONITORS[args.job]
        stream_df = read_table_stream(
            spark, args.input, table_name, args.files_per_batch
        )
        query = start_monitor(stream_df, args.output_dir, options)
    query.awaitTermination()
