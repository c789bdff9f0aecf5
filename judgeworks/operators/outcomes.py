"""Resolve each record's outcome from logged or live model replies.

A *reply table* has one row per record and the struct columns ``ft``, ``base`` and ``judge``, each
with ``success`` and ``content``, or null where no call was made. ``resolve_outcomes`` converts it
to an *outcome table*. The saved scores, answers and dead letters are projections of that table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    struct,
    when,
)

from judgeworks.functions.replies import (
    decode_answer,
    decode_verdict,
    record_status,
    reply_status,
)
from judgeworks.functions.sections import DEFAULT_MARKERS, SectionMarkers, judge_input
from judgeworks.operators.joins import join_lookup
from judgeworks.operators.records import (
    index_records,
    prepare_records,
    select_run_records,
)
from judgeworks.vocabulary import (
    ANSWER_STAGES,
    DEAD_LETTER_COLUMNS,
    RECORD_KEY,
    STAGES,
    VERDICT_COLUMNS,
)

SAVED_VERDICT_COLUMNS = (*VERDICT_COLUMNS, "other_fields")

# Distinguishes judge JSON syntax errors from answer model errors in saved dead letters.
JUDGE_ERROR_PREFIX = "Evaluation JSON error: "


def deciding_call_aggs(
    fields: Sequence[str], stages: Sequence[str] = STAGES
) -> list[Column]:
    """Build aggregates that select ``fields`` from each stage's deciding call, one struct each.

    The deciding call has the highest attempt, with ties broken by the highest ``call_id``. The
    result is unaffected by duplicates and row order, so it suits both batch and streaming queries.
    """
    call = struct("attempt", "call_id", *fields)
    return [F.max(when(col("stage") == stage, call)).alias(stage) for stage in stages]


def with_reply_status(calls: DataFrame) -> DataFrame:
    """Add each call's ``status`` up front, so later shuffles can omit the reply content."""
    status = reply_status(col("stage"), col("success"), col("content"))
    return calls.withColumn("status", status)


def record_status_expr() -> Column:
    """Derive a record's status from the structs produced by ``deciding_call_aggs(["status"])``."""
    return record_status(*[col(f"{stage}.status") for stage in STAGES]).alias("status")


def record_statuses(calls: DataFrame) -> DataFrame:
    """Return the ``status`` and distinct call count for each run and record in the log."""
    return (
        with_reply_status(calls)
        .groupBy(*RECORD_KEY)
        .agg(
            *deciding_call_aggs(["status"]), count_distinct("call_id").alias("n_calls")
        )
        .select(*RECORD_KEY, record_status_expr(), "n_calls")
    )


def build_reply_table(calls: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Aggregate a call log into a reply table."""
    return calls.groupBy(*RECORD_KEY).agg(
        *deciding_call_aggs(["success", "content"], stages)
    )


def with_decoded_answers(replies: DataFrame) -> DataFrame:
    """Add ``ft_decoded`` and ``base_decoded`` to a reply table if they are missing."""
    return replies.withColumns(
        {
            f"{stage}_decoded": decode_answer(
                col(stage)["success"], col(stage)["content"]
            )
            for stage in ANSWER_STAGES
            if f"{stage}_decoded" not in replies.columns
        }
    )


def answers_usable() -> Column:
    """Return whether both decoded answers are ``ok``, so the record can be sent to the judge."""
    return (col("ft_decoded.status") == "ok") & (col("base_decoded.status") == "ok")


def decoded_judge_input() -> Column:
    """Build the judge's user message from a row's sections and decoded answers."""
    return judge_input(col("ft_decoded.answer"), col("base_decoded.answer"))


def build_judge_inputs(
    calls: DataFrame, records: DataFrame, markers: SectionMarkers = DEFAULT_MARKERS
) -> DataFrame:
    """Build the ``judge_input`` for each run and record whose two logged answers are usable."""
    replies = build_reply_table(
        calls.filter(col("stage").isin(*ANSWER_STAGES)), ANSWER_STAGES
    )
    usable = with_decoded_answers(replies).filter(answers_usable())
    return prepare_records(usable.join(records, "record_id"), markers).select(
        *RECORD_KEY, decoded_judge_input().alias("judge_input")
    )


def resolve_outcomes(replies: DataFrame) -> DataFrame:
    """Replace the reply columns of a reply table with the outcome columns.

    Answers and the verdict are kept only if every stage is ``ok``, so a judge failure sets both
    answers to ``''``. Raw replies are kept only for JSON syntax errors.
    """
    ft = col("ft_decoded")
    base = col("base_decoded")
    verdict = col("verdict")
    decoded = (
        with_decoded_answers(replies)
        .withColumn(
            "verdict", decode_verdict(col("judge.success"), col("judge.content"))
        )
        .withColumn(
            "status", record_status(ft["status"], base["status"], verdict["status"])
        )
    )
    is_ok = col("status") == "ok"
    answer_malformed = col("status") == "answer_bad_json"
    verdict_malformed = col("status") == "verdict_bad_json"
    error = when(answer_malformed, coalesce(ft["error"], base["error"])).when(
        verdict_malformed, concat(lit(JUDGE_ERROR_PREFIX), verdict["error"])
    )
    return decoded.withColumns(
        {
            "o4_ft_answer": coalesce(when(is_ok, ft["answer"]), lit("")),
            "o4_pv_answer": coalesce(when(is_ok, base["answer"]), lit("")),
            **{name: when(is_ok, verdict[name]) for name in SAVED_VERDICT_COLUMNS},
            "error": error,
            "ft_response": when(answer_malformed, col("ft.content")),
            "pv_response": when(answer_malformed, col("base.content")),
            "evaluation_response": when(verdict_malformed, col("judge.content")),
        }
    ).drop(*STAGES, "ft_decoded", "base_decoded", "verdict")


def filter_calls_by_runs(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter the call log to the given ``runs``."""
    return join_lookup(calls, runs.select("run_id"), ["run_id"], "call_id", "left_semi")


def build_outcomes_from_log(
    runs: DataFrame, records: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the logged outcome of every record selected by each run.

    Records with no logged calls are ``not_started``. Only the id columns of ``records`` are read.
    """
    selected = select_run_records(runs, records.select("dataset_id", "record_id"))
    replies = build_reply_table(filter_calls_by_runs(calls, runs)).withColumn(
        "started", lit(True)
    )
    outcomes = resolve_outcomes(selected.join(replies, list(RECORD_KEY), "left"))
    status = when(col("started"), col("status")).otherwise("not_started")
    return outcomes.withColumn("status", status).drop("started")


def extract_verdicts(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the verdicts of the ``ok`` records, with ``keys`` and ``record_index``."""
    succeeded = outcomes.filter(col("status") == "ok")
    return succeeded.select(*keys, *SAVED_VERDICT_COLUMNS, "record_index")


def extract_dead_letters(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the raw replies with JSON syntax errors, with ``keys`` and the record's ``line``."""
    return outcomes.filter(col("error").isNotNull()).select(
        *keys, col("record_index").alias("line"), *DEAD_LETTER_COLUMNS
    )


def extract_logged_dead_letters(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Extract dead letters from a call log. ``line`` is null for records not in ``records``."""
    # Judge replies are the longest of the three, so shuffle their content only when malformed.
    needs_content = (col("stage") != "judge") | (col("status") == "bad_json")
    failed = resolve_outcomes(
        with_reply_status(calls)
        .withColumn("content", when(needs_content, col("content")))
        .groupBy(*RECORD_KEY)
        .agg(*deciding_call_aggs(["status", "success", "content"]))
        .filter(record_status_expr().endswith("bad_json"))
    )
    positions = index_records(records.select("dataset_id", "record_id"))
    return extract_dead_letters(failed.join(positions, "record_id", "left"), RECORD_KEY)
