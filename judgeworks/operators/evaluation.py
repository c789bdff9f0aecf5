"""Answer generation and scoring by a judge model.

Functions that call models run eagerly and return a materialized table, so reading the result again
never repeats a call.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from judgeworks.clients.prompts import JSON_SUFFIX
from judgeworks.clients.setup import EvaluationSetup
from judgeworks.functions import sections
from judgeworks.functions.replies import (
    decode_marks,
    decode_pairwise,
    decode_verdict,
    verdict_status,
)
from judgeworks.functions.sections import DEFAULT_MARKERS, SectionMarkers
from judgeworks.functions.text import has_text
from judgeworks.operators import outcomes
from judgeworks.operators.inference import (
    MessageSpec,
    materialize_in_batches,
    with_replies,
)
from judgeworks.operators.joins import join_lookup
from judgeworks.operators.records import prepare_records
from judgeworks.operators.replies import pairwise_details, pairwise_figures
from judgeworks.runtime.scratch import materialize
from judgeworks.vocabulary import ANSWER_STAGES, SAVED_RECORD_KEY, STAGES


def generate_replies(
    records: DataFrame,
    setup: EvaluationSetup,
    model: str,
    output_dir: str | None = None,
    keys: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Call one model on every record and return one row per record with the reply fields."""

    def generate_batch(batch: DataFrame) -> DataFrame:
        return _with_answer_replies(batch, setup, {"reply": model}).select(
            *keys, "reply.*"
        )

    inputs = records.select(*keys, "messages")
    return materialize_in_batches(
        inputs, generate_batch, setup.policy, output_dir=output_dir
    )


def generate_candidates(
    records: DataFrame,
    setup: EvaluationSetup,
    output_dir: str | None = None,
    keys: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Call both answering models on every record and return one row per record and ``model``."""

    def generate_batch(batch: DataFrame) -> DataFrame:
        return _with_answer_replies(batch, setup, setup.answering_models).drop(
            "messages"
        )

    inputs = records.select(*keys, "messages")
    replies = materialize_in_batches(
        inputs, generate_batch, setup.policy, output_dir=output_dir
    )
    per_model = replies.unpivot(list(keys), list(ANSWER_STAGES), "model", "reply")
    return per_model.select(*keys, "model", "reply.*")


def evaluate_records(
    records: DataFrame,
    setup: EvaluationSetup,
    system: Column | None = None,
    keep: Sequence[str] | None = None,
    on_stored: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run the full evaluation pipeline, adding the outcome columns, ``calls`` and call counts.

    Both models answer every record, and the judge is called only where both answers are usable.
    Answers are materialized before judging starts, so a judging failure does not regenerate them.

    Args:
        system: Per-row system message that overrides the one in ``setup``.
        keep: Input columns to include in the result; all by default.
        on_stored: Callback that receives each batch of outcomes, so that they can be saved in case
            the job is interrupted.
    """
    columns_to_drop = [
        name for name in records.columns if keep is not None and name not in keep
    ]
    models = setup.answering_models | {"judge": setup.judge}
    calls = concat(
        *(_stage_call_entries(stage, model) for stage, model in models.items())
    )
    call_stats = {
        "n_calls": size("calls"),
        "n_failed_calls": size(array_compact("calls.error")),
        "call_error": coalesce(*[col(stage)["error"] for stage in STAGES]),
    }

    def evaluate_batch(batch: DataFrame) -> DataFrame:
        replies = _with_answer_replies(batch, setup, setup.answering_models, system)
        answered = materialize(outcomes.with_decoded_answers(replies), "answers")
        judge_input = when(outcomes.answers_usable(), outcomes.decoded_judge_input())
        prepared = prepare_records(answered, setup.markers)
        judged = _with_judge_reply(prepared, answered.columns, judge_input, setup)
        with_calls = judged.withColumn("calls", calls).withColumns(call_stats)
        return outcomes.resolve_outcomes(with_calls.drop(*columns_to_drop))

    return materialize_in_batches(records, evaluate_batch, setup.policy, on_stored)


def with_shared_prompt(
    records: DataFrame,
    suffix: str = JSON_SUFFIX,
    by: str = "dataset_id",
    order: str = "record_id",
    markers: SectionMarkers = DEFAULT_MARKERS,
) -> DataFrame:
    """Add ``system_prompt``: the instruction from the dataset's first record, plus ``suffix``."""
    first_text = min_by(sections.prompt_text(col("messages")), order)
    prompts = records.groupBy(by).agg(
        concat(sections.extract_instruction(first_text, markers), lit(suffix)).alias(
            "system_prompt"
        )
    )
    return join_lookup(records, prompts, [by], order)


def judge_answers(
    answers: DataFrame, setup: EvaluationSetup, keys: Sequence[str] = SAVED_RECORD_KEY
) -> DataFrame:
    """Rescore saved answers with the judge, skipping records that are missing either answer.

    Returns ``keys``, ``status``, the verdict columns and the dead-letter columns.
    """
    status = verdict_status(col("reply.status")).alias("status")
    columns = [
        status,
        *[col(f"reply.{name}") for name in outcomes.SAVED_VERDICT_COLUMNS],
    ]
    return _run_judge(
        _build_three_way_inputs(answers, keys), setup, decode_verdict, columns
    )


def judge_by_rubric(
    answers: DataFrame,
    setup: EvaluationSetup,
    output_dir: str | None = None,
    keys: Sequence[str] = SAVED_RECORD_KEY,
) -> DataFrame:
    """Like ``judge_answers``, for a judge prompted for rubric ``marks`` (see ``decode_marks``)."""
    columns = [verdict_status(col("reply.status")).alias("status"), col("reply.marks")]
    return _run_judge(
        _build_three_way_inputs(answers, keys), setup, decode_marks, columns, output_dir
    )


def judge_pairwise(
    answers: DataFrame,
    setup: EvaluationSetup,
    output_dir: str | None = None,
    keys: Sequence[str] = SAVED_RECORD_KEY,
) -> DataFrame:
    """Have the judge compare each saved fine-tuned answer with its reference answer only.

    Returns ``keys``, the verdict's metrics and details, and the dead-letter columns.
    """
    judge_input = sections.build_pairwise_input(col("o4_ft_answer"))
    inputs = answers.filter(has_text("o4_ft_answer")).select(
        *keys, judge_input.alias("text")
    )
    columns = [*pairwise_figures(col("reply")), *pairwise_details(col("reply"))]
    return _run_judge(inputs, setup, decode_pairwise, columns, output_dir)


def _build_three_way_inputs(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    judge_input = sections.judge_input(col("o4_ft_answer"), col("o4_pv_answer"))
    complete_answers = answers.filter(
        has_text("o4_ft_answer") & has_text("o4_pv_answer")
    )
    return complete_answers.select(*keys, judge_input.alias("text"))


def _run_judge(
    inputs: DataFrame,
    setup: EvaluationSetup,
    decode: Callable[[Column, Column], Column],
    columns: Sequence[Column],
    output_dir: str | None = None,
) -> DataFrame:
    """Replace ``text`` with ``columns`` of the judge's decoded ``reply`` and dead-letter columns."""
    keys = inputs.drop("text").columns
    content = col("judge.content")
    error = col("reply.error")

    def judge_batch(batch: DataFrame) -> DataFrame:
        judged = _with_judge_reply(batch, keys, col("text"), setup)
        return judged.withColumn("reply", decode(col("judge.success"), content)).select(
            *keys,
            *columns,
            concat(lit(outcomes.JUDGE_ERROR_PREFIX), error).alias("error"),
            lit(None).cast("string").alias("ft_response"),
            lit(None).cast("string").alias("pv_response"),
            when(error.isNotNull(), content).alias("evaluation_response"),
        )

    return materialize_in_batches(
        inputs, judge_batch, setup.policy, output_dir=output_dir
    )


def _stage_call_entries(stage: str, model: str | Column) -> Column:
    """Build a stage's array of ``schemas.CALLS_SCHEMA`` entries; empty if it made no calls."""
    reply = col(stage)

    def build_entry(attempt: Column, index: Column) -> Column:
        success = attempt["error"].isNull()
        fields = {
            "stage": lit(stage),
            "attempt": index + 1,
            "deployment": lit(model),
            **{name: attempt[name] for name in ("started_at", "latency_ms")},
            "success": success,
            "content": when(success, reply["content"]),
            **{
                name: attempt[name]
                for name in ("error", "prompt_tokens", "completion_tokens")
            },
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return transform(coalesce(reply["history"], array()), build_entry)


def _with_answer_replies(
    records: DataFrame,
    setup: EvaluationSetup,
    models: Mapping[str, str | Column],
    system: Column | None = None,
) -> DataFrame:
    user_message = sections.extract_model_input(
        sections.prompt_text(col("messages")), setup.markers
    )
    messages = MessageSpec(
        models, setup.answer_prompt if system is None else system, user_message
    )
    return with_replies(records, messages, setup.client, setup.policy)


def _with_judge_reply(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    judge_input: Column,
    setup: EvaluationSetup,
) -> DataFrame:
    messages = MessageSpec({"judge": setup.judge}, setup.judge_prompt, col("_text"))
    inputs = df.select(*passthrough_columns, judge_input.alias("_text"))
    return with_replies(inputs, messages, setup.client, setup.policy).drop("_text")
