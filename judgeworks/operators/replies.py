"""Decode the raw replies in a model call log.

The log may deliver duplicate entries, so every operator counts each ``call_id`` once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, when

from judgeworks.functions.replies import (
    decode_answer,
    decode_pairwise,
    decode_verdict,
    extract_key_types,
    verdict_status,
)
from judgeworks.functions.scores import short_name
from judgeworks.operators.joins import join_lookup
from judgeworks.runtime.scratch import materialize
from judgeworks.vocabulary import ANSWER_STAGES, PAIRWISE_SIDES, VERDICT_COLUMNS

# Weights of the two criterion scores in a pairwise verdict.
COVERAGE_WEIGHT = 0.7
READABILITY_WEIGHT = 0.3

_TIE_TOLERANCE = 1e-9
# A total that the judge rounds to two decimals can be off by up to 0.005.
_ROUNDING_TOLERANCE = 0.005001

_CALL_KEY = ("call_id", "run_id", "record_id")


def decode_answers(calls: DataFrame) -> DataFrame:
    """Return the ``status`` and ``answer`` of each distinct call to an answer model."""
    replies = calls.filter(col("stage").isin(*ANSWER_STAGES))
    return (
        replies.select(*_CALL_KEY, "stage", "success", "content")
        .distinct()
        .withColumn("reply", decode_answer(col("success"), col("content")))
        .select(*_CALL_KEY, "stage", "reply.status", "reply.answer")
    )


def decode_verdicts(calls: DataFrame) -> DataFrame:
    """Return the ``status`` and typed verdict of each distinct call to the judge."""
    return (
        calls.filter(col("stage") == "judge")
        .select(*_CALL_KEY, "success", "content")
        .distinct()
        .withColumn("reply", decode_verdict(col("success"), col("content")))
        .select(
            *_CALL_KEY,
            verdict_status(col("reply.status")).alias("status"),
            *[f"reply.{name}" for name in VERDICT_COLUMNS],
        )
    )


def with_decoded_reply(calls: DataFrame) -> DataFrame:
    """Add ``status``, plus ``answer`` for answer calls or ``best_answer`` for judge calls."""
    is_judge = col("stage") == "judge"
    success = col("success")
    content = col("content")
    decoded = calls.withColumns(
        {
            "answered": decode_answer(when(~is_judge, success), content),
            "judged": decode_verdict(when(is_judge, success), content),
        }
    )
    status = coalesce("answered.status", verdict_status(col("judged.status"))).alias(
        "status"
    )
    return decoded.select(
        *calls.columns, status, "answered.answer", "judged.best_answer"
    )


def verdict_key_profile(calls: DataFrame) -> DataFrame:
    """Count the top-level JSON keys in the judge's replies, by run and value type."""
    json_objects = (
        calls.filter((col("stage") == "judge") & col("success"))
        .select("call_id", "run_id", extract_key_types(col("content")).alias("fields"))
        .filter(col("fields").isNotNull())
        .distinct()
    )
    # Most replies share a schema, so this is small. Materialize it to avoid decoding again below.
    schema_counts = materialize(
        json_objects.groupBy("run_id", "fields").count(), "layouts"
    )
    totals = schema_counts.groupBy("run_id").agg(F.sum("count").alias("n_objects"))

    def count_by_type(value_type: str) -> Column:
        return F.sum(when(col("kind") == value_type, col("count")).otherwise(0)).alias(
            f"n_{value_type}"
        )

    key_counts = (
        schema_counts.select("run_id", "count", inline("fields"))
        .groupBy("run_id", "field_name")
        .agg(
            F.sum("count").alias("n_replies"),
            *map(count_by_type, ("number", "string", "null", "other")),
        )
    )
    return (
        join_lookup(key_counts, totals, ["run_id"], "field_name")
        .withColumn("n_absent", col("n_objects") - col("n_replies"))
        .drop("n_objects")
    )


def score_pairwise(replies: DataFrame) -> DataFrame:
    """Replace the ``content`` of pairwise verdicts with the ``pairwise_figures`` columns."""
    passthrough_columns = [name for name in replies.columns if name != "content"]
    decoded = replies.withColumn("reply", decode_pairwise(lit(True), col("content")))
    return decoded.select(*passthrough_columns, *pairwise_figures(col("reply")))


def pairwise_details(reply: Column) -> list[Column]:
    """Extract each side's criterion scores and reasoning from a decoded pairwise verdict."""
    return [
        reply[side][field].alias(f"{short_name(side)}_{field}")
        for side in PAIRWISE_SIDES
        for field in ("coverage", "readability", "reasoning")
    ]


def pairwise_figures(reply: Column) -> list[Column]:
    """Return the status, weighted scores and winner of a decoded pairwise verdict.

    Weighted scores are recomputed from the criterion scores. ``miscalculated`` flags a mismatch
    with the judge's stated total, and ``best_answer`` is the winner that the judge reported.
    """
    weighted, has_mismatch = {}, lit(False)
    for side in PAIRWISE_SIDES:
        scores = reply[side]
        weighted[side] = (
            scores.coverage * COVERAGE_WEIGHT + scores.readability * READABILITY_WEIGHT
        )
        has_mismatch = has_mismatch | (
            F.abs(scores.stated - weighted[side]) > _ROUNDING_TOLERANCE
        ).eqNullSafe(True)
    generated, reference = PAIRWISE_SIDES
    margin = weighted[generated] - weighted[reference]
    winner = (
        when(F.abs(margin) <= _TIE_TOLERANCE, "tie")
        .when(margin > 0, generated)
        .when(margin < 0, reference)
    )
    return [
        reply["status"].alias("status"),
        *[total.alias(f"{short_name(side)}_score") for side, total in weighted.items()],
        reply["best_answer"].alias("best_answer"),
        winner.alias("winner"),
        when(reply["status"] == "ok", has_mismatch).alias("miscalculated"),
    ]
