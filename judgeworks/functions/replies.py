"""Column functions that strictly decode raw model replies into structs.

Each struct has a ``status``: ``failed`` (the call raised), ``empty`` (no content), ``bad_json``,
``bad_shape`` (valid JSON with the wrong structure) or ``ok``. ``error`` describes a syntax error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring_index, when

from judgeworks import schemas
from judgeworks.functions.batched import apply_batched_udf
from judgeworks.functions.json_values import (
    LongInteger,
    as_number,
    as_score,
    as_text,
    to_python_str,
    other_fields,
    parse_json_object,
)
from judgeworks.functions.text import substring_from
from judgeworks.vocabulary import (
    CANDIDATES,
    CRITERIA,
    DEFECTS,
    PAIRWISE_SIDES,
    REASONING_COLUMNS,
    SCORE_COLUMNS,
    VERDICT_COLUMNS,
)

_VERDICT_KEYS = frozenset(VERDICT_COLUMNS)
_JSON_TYPE_NAMES = dict.fromkeys((int, LongInteger, float), "number")
_JSON_TYPE_NAMES |= {str: "string", type(None): "null"}


def _parse_reply(success: bool, content: str | None, needs_answer: bool = False):
    if not success:
        return "failed", None, {}
    status, error, fields = parse_json_object(content)
    if status == "ok" and needs_answer and "answer" not in fields:
        return "bad_shape", None, {}
    return status, error, fields


def reply_status(stage: Column, success: Column, content: Column) -> Column:
    """Return only the parse status of a reply from any stage."""

    def parse_status(needs_answer, succeeded, text):
        return _parse_reply(succeeded, text, needs_answer)[0]

    return apply_batched_udf(parse_status, "string", stage != "judge", success, content)


def decode_answer(success: Column, content: Column) -> Column:
    """Decode ``{"answer": ...}`` into ``(status, error, answer, is_text)``.

    Returns null if no call was made. A non-string answer is formatted as a Python literal, which
    is the form the judge receives.
    """

    def decode(succeeded, text):
        if succeeded is None:
            return None
        status, error, fields = _parse_reply(succeeded, text, needs_answer=True)
        value = fields.get("answer")
        answer = None if value is None else as_text(to_python_str(value))
        return status, error, answer, isinstance(value, str)

    return_type = "status string, error string, answer string, is_text boolean"
    return apply_batched_udf(decode, return_type, success, content)


def decode_verdict(success: Column, content: Column) -> Column:
    """Decode a judge's reply into ``(status, error)`` and the verdict fields.

    Returns null if no call was made. Any JSON object is ``ok``, even one without scores.
    Unexpected keys are preserved as JSON in ``other_fields``.
    """

    def decode(succeeded, text):
        if succeeded is None:
            return None
        status, error, fields = _parse_reply(succeeded, text)
        return (
            status,
            error,
            as_text(fields.get("best_answer")),
            *[as_score(fields.get(name)) for name in SCORE_COLUMNS.values()],
            *[as_text(fields.get(name)) for name in REASONING_COLUMNS.values()],
            other_fields(fields, _VERDICT_KEYS),
        )

    return_type = (
        f"status string, error string, {schemas.VERDICT_SCHEMA}, other_fields string"
    )
    return apply_batched_udf(decode, return_type, success, content)


def decode_pairwise(success: Column, content: Column) -> Column:
    """Decode a pairwise verdict into ``(status, error, best_answer)`` and a struct per side.

    Each side has ``coverage``, ``readability``, the ``stated`` total and the ``reasoning``. Scores
    that are not finite numbers become null.
    """

    def parse_side(scores, reasoning):
        numbers = (
            [as_number(score) for score in scores[:3]]
            if isinstance(scores, list)
            else []
        )
        return *numbers, *[None] * (3 - len(numbers)), as_text(reasoning)

    def decode(succeeded, text):
        status, error, fields = _parse_reply(succeeded, text)
        sides = [
            parse_side(
                fields.get(f"{name}_scores"), fields.get(f"{name}_scoring_reasoning")
            )
            for name in PAIRWISE_SIDES
        ]
        return status, error, as_text(fields.get("best_answer")), *sides

    side_type = "struct<coverage: double, readability: double, stated: double, reasoning: string>"
    side_fields = ", ".join(f"{name} {side_type}" for name in PAIRWISE_SIDES)
    return_type = f"status string, error string, best_answer string, {side_fields}"
    return apply_batched_udf(decode, return_type, success, content)


def decode_marks(success: Column, content: Column) -> Column:
    """Decode a rubric judge's reply into ``(status, error, marks)``.

    ``marks`` always has an entry for each ``candidate``. Marks that are not finite numbers and
    defect flags that are not booleans become null.
    """

    def parse_candidate(candidate, marks):
        marks = marks if isinstance(marks, dict) else {}
        flags = [
            flag if isinstance(flag, bool) else None for flag in map(marks.get, DEFECTS)
        ]
        return candidate, *[as_score(marks.get(name)) for name in CRITERIA], *flags

    def decode(succeeded, text):
        status, error, fields = _parse_reply(succeeded, text)
        return (
            status,
            error,
            [parse_candidate(name, fields.get(name)) for name in CANDIDATES],
        )

    mark_fields = [
        *(f"{name}: double" for name in CRITERIA),
        *(f"{name}: boolean" for name in DEFECTS),
    ]
    marks_type = f"array<struct<candidate: string, {', '.join(mark_fields)}>>"
    return apply_batched_udf(
        decode, f"status string, error string, marks {marks_type}", success, content
    )


def extract_key_types(content: Column) -> Column:
    """Return a JSON object's top-level keys as ``(field_name, kind)``, or null for other text.

    ``kind`` is ``number``, ``string``, ``null`` or ``other``.
    """

    def parse_key_types(text):
        status, _, fields = parse_json_object(text)
        key_types = {
            as_text(key): _JSON_TYPE_NAMES.get(type(fields[key]), "other")
            for key in fields
        }
        return list(key_types.items()) if status == "ok" else None

    return apply_batched_udf(
        parse_key_types, "array<struct<field_name: string, kind: string>>", content
    )


def extract_json_object_text(content: Column) -> Column:
    """Extract the text from the first ``{`` to the last ``}``, dropping code fences and prose."""
    from_brace = substring_from(content, "{")
    return left(
        from_brace, length(from_brace) - length(substring_index(from_brace, "}", -1))
    )


def verdict_status(judge_status: Column) -> Column:
    """Prefix a judge reply's error status to distinguish it from an answer's."""
    return (
        when(judge_status.isin("failed", "empty"), concat(lit("judge_"), judge_status))
        .when(judge_status != "ok", concat(lit("verdict_"), judge_status))
        .otherwise(judge_status)
    )


def record_status(
    ft_status: Column, base_status: Column, judge_status: Column
) -> Column:
    """Combine the statuses of a record's three replies. A null input means the call is missing.

    The result identifies the first step that failed, or is ``ok``.
    """
    return (
        when(ft_status.isNull() | base_status.isNull(), "incomplete")
        .when((ft_status == "failed") | (base_status == "failed"), "generation_failed")
        .when((ft_status == "empty") | (base_status == "empty"), "generation_empty")
        .when(ft_status != "ok", concat(lit("answer_"), ft_status))
        .when(base_status != "ok", concat(lit("answer_"), base_status))
        .when(judge_status.isNull(), "incomplete")
        .otherwise(verdict_status(judge_status))
    )
