"""Strict decoding of one line of a JSON Lines record file."""

from pyspark.sql import Column

from judgeworks import schemas
from judgeworks.functions.batched import apply_batched_udf
from judgeworks.functions.json_values import as_text, other_fields, parse_json_object

DECODED_RECORD_SCHEMA = f"status string, {schemas.RECORD_SCHEMA}, extra string"

_KNOWN_KEYS = frozenset({"messages", "reference_answer", "topic"})


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and line breaks."""
    return ~line.rlike(r"[^ \t\r\n]")


def decode_record(line: Column) -> Column:
    """Decode a line into ``status``, the record schema fields and ``extra``.

    The status is ``bad_json``, ``bad_schema`` or ``ok``. Any field may be null or missing, but a
    value of the wrong type is never coerced. ``extra`` is a JSON object of the unknown top-level
    keys, or null if there are none.
    """
    return apply_batched_udf(record_fields, DECODED_RECORD_SCHEMA, line)


def record_fields(line: str) -> dict:
    """Parse and validate one line. This is the row-level function behind ``decode_record``."""
    status, _, fields = parse_json_object(line)
    if status != "ok":
        return {"status": "bad_json" if status == "bad_json" else "bad_schema"}
    try:
        messages = _check_optional_type(fields.get("messages"), list)
        known_fields = {
            "messages": messages
            and [_extract_string_fields(turn, "role", "content") for turn in messages],
            "reference_answer": _extract_string_fields(
                fields.get("reference_answer"), "answer"
            ),
            "topic": as_text(_check_optional_type(fields.get("topic"), str)),
        }
    except TypeError:
        return {"status": "bad_schema"}
    return {"status": "ok", **known_fields, "extra": other_fields(fields, _KNOWN_KEYS)}


def _extract_string_fields(value: object, *field_names: str) -> dict | None:
    if _check_optional_type(value, dict) is None:
        return None
    return {
        name: as_text(_check_optional_type(value.get(name), str))
        for name in field_names
    }


def _check_optional_type(value: object, expected_type: type):
    if value is not None and not isinstance(value, expected_type):
        raise TypeError(
            f"expected {expected_type.__name__}, found {type(value).__name__}"
        )
    return value
