"""Strict JSON decoding of single values, for use inside tasks.

A record's status depends on whether its reply is valid JSON, and Spark's built-in functions apply
different rules: they accept trailing text, and the variant parser rejects NaN and duplicate keys.
Here the input must be exactly one standard JSON value, NaN and Infinity are numbers, and duplicate
keys resolve to the last value. There is no limit on integer length or nesting depth.
"""

import json
import math
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from json.scanner import py_make_scanner

_JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


@dataclass(frozen=True, repr=False)
class LongInteger:
    """A valid JSON integer that exceeds Python's digit limit for string-to-int conversion."""

    digits: str

    def __repr__(self) -> str:
        return self.digits


def _parse_int(digits: str) -> int | LongInteger:
    try:
        return int(digits)
    except ValueError:
        return LongInteger(digits)


_DECODER = json.JSONDecoder(parse_int=_parse_int)
# The pure-Python scanner is slower, but does not recurse on the C stack.
_DEEP_DECODER = json.JSONDecoder(parse_int=_parse_int)
_DEEP_DECODER.scan_once = py_make_scanner(_DEEP_DECODER)


def _decode(text: str) -> object:
    try:
        return _DECODER.decode(text)
    except RecursionError:
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
        try:
            return _DEEP_DECODER.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def parse_json(text: str) -> tuple[object, str | None]:
    """Parse JSON, returning ``(value, None)`` on success or ``(None, error_message)`` on failure."""
    try:
        return _decode(text), None
    except json.JSONDecodeError as exc:
        return None, str(exc)


def to_python_str(value: object) -> str:
    """Return the equivalent of ``str(value)`` for a decoded value of any nesting depth."""
    return value if isinstance(value, str) else _serialize_nested(value, repr)


def _serialize_nested(value: object, serialize_leaf: Callable[[object], str]) -> str:
    """Serialize nested lists and dicts iteratively. Tuples on the stack wrap literal output text."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, dict | list):
            is_dict = isinstance(item, dict)
            parts.append("{" if is_dict else "[")
            stack.append(("}" if is_dict else "]",))
            for index, entry in reversed(list(enumerate(item))):
                prefix = (", " if index else "") + (
                    f"{serialize_leaf(entry)}: " if is_dict else ""
                )
                stack += [item[entry] if is_dict else entry, (prefix,)]
        else:
            parts.append(item[0] if isinstance(item, tuple) else serialize_leaf(item))
    return "".join(parts)


def _serialize_json_leaf(value: object) -> str:
    return value.digits if isinstance(value, LongInteger) else json.dumps(value)


def parse_json_object(text: str | None) -> tuple[str, str | None, dict]:
    """Return a status (``empty``, ``bad_json``, ``bad_shape`` or ``ok``), the error and the object.

    The object is empty unless the status is ``ok``.
    """
    if text is None:
        return "empty", None, {}
    value, error = parse_json(text)
    if error:
        return "bad_json", error, {}
    return ("ok", None, value) if isinstance(value, dict) else ("bad_shape", None, {})


def other_fields(fields: dict, known_keys: frozenset[str]) -> str | None:
    """Serialize fields not in ``known_keys`` as a JSON object; return ``None`` if there are none."""
    if known_keys.issuperset(fields):
        return None
    extra_fields = {
        key: value for key, value in fields.items() if key not in known_keys
    }
    try:
        return json.dumps(extra_fields)
    except (RecursionError, TypeError):
        return _serialize_nested(extra_fields, _serialize_json_leaf)


def as_text(value: object) -> str | None:
    """Return ``value`` if it is a string, otherwise ``None``.

    Lone surrogates cannot be encoded as UTF-8 and are replaced with U+FFFD.
    """
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
    )


def as_number(value: object) -> float | None:
    """Return ``value`` as a float if it is a finite number, otherwise ``None``."""
    if type(value) not in (int, float):
        return None
    try:
        return float(value) if math.isfinite(value) else None
    except OverflowError:
        return None


def as_score(value: object) -> float | None:
    """Like ``as_number``, but also accept a string that is exactly one JSON number."""
    if isinstance(value, str) and _JSON_NUMBER.fullmatch(value):
        value = float(value)
    return as_number(value)


def as_integer(value: object) -> int | None:
    """Return ``value`` if it is an integer that fits in a ``bigint``, otherwise ``None``."""
    return value if type(value) is int and -(2**63) <= value < 2**63 else None
