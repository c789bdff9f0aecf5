"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import json
import math
import re
from collections import Counter, defaultdict

from judgeworks.vocabulary import REASONING_COLUMNS, SCORE_COLUMNS, STAGES

INVALID_JSON = object()


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID_JSON


def text_or_none(value):
    return value if isinstance(value, str) else None


def number_or_none(value):
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return float(value) if is_number and abs(value) < 1e308 else None


def distinct(rows):
    return list({tuple(row.values()): row for row in rows}.values())


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def decode_call(call):
    """Return the call with its status and the fields parsed from its content."""
    value = try_parse_json(call["content"])
    requires_answer = call.get("stage") in ("ft", "base")
    checks = {
        "failed": not call.get("success", True),
        "empty": call["content"] is None,
        "bad_json": value is INVALID_JSON,
        "bad_shape": not isinstance(value, dict)
        or (requires_answer and "answer" not in value),
        "ok": True,
    }
    status = next(name for name, applies in checks.items() if applies)
    fields = value if status == "ok" else {}
    decoded = {**call, "status": status, "fields": fields}
    decoded["answer"] = None if fields.get("answer") is None else f"{fields['answer']}"
    for name in ("best_answer", *REASONING_COLUMNS.values()):
        decoded[name] = text_or_none(fields.get(name))
    for name in SCORE_COLUMNS.values():
        raw_score = fields.get(name)
        is_trimmed_string = (
            isinstance(raw_score, str) and raw_score == raw_score.strip()
        )
        decoded[name] = number_or_none(
            try_parse_json(raw_score) if is_trimmed_string else raw_score
        )
    return decoded


JUDGE_STATUSES = {
    "failed": "judge_failed",
    "empty": "judge_empty",
    "bad_json": "verdict_bad_json",
    "bad_shape": "verdict_bad_shape",
    "ok": "ok",
}


def outcomes(calls):
    """Return the status, call count and latest reply per stage, keyed by (run_id, record_id)."""
    outcomes_by_key = {}
    for key, rows in group_rows(distinct(calls), "run_id", "record_id").items():
        sorted_calls = sorted(rows, key=lambda call: (call["attempt"], call["call_id"]))
        latest_by_stage = {call["stage"]: decode_call(call) for call in sorted_calls}
        outcomes_by_key[key] = {
            "run_id": key[0],
            "record_id": key[1],
            "status": _record_status(
                *[latest_by_stage.get(stage, {}).get("status") for stage in STAGES]
            ),
            "n_calls": len(rows),
            **latest_by_stage,
        }
    return outcomes_by_key


def _record_status(ft_status, base_status, judge_status):
    generation_statuses = {
        None: "incomplete",
        "failed": "generation_failed",
        "empty": "generation_empty",
    }
    for call_status, record_status in generation_statuses.items():
        if call_status in (ft_status, base_status):
            return record_status
    for status in (ft_status, base_status):
        if status != "ok":
            return f"answer_{status}"
    return JUDGE_STATUSES.get(judge_status, "incomplete")


def saved_outcome_fields(outcome):
    """Return the answers and verdict saved for an outcome. Pass None for a record with no calls."""
    if outcome is None or outcome["status"] != "ok":
        status = outcome["status"] if outcome else "not_started"
        return decode_call({"content": None}) | {
            "status": status,
            "o4_ft_answer": "",
            "o4_pv_answer": "",
        }
    ft_answer, base_answer = (
        outcome[stage]["answer"] or "" for stage in ("ft", "base")
    )
    return outcome["judge"] | {"o4_ft_answer": ft_answer, "o4_pv_answer": base_answer}


def key_profile(calls):
    judge_calls = [
        decode_call(call) for call in distinct(calls) if call["stage"] == "judge"
    ]
    for (run_id,), replies in group_rows(
        [r for r in judge_calls if r["status"] == "ok"], "run_id"
    ).items():
        for name in {name for r in replies for name in r["fields"]}:
            type_counts = Counter(
                type(r["fields"][name]) for r in replies if name in r["fields"]
            )
            yield {
                "run_id": run_id,
                "field_name": name,
                "n_replies": type_counts.total(),
                "n_number": type_counts[int] + type_counts[float],
                "n_string": type_counts[str],
                "n_null": type_counts[type(None)],
                "n_other": type_counts[bool] + type_counts[list] + type_counts[dict],
                "n_absent": len(replies) - type_counts.total(),
            }


def pairwise(row):
    decoded = decode_call(row) | {"winner": None}
    decoded["miscalculated"] = False if decoded["status"] == "ok" else None
    for side in ("generated", "reference"):
        raw_scores = decoded["fields"].get(f"{side}_answer_scores")
        scores = [
            *map(number_or_none, raw_scores if isinstance(raw_scores, list) else []),
            None,
            None,
            None,
        ]
        weighted_score = (
            None if None in scores[:2] else 0.7 * scores[0] + 0.3 * scores[1]
        )
        decoded[f"{side}_score"] = weighted_score
        if None not in scores[:3] and abs(scores[2] - weighted_score) > 0.005001:
            decoded["miscalculated"] = True
    generated = decoded["generated_score"]
    reference = decoded["reference_score"]
    if None not in (generated, reference):
        winner = "generated_answer" if generated > reference else "reference_answer"
        decoded["winner"] = "tie" if abs(generated - reference) <= 1e-9 else winner
    return decoded


def recover_dead_letter(dead_letter):
    def extract_json_object(text):
        match = re.search(r"\{.*\}", text or "", re.DOTALL)
        value = try_parse_json(match and match[0])
        return value if isinstance(value, dict) else None

    default_row = dead_letter | dict.fromkeys(["ft_answer", "pv_answer", "best_answer"])
    if dead_letter["evaluation_response"] is not None:
        verdict = extract_json_object(dead_letter["evaluation_response"])
        label = text_or_none((verdict or {}).get("best_answer"))
        return default_row | {
            "stage": "judge",
            "recovered": verdict is not None,
            "best_answer": label,
        }
    answers = {
        f"{model}_answer": text_or_none(
            (extract_json_object(dead_letter[f"{model}_response"]) or {}).get("answer")
        )
        for model in ("ft", "pv")
    }
    recovered = None not in answers.values()
    return (
        default_row
        | {"stage": "answer", "recovered": recovered}
        | (answers if recovered else {})
    )


_RECORD_SHAPE = {
    "messages": [{"role": str, "content": str}],
    "reference_answer": {"answer": str},
    "topic": str,
}


def _matches_shape(value, shape):
    if value is None or shape is str:
        return value is None or isinstance(value, str)
    if isinstance(shape, list):
        return isinstance(value, list) and all(
            _matches_shape(item, shape[0]) for item in value
        )
    return isinstance(value, dict) and all(
        _matches_shape(value.get(key), shape[key]) for key in shape
    )


def parse_record_line(row):
    """Return the row with its parse status, which may be 'blank', and its parsed fields."""
    text = row["line_text"].replace("\r", " ").replace("\n", " ")
    value = try_parse_json(text)
    if value is INVALID_JSON:
        status = "bad_json" if text.strip(" \t") else "blank"
    else:
        status = (
            "ok"
            if value is not None and _matches_shape(value, _RECORD_SHAPE)
            else "bad_schema"
        )
    fields = value if status == "ok" else {}
    messages = fields.get("messages")
    return row | {
        "status": status,
        "n_messages": None if messages is None else len(messages),
        "first_content": ((messages or [None])[0] or {}).get("content"),
        "ckp_answer": (fields.get("reference_answer") or {}).get("answer"),
        "topic": fields.get("topic"),
    }


def parse_csv(body):
    """Parse CSV text into (header, rows), or return None if it is empty or malformed."""
    table, row, cell, state = [], [], "", "start"
    for token in re.findall(r"\r\n|.", body + "\n", re.DOTALL):
        if state == "quoted":
            cell, state = (cell, "closed") if token == '"' else (cell + token, "quoted")
        elif token == '"' and state != "bare":
            cell = cell + '"' * (state == "closed")
            state = "quoted"
        elif token not in (",", "\n", "\r\n"):
            cell, state = cell + token, "bare"
        elif token == "," or row or state != "start":
            row, cell, state = [*row, cell], "", "start"
            if token != ",":
                table.append(row)
                row = []
    if state == "quoted":
        return None
    if not table or max(map(len, table)) > len(table[0]):
        return None
    return table[0], table[1:]


def parse_json_array(body):
    value = try_parse_json(body)
    return (
        value
        if isinstance(value, list) and all(type(item) is dict for item in value)
        else None
    )


def csv_file_rows(files, file_name, index_column):
    """Yield the rows of every parseable CSV named `file_name`. Missing and empty cells are None."""
    for file in files:
        table = parse_csv(file["body"]) if file["file_name"] == file_name else None
        for index, row in enumerate(table[1] if table else []):
            padded = row + [""] * len(table[0])
            cells = {name: padded[table[0].index(name)] or None for name in table[0]}
            yield defaultdict(
                lambda: None, cells | {"folder": file["folder"], index_column: index}
            )


def score_file_rows(files):
    for row in csv_file_rows(files, "answer_scores.csv", "row_no"):
        for name in SCORE_COLUMNS.values():
            is_decimal = re.fullmatch(
                r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", row[name] or ""
            )
            row[name] = (
                float(row[name])
                if is_decimal and math.isfinite(float(row[name]))
                else None
            )
        is_integer = re.fullmatch(r"[-+]?\d{1,18}", row["record_index"] or "")
        row["record_index"] = int(row["record_index"]) if is_integer else None
        yield row


def dead_letter_file_rows(files):
    text_fields = ("error", "ft_response", "pv_response", "evaluation_response")
    for file in files:
        entries = (
            parse_json_array(file["body"])
            if file["file_name"] == "bad_responses.json"
            else None
        )
        for index, entry in enumerate(entries or []):
            line = entry.get("line") if type(entry.get("line")) is int else None
            fields = {name: text_or_none(entry.get(name)) for name in text_fields}
            yield {"folder": file["folder"], "entry_no": index, "line": line, **fields}
