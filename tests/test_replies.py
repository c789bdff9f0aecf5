"""Tests for strict JSON parsing and record statuses. Replies are synthetic; many are malformed."""

import pytest

from judgeworks.functions.json_values import as_score
from judgeworks.operators.outcomes import (
    extract_logged_dead_letters,
    build_reply_table,
    resolve_outcomes,
)
from tests.support.warehouse import make_table_df

VALID_REPLY = '{"answer": "a"}'
RAISES = object()

# Each case is (reply, expected status for an answering model, expected status for the judge).
STATUS_CASES = [
    (RAISES, "generation_failed", "judge_failed"),
    (None, "generation_empty", "judge_empty"),
    ("", "answer_bad_json", "verdict_bad_json"),
    (f"```json\n{VALID_REPLY}\n```", "answer_bad_json", "verdict_bad_json"),
    ("{'answer':'a'}", "answer_bad_json", "verdict_bad_json"),
    (VALID_REPLY + " x", "answer_bad_json", "verdict_bad_json"),
    ('{"answer":"a",}', "answer_bad_json", "verdict_bad_json"),
    ('{"answer":"a\nb"}', "answer_bad_json", "verdict_bad_json"),
    ("[" * 200_000, "answer_bad_json", "verdict_bad_json"),
    (f"[{VALID_REPLY}]", "answer_bad_shape", "verdict_bad_shape"),
    ("null", "answer_bad_shape", "verdict_bad_shape"),
    ("1" * 5000, "answer_bad_shape", "verdict_bad_shape"),
    ('{"x":1}', "answer_bad_shape", "ok"),
    ('{"answer":null}', "ok", "ok"),
    (' {"answer": NaN}\r\n', "ok", "ok"),
]


def compute_outcomes(spark, *records):
    """Return one outcome row per record, given each record's fine-tuned, base and judge replies."""
    calls = [
        {
            "run_id": 1,
            "record_id": record_id,
            "stage": stage,
            "attempt": 1,
            "call_id": 0,
        }
        | (
            {"success": False}
            if reply is RAISES
            else {"success": True, "content": reply}
        )
        for record_id, replies in enumerate(records)
        for stage, reply in zip(("ft", "base", "judge"), replies)
    ]
    return (
        resolve_outcomes(build_reply_table(make_table_df(spark, "model_calls", calls)))
        .orderBy("record_id")
        .collect()
    )


@pytest.mark.parametrize("position", range(3))
def test_status_for_each_reply_type(spark, position):
    records = [
        [reply if i == position else VALID_REPLY for i in range(3)]
        for reply, *_ in STATUS_CASES
    ]
    expected = [case[2 if position == 2 else 1] for case in STATUS_CASES]
    assert [row.status for row in compute_outcomes(spark, *records)] == expected


def test_long_integers_and_deep_nesting_are_valid_json(spark):
    values = ["7" * 5000, "[" * 20_000 + "7" * 5000 + "]" * 20_000]
    replies = [f'{{"answer": {value}}}' for value in values]
    rows = compute_outcomes(spark, *([reply] * 3 for reply in replies))
    assert [(row.o4_ft_answer, row.other_fields) for row in rows] == list(
        zip(values, replies)
    )


def test_ft_bad_shape_takes_precedence_over_base_bad_json(spark):
    (row,) = compute_outcomes(spark, ['{"x":1}', "not json"])
    assert (row.status, row.error, row.pv_response) == ("answer_bad_shape", None, None)


def test_dead_letters_preserve_raw_replies(spark):
    answer_failure, judge_failure = compute_outcomes(
        spark, [VALID_REPLY, "{} x"], [VALID_REPLY, VALID_REPLY, "not json"]
    )
    assert answer_failure.error == "Extra data: line 1 column 4 (char 3)"
    assert (answer_failure.ft_response, answer_failure.pv_response) == (
        VALID_REPLY,
        "{} x",
    )
    assert (
        judge_failure.error
        == "Evaluation JSON error: Expecting value: line 1 column 1 (char 0)"
    )
    assert (judge_failure.evaluation_response, judge_failure.ft_response) == (
        "not json",
        None,
    )
    assert judge_failure.o4_ft_answer == judge_failure.o4_pv_answer == ""


def test_dead_letter_for_unknown_record_has_null_line(spark):
    call = {
        "run_id": 1,
        "record_id": 7,
        "attempt": 1,
        "call_id": 0,
        "success": True,
        "content": "",
    }
    calls_df = make_table_df(
        spark, "model_calls", [call | {"stage": "ft"}, call | {"stage": "base"}]
    )
    dead_letters_df = extract_logged_dead_letters(
        calls_df, make_table_df(spark, "question_records", [])
    )
    assert dead_letters_df.select("record_id", "line").collect() == [(7, None)]


def test_converts_answers_of_any_json_type_to_strings(spark):
    expected_by_json = {
        '"a", "answer": "b"': "b",
        "null": "",
        "true": "True",
        '["a", {"k": 1}]': "['a', {'k': 1}]",
        '"half \\ud83d"': "half \N{REPLACEMENT CHARACTER}",
    }
    rows = compute_outcomes(
        spark,
        *[[f'{{"answer": {value}}}', VALID_REPLY, "{}"] for value in expected_by_json],
    )
    assert [row.o4_ft_answer for row in rows] == list(expected_by_json.values())


def test_preserves_extra_keys_in_judge_reply(spark):
    (row,) = compute_outcomes(
        spark,
        [VALID_REPLY, VALID_REPLY, '{"base_answer_score": 1, "notes": ["close"]}'],
    )
    assert (row.base_answer_score, row.other_fields) == (1.0, '{"notes": ["close"]}')


@pytest.mark.parametrize(
    "value", [True, "high", " 1", "1\n", "01", ".5", "NaN", "1e999", 10**400, [1]]
)
def test_as_score_returns_none_for_invalid_values(value):
    assert as_score(value) is None
