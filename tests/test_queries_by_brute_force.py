"""Test queries that rely on strict JSON parsing against row-by-row reference implementations."""

import math
from collections import Counter, defaultdict
from hashlib import md5

from judgeworks.plans.calls import queries as calls
from judgeworks.plans.evaluation import queries as evaluation
from judgeworks.plans.records import queries as records
from judgeworks.plans.replies import queries as replies
from judgeworks.plans.statements import load_sql
from judgeworks.vocabulary import CANDIDATES, STAGES
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows

JUDGE_INPUT = (
    "question: {extracted_question}reference_answer: {ckp_answer}base_answer: {base[answer]}"
    "fine_tuned_answer: {ft[answer]}context: {full_message}"
)


def query_by_record_id(warehouse, name):
    return {row["record_id"]: row for row in warehouse.sql(load_sql(name))}


def decode_calls(warehouse, *stages):
    logged_calls = brute_force.distinct(warehouse.rows("model_calls"))
    return [
        brute_force.decode_call(call)
        for call in logged_calls
        if call["stage"] in stages
    ]


def test_decode_answers(spark, warehouse):
    expected = decode_calls(warehouse, "ft", "base")
    assert_same_rows(replies.decode_answers(spark, warehouse.dir), expected)


def test_decode_verdicts(spark, warehouse):
    expected = [
        call | {"status": brute_force.JUDGE_STATUSES[call["status"]]}
        for call in decode_calls(warehouse, "judge")
    ]
    assert_same_rows(replies.decode_verdicts(spark, warehouse.dir), expected)


def test_verdict_key_profile(spark, warehouse):
    expected = list(brute_force.key_profile(warehouse.rows("model_calls")))
    assert_same_rows(replies.verdict_key_profile(spark, warehouse.dir), expected)


def test_evaluate_pairwise(spark, warehouse):
    rows = brute_force.distinct(warehouse.rows("pairwise_replies"))
    expected = [brute_force.pairwise(row) for row in rows]
    assert_same_rows(replies.evaluate_pairwise(spark, warehouse.dir), expected)


def test_record_outcomes(spark, warehouse):
    expected = list(brute_force.outcomes(warehouse.rows("model_calls")).values())
    assert_same_rows(replies.record_outcomes(spark, warehouse.dir), expected)


def test_build_judge_inputs(spark, warehouse):
    sections = query_by_record_id(warehouse, "prepare_records")
    expected = [
        outcome | {"judge_input": JUDGE_INPUT.format_map(outcome | sections[record_id])}
        for (_, record_id), outcome in brute_force.outcomes(
            warehouse.rows("model_calls")
        ).items()
        if record_id in sections
        and all(
            outcome.get(stage, {}).get("status") == "ok" for stage in ("ft", "base")
        )
    ]
    assert_same_rows(replies.build_judge_inputs(spark, warehouse.dir), expected)


def test_route_dead_letters(spark, warehouse):
    positions = query_by_record_id(warehouse, "index_records")
    expected = []
    for outcome in brute_force.outcomes(warehouse.rows("model_calls")).values():
        if outcome["status"].endswith("bad_json"):
            is_judge_error = outcome["status"] == "verdict_bad_json"
            dead_letter = {
                "line": positions.get(outcome["record_id"], {}).get("record_index"),
                "ft_response": None if is_judge_error else outcome["ft"]["content"],
                "pv_response": None if is_judge_error else outcome["base"]["content"],
                "evaluation_response": (
                    outcome["judge"]["content"] if is_judge_error else None
                ),
            }
            expected.append(outcome | dead_letter)
    result = replies.route_dead_letters(spark, warehouse.dir)
    assert_same_rows(result.drop("error"), expected)
    for row in collect_rows(result):
        is_judge_error = row["evaluation_response"] is not None
        assert (
            row["error"]
            and row["error"].startswith("Evaluation JSON error: ") == is_judge_error
        )


def test_validate_record_files(spark, warehouse):
    lines = [
        brute_force.parse_record_line(row) for row in warehouse.rows("record_lines")
    ]
    expected = []
    for (name,), rows in brute_force.group_rows(lines, "file_name").items():
        counts = Counter(row["status"] for row in rows)
        n_valid = sum(
            None not in (row["first_content"], row["ckp_answer"]) for row in rows
        )
        bad_line_numbers = [
            row["line_no"] for row in rows if row["status"].startswith("bad")
        ]
        expected.append(
            {
                "file_name": name,
                "n_lines": len(rows),
                **{
                    f"n_{status}": counts[status]
                    for status in ("blank", "bad_json", "bad_schema")
                },
                "n_incomplete": counts["ok"] - n_valid,
                "n_good": n_valid,
                "first_bad_line": min(bad_line_numbers, default=None),
                "loadable": not bad_line_numbers,
            }
        )
    assert_same_rows(records.validate_record_files(spark, warehouse.dir), expected)


def test_evaluate_logged_runs(spark, warehouse):
    outcomes = brute_force.outcomes(warehouse.rows("model_calls"))
    sections = query_by_record_id(warehouse, "prepare_records")
    expected = [
        brute_force.saved_outcome_fields(
            outcomes.get((row["run_id"], row["record_id"]))
        )
        | sections[row["record_id"]]
        | row
        for row in warehouse.sql(load_sql("limit_records"))
    ]
    assert_same_rows(evaluation.evaluate_logged_runs(spark, warehouse.dir), expected)


def test_resume_evaluation(spark, warehouse):
    outcomes = brute_force.outcomes(warehouse.rows("model_calls"))
    dry_run_outcomes = query_by_record_id(warehouse, "rehearsed_outcomes")
    stopped_run_ids = {
        run["run_id"]
        for run in warehouse.rows("eval_runs")
        if run["finished_at"] is None
    }
    expected = []
    for row in warehouse.sql(load_sql("limit_records")):
        if row["run_id"] in stopped_run_ids:
            previous = brute_force.saved_outcome_fields(
                outcomes.get((row["run_id"], row["record_id"]))
            )
            reused = previous | {"n_calls": 0}
            current = (
                reused
                if previous["status"] == "ok"
                else dry_run_outcomes[row["record_id"]]
            )
            resume_fields = {
                "previous_status": previous["status"],
                "n_new_calls": current["n_calls"],
            }
            expected.append(current | row | resume_fields)
    assert_same_rows(evaluation.resume_evaluation(spark, warehouse.dir), expected)


def test_forecast_remaining_work(spark, warehouse):
    logged_calls = brute_force.distinct(warehouse.rows("model_calls"))
    completed_keys = {
        key
        for key, outcome in brute_force.outcomes(logged_calls).items()
        if outcome["status"] == "ok"
    }
    selected_by_run = brute_force.group_rows(
        warehouse.sql(load_sql("limit_records")), "run_id"
    )
    expected = []
    for run in warehouse.rows("eval_runs"):
        keys = {
            (row["run_id"], row["record_id"]) for row in selected_by_run[run["run_id"],]
        }
        if run["finished_at"] or not keys:
            continue
        run_calls = [call for call in logged_calls if call["run_id"] == run["run_id"]]
        usage = {
            "expected_calls": len(run_calls),
            "expected_tokens": sum(
                c[n] or 0 for c in run_calls for n in c if n.endswith("_tokens")
            ),
            "expected_minutes": sum(max(c["latency_ms"] or 0, 0) for c in run_calls)
            / (60_000 * run["max_workers"]),
        }
        n_pending, n_attempted = len(keys - completed_keys), len(
            {call["record_id"] for call in run_calls}
        )
        forecast = {
            name: n_pending * total / n_attempted if run_calls else None
            for name, total in usage.items()
        }
        expected.append(
            run | {"n_selected": len(keys), "n_pending": n_pending} | forecast
        )
    assert_same_rows(calls.forecast_remaining_work(spark, warehouse.dir), expected)


def test_run_costs(spark, warehouse):
    logged_calls = brute_force.distinct(warehouse.rows("model_calls"))
    ok_outcomes = [
        outcome
        for outcome in brute_force.outcomes(logged_calls).values()
        if outcome["status"] == "ok"
    ]
    used_call_ids = {
        outcome[stage]["call_id"] for outcome in ok_outcomes for stage in STAGES
    }
    prices = brute_force.group_rows(
        warehouse.rows("token_prices"), "deployment", "token_kind"
    )
    zero_costs = dict.fromkeys(["total_cost", "judge_cost", "wasted_cost"], 0.0)
    totals_by_run = defaultdict(lambda: zero_costs | {"unpriced_tokens": 0})
    for call, kind in (
        (call, kind) for call in logged_calls for kind in ("prompt", "completion")
    ):
        valid_prices = [
            (p["valid_from"], p["price_id"], p["price_per_million"])
            for p in prices[call["deployment"], kind]
            if p["valid_from"] <= call["started_at"]
            and p["price_per_million"] is not None
            if 0 <= p["price_per_million"] < math.inf
        ]
        totals = totals_by_run[call["run_id"]]
        n_tokens = max(call[f"{kind}_tokens"] or 0, 0)
        cost = n_tokens * max(valid_prices)[2] / 1e6 if valid_prices else 0
        totals["unpriced_tokens"] += 0 if valid_prices else n_tokens
        totals["total_cost"] += cost
        totals["judge_cost"] += cost * (call["stage"] == "judge")
        totals["wasted_cost"] += cost * (call["call_id"] not in used_call_ids)
    for run_id, totals in totals_by_run.items():
        n_ok = sum(outcome["run_id"] == run_id for outcome in ok_outcomes)
        cost_per_ok = totals["total_cost"] / n_ok if n_ok else None
        totals.update(run_id=run_id, n_ok=n_ok, cost_per_ok=cost_per_ok)
    assert_same_rows(
        calls.run_costs(spark, warehouse.dir), list(totals_by_run.values())
    )


def simulate_mock_attempts(user_prompt, stage, deployment):
    def hash_prompt(salt):
        return int(md5(f"{user_prompt}:{salt}".encode()).hexdigest()[:8], 16)

    for attempt in (1, 2, 3):
        is_throttled = hash_prompt(f"{stage}{attempt}") % 10 == 0
        is_judge = stage == "judge"
        status_bucket = (
            0 if is_throttled else hash_prompt("judge" if is_judge else deployment) % 40
        )
        status = ["failed", "empty", "bad_json", "bad_json", "bad_shape", "ok"][
            min(status_bucket, 5)
        ]
        best_answer = max(CANDIDATES, key=lambda name: hash_prompt(name) % 101)
        answer = f"{deployment}:{md5(user_prompt.encode()).hexdigest()}"
        yield {
            "stage": stage,
            "attempt": attempt,
            "deployment": deployment,
            "success": status_bucket > 0,
            "error": (
                None
                if status_bucket
                else "rate_limit" if is_throttled else "model unavailable"
            ),
            "prompt_tokens": len(user_prompt) if status_bucket else None,
            "completion_tokens": (
                hash_prompt(deployment) % 1000 if status_bucket else None
            ),
            "status": brute_force.JUDGE_STATUSES[status] if is_judge else status,
            "answer": answer if status == "ok" and not is_judge else None,
            "best_answer": best_answer if status == "ok" and is_judge else None,
        }
        if not is_throttled:
            return
