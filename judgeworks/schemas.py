"""Explicit schemas, so reads avoid an extra schema inference pass and incorrectly inferred types."""

MESSAGES_TYPE = "array<struct<role: string, content: string>>"
REFERENCE_TYPE = "struct<answer: string>"

RECORD_SCHEMA = (
    f"messages {MESSAGES_TYPE}, reference_answer {REFERENCE_TYPE}, topic string"
)

VERDICT_SCHEMA = """
    best_answer string,
    reference_answer_score double, base_answer_score double, fine_tuned_answer_score double,
    reference_answer_scoring_reasoning string, base_answer_scoring_reasoning string,
    fine_tuned_answer_scoring_reasoning string
"""

DEAD_LETTER_SCHEMA = (
    "error string, ft_response string, pv_response string, evaluation_response string"
)

OUTCOME_SCHEMA = f"""
    status string, o4_ft_answer string, o4_pv_answer string, {VERDICT_SCHEMA}, other_fields string,
    {DEAD_LETTER_SCHEMA}
"""

# All model call attempts made while evaluating one record.
CALLS_SCHEMA = """
    calls array<struct<
        stage: string, attempt: int, deployment: string, started_at: timestamp, latency_ms: int,
        success: boolean, content: string, error: string, prompt_tokens: int, completion_tokens: int
    >>
"""

TABLE_SCHEMAS = {
    "eval_runs": """
        run_id bigint, dataset_id bigint, ft_deployment string, pv_deployment string,
        max_workers int, batch_size int, max_records int,
        started_at timestamp, finished_at timestamp
    """,
    "question_records": f"record_id bigint, dataset_id bigint, {RECORD_SCHEMA}",
    "record_lines": "file_name string, line_no bigint, line_text string",
    "model_calls": """
        call_id bigint, run_id bigint, record_id bigint, stage string, attempt int,
        deployment string, started_at timestamp, latency_ms int, success boolean, content string,
        error string, prompt_tokens int, completion_tokens int, logged_at timestamp
    """,
    "pairwise_replies": "reply_id bigint, run_id bigint, record_id bigint, content string",
    "answer_scores": f"verdict_id bigint, run_id bigint, record_index bigint, {VERDICT_SCHEMA}",
    "saved_answers": """
        run_id bigint, record_index bigint, topic string, extracted_question string,
        full_message string, ckp_answer string, o4_ft_answer string, o4_pv_answer string
    """,
    "bad_responses": f"run_id bigint, line bigint, {DEAD_LETTER_SCHEMA}",
    "rubric_marks": """
        verdict_id bigint, candidate string,
        fidelity double, accuracy double, coverage double, clarity double,
        major_error boolean, key_points_missing boolean, minor_omission boolean
    """,
    "result_files": "folder string, file_name string, body string",
    "token_prices": """
        price_id bigint, deployment string, token_kind string, valid_from timestamp,
        price_per_million double
    """,
}
