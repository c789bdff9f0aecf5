SELECT verdict_id, run_id, record_index,
    nullif(best_answer, '') AS best_answer,
    CASE WHEN NOT isnan(reference_answer_score) THEN reference_answer_score END
        AS reference_answer_score,
    CASE WHEN NOT isnan(base_answer_score) THEN base_answer_score END
        AS base_answer_score,
    CASE WHEN NOT isnan(fine_tuned_answer_score) THEN fine_tuned_answer_score END
        AS fine_tuned_answer_score,
    nullif(COLUMNS('.*_reasoning$'), '') AS "\0"
FROM answer_scores
