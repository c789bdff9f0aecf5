-- Every verdict with its scores under short names, null unless finite.
SELECT *,
    CASE WHEN isfinite(reference_answer_score) THEN reference_answer_score END AS reference,
    CASE WHEN isfinite(base_answer_score) THEN base_answer_score END AS base,
    CASE WHEN isfinite(fine_tuned_answer_score) THEN fine_tuned_answer_score END AS fine_tuned
FROM answer_scores
