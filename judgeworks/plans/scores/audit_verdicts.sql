SELECT verdict_id, run_id,
    reference IS NULL OR base IS NULL OR fine_tuned IS NULL AS missing_score,
    (reference NOT BETWEEN 0 AND 1 OR base NOT BETWEEN 0 AND 1 OR fine_tuned NOT BETWEEN 0 AND 1)
        IS TRUE AS out_of_range,
    (best_answer IN ('reference_answer', 'base_answer', 'fine_tuned_answer'))
        IS NOT TRUE AS bad_label,
    (CASE best_answer
        WHEN 'reference_answer' THEN base > reference OR fine_tuned > reference
        WHEN 'base_answer' THEN reference > base OR fine_tuned > base
        WHEN 'fine_tuned_answer' THEN reference > fine_tuned OR base > fine_tuned
    END) IS TRUE AS label_not_top,
    NOT (missing_score OR out_of_range OR bad_label OR label_not_top) AS is_valid
FROM {{finite_scores}}
