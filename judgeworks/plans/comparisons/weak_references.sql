SELECT dataset_id, v.record_index,
    count(*) AS n_runs,
    avg(reference) AS mean_score,
    max(reference) AS max_score,
    first(extracted_question ORDER BY a.run_id NULLS LAST) AS extracted_question,
    first(ckp_answer ORDER BY a.run_id NULLS LAST) AS ckp_answer
FROM {{last_verdicts}} AS v
LEFT JOIN saved_answers AS a ON a.run_id = v.run_id AND a.record_index = v.record_index
WHERE reference BETWEEN 0 AND 1
GROUP BY dataset_id, v.record_index
HAVING n_runs >= 2 AND max_score < 0.8
