WITH prompted AS (
    SELECT *, arg_min(prompt, record_id) OVER (PARTITION BY dataset_id) AS first_prompt
    FROM {{rehearsed_outcomes}}
)
SELECT dataset_id,
    first_prompt || 'Return a JSON object.' AS system_prompt,
    count(*) AS n_records,
    count(*) FILTER (prompt <> first_prompt) AS n_other_prompt,
    count(*) FILTER (status = 'ok') AS n_verdicts,
    count(*) FILTER (o4_pv_answer = '') AS n_unanswered,
    avg(reference_answer_score) AS mean_reference,
    avg(base_answer_score) AS mean_base,
    avg(fine_tuned_answer_score) AS mean_fine_tuned
FROM prompted
GROUP BY dataset_id, first_prompt
