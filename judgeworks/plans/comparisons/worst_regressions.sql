WITH losses AS (
    SELECT *, round(base - fine_tuned, 6) AS loss
    FROM {{finite_scores}}
    WHERE base BETWEEN 0 AND 1 AND fine_tuned BETWEEN 0 AND 1
)
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY loss DESC, verdict_id))::INT AS place,
    verdict_id, record_index, loss,
    extracted_question, o4_ft_answer, o4_pv_answer, fine_tuned_answer_scoring_reasoning
FROM losses LEFT JOIN saved_answers USING (run_id, record_index)
WHERE loss > 0
QUALIFY place <= 10
