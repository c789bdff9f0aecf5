WITH judged AS (
    SELECT run_id, record_index,
        'question: ' || coalesce(extracted_question, 'None')
            || 'reference_answer: ' || coalesce(ckp_answer, 'None')
            || 'base_answer: ' || o4_pv_answer || 'fine_tuned_answer: ' || o4_ft_answer
            || 'context: ' || coalesce(full_message, 'None') AS u,
        ('0x' || left(md5(u || ':judge'), 8))::BIGINT % 40 AS fault,
        ['reference_answer', 'base_answer', 'fine_tuned_answer'] AS candidates,
        CASE WHEN fault > 4 THEN
            [('0x' || left(md5(u || ':' || c), 8))::BIGINT % 101 / 100 FOR c IN candidates]
        END AS scores
    FROM saved_answers
    WHERE o4_ft_answer <> '' AND o4_pv_answer <> ''
)
SELECT run_id, record_index,
    CASE
        WHEN fault = 0 THEN 'judge_failed'
        WHEN fault = 1 THEN 'judge_empty'
        WHEN fault IN (2, 3) THEN 'verdict_bad_json'
        WHEN fault = 4 THEN 'verdict_bad_shape'
        ELSE 'ok'
    END AS status,
    candidates[list_position(scores, list_max(scores))] AS best_answer,
    scores[1] AS reference_answer_score,
    scores[2] AS base_answer_score,
    scores[3] AS fine_tuned_answer_score
FROM judged
