-- The outcome of every question record under the stand-in models.
WITH asked AS (
    SELECT record_id, dataset_id, prompt,
        ('0x' || left(md5(full_message || ':ft'), 8))::BIGINT % 40 AS ft,
        ('0x' || left(md5(full_message || ':base'), 8))::BIGINT % 40 AS base,
        md5(full_message) AS digest,
        'question: ' || coalesce(extracted_question, 'None')
            || 'reference_answer: ' || coalesce(ckp_answer, 'None')
            || 'base_answer: base:' || digest || 'fine_tuned_answer: ft:' || digest
            || 'context: ' || full_message AS u
    FROM {{prepare_records}}
),
judged AS (
    SELECT *,
        ('0x' || left(md5(u || ':judge'), 8))::BIGINT % 40 AS judge,
        CASE
            WHEN 0 IN (ft, base) THEN 'generation_failed'
            WHEN 1 IN (ft, base) THEN 'generation_empty'
            WHEN ft IN (2, 3) THEN 'answer_bad_json'
            WHEN ft = 4 THEN 'answer_bad_shape'
            WHEN base IN (2, 3) THEN 'answer_bad_json'
            WHEN base = 4 THEN 'answer_bad_shape'
            WHEN judge = 0 THEN 'judge_failed'
            WHEN judge = 1 THEN 'judge_empty'
            WHEN judge IN (2, 3) THEN 'verdict_bad_json'
            WHEN judge = 4 THEN 'verdict_bad_shape'
            ELSE 'ok'
        END AS status,
        ['reference_answer', 'base_answer', 'fine_tuned_answer'] AS candidates,
        CASE WHEN status = 'ok' THEN
            [('0x' || left(md5(u || ':' || c), 8))::BIGINT % 101 / 100 FOR c IN candidates]
        END AS scores
    FROM asked
)
SELECT record_id, dataset_id, prompt, status,
    if(status = 'ok', 'ft:' || digest, '') AS o4_ft_answer,
    if(status = 'ok', 'base:' || digest, '') AS o4_pv_answer,
    candidates[list_position(scores, list_max(scores))] AS best_answer,
    scores[1] AS reference_answer_score,
    scores[2] AS base_answer_score,
    scores[3] AS fine_tuned_answer_score,
    if(ft > 4 AND base > 4, 3, 2) AS n_calls
FROM judged
