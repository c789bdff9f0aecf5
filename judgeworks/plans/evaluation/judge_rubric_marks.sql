WITH asked AS (
    SELECT verdict_id,
        unnest(['reference_answer', 'base_answer', 'fine_tuned_answer']) AS candidate,
        'question: ' || coalesce(extracted_question, 'None')
            || 'reference_answer: ' || coalesce(ckp_answer, 'None')
            || 'base_answer: ' || o4_pv_answer || 'fine_tuned_answer: ' || o4_ft_answer
            || 'context: ' || coalesce(full_message, 'None') AS u
    FROM saved_answers JOIN answer_scores USING (run_id, record_index)
    WHERE o4_ft_answer <> '' AND o4_pv_answer <> ''
),
drawn AS (
    SELECT verdict_id, candidate,
        ('0x' || left(md5(u || ':rubric'), 8))::BIGINT % 40 AS fault,
        CASE WHEN fault > 4 THEN [
            ('0x' || left(md5(u || ':' || candidate || '.' || field), 8))::BIGINT
            FOR field IN [
                'fidelity', 'accuracy', 'coverage', 'clarity',
                'major_error', 'key_points_missing', 'minor_omission'
            ]
        ] END AS draws
    FROM asked
),
marked AS (
    SELECT verdict_id, candidate,
        coalesce([
            'judge_failed', 'judge_empty',
            'verdict_bad_json', 'verdict_bad_json', 'verdict_bad_shape'
        ][fault + 1], 'ok') AS status,
        draws[1] % 26 / 100 AS fidelity,
        draws[2] % 26 / 100 AS accuracy,
        draws[3] % 26 / 100 AS coverage,
        draws[4] % 26 / 100 AS clarity,
        draws[5] % 10 = 0 AS major_error,
        draws[6] % 10 = 0 AS key_points_missing,
        draws[7] % 10 = 0 AS minor_omission,
        CASE WHEN fault > 4 THEN least(
            fidelity + accuracy + coverage + clarity,
            if(major_error, 0.2, 1), if(key_points_missing, 0.5, 1), if(minor_omission, 0.8, 1)
        ) END AS total
    FROM drawn
)
SELECT *, max(total) OVER (PARTITION BY verdict_id) - total <= 1e-9 AS is_best
FROM marked
