WITH judged AS (
    SELECT run_id, record_index,
        'question: ' || coalesce(extracted_question, 'None')
            || 'reference_answer: ' || coalesce(ckp_answer, 'None')
            || 'generated_answer: ' || o4_ft_answer AS u,
        ('0x' || left(md5(u || ':pairwise_judge'), 8))::BIGINT % 40 AS fault,
        CASE WHEN fault > 4 THEN [
            ('0x' || left(md5(u || ':' || tag), 8))::BIGINT % 101 / 100
            FOR tag IN [
                'generated_answer_coverage', 'generated_answer_readability',
                'reference_answer_coverage', 'reference_answer_readability'
            ]
        ] END AS marks,
        (marks[1] + marks[2]) / 2 AS generated_stated,
        (marks[3] + marks[4]) / 2 AS reference_stated
    FROM saved_answers
    WHERE o4_ft_answer <> ''
)
SELECT run_id, record_index,
    coalesce(['failed', 'empty', 'bad_json', 'bad_json', 'bad_shape'][fault + 1], 'ok') AS status,
    0.7 * marks[1] + 0.3 * marks[2] AS generated_score,
    0.7 * marks[3] + 0.3 * marks[4] AS reference_score,
    CASE
        WHEN generated_stated >= reference_stated THEN 'generated_answer'
        WHEN generated_stated < reference_stated THEN 'reference_answer'
    END AS best_answer,
    CASE
        WHEN abs(generated_score - reference_score) <= 1e-9 THEN 'tie'
        WHEN generated_score > reference_score THEN 'generated_answer'
        WHEN generated_score < reference_score THEN 'reference_answer'
    END AS winner,
    greatest(abs(generated_stated - generated_score), abs(reference_stated - reference_score))
        > 0.005001 AS miscalculated,
    marks[1] AS generated_coverage,
    marks[2] AS generated_readability,
    CASE WHEN fault > 4 THEN 'Scored by the stand-in judge.' END AS generated_reasoning,
    marks[3] AS reference_coverage,
    marks[4] AS reference_readability,
    generated_reasoning AS reference_reasoning
FROM judged
