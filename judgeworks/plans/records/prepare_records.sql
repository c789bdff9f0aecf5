WITH texts AS (
    SELECT *, coalesce(messages[1].content, '') AS c FROM question_records
),
marked AS (
    SELECT *,
        instr(c, 'Question:') AS q,
        instr(c, 'Answer from the finetuning:') AS a,
        instr(c, 'Relevant Information Chunks::') AS k,
        a + length('Answer from the finetuning:') AS prior_start,
        CASE WHEN k > 0 THEN k ELSE length(c) END AS prior_end,
        (
            SELECT string_agg(chr(code::INT), '') FROM range(9, 12289) AS codes(code)
            WHERE regexp_full_match(chr(code::INT), '[\pZ\t-\r\x1c-\x1f\x85]')
        ) AS white_space
    FROM texts
)
SELECT record_id, dataset_id, topic,
    CASE WHEN len(messages) = 1 AND regexp_matches(c, '(?s)Question:\n(.*?)\nAnswer')
        THEN trim(regexp_extract(c, '(?s)Question:\n(.*?)\nAnswer', 1), white_space)
    END AS extracted_question,
    if(q > 0, trim(left(c, q - 1), white_space), '') AS prompt,
    if(q > 0, trim(substr(c, q), white_space), '') AS full_message,
    if(k > 0, trim(substr(c, k + length('Relevant Information Chunks::')), white_space), '')
        AS poka_chunks,
    if(a > 0, trim(substr(c, prior_start, greatest(prior_end - prior_start, 0)), white_space), '')
        AS full_ft_answer,
    reference_answer.answer AS ckp_answer
FROM marked
