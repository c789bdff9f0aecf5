WITH defects AS (
    SELECT dataset_id,
        coalesce(messages[1].content, '') AS c,
        instr(c, 'Answer from the finetuning:') AS a,
        instr(c, 'Relevant Information Chunks::') AS k,
        len(messages) IS DISTINCT FROM 1 AS not_one,
        NOT contains(c, 'Question:') AS no_input,
        NOT regexp_matches(c, '(?s)Question:\n.*\nAnswer') AS no_question,
        coalesce(reference_answer.answer, '') = '' AS no_reference
    FROM question_records
)
SELECT dataset_id,
    count(*) AS n_records,
    count(*) FILTER (not_one) AS n_not_one_message,
    count(*) FILTER (no_input) AS n_no_input,
    count(*) FILTER (no_question) AS n_no_question,
    count(*) FILTER (a = 0) AS n_no_prior,
    count(*) FILTER (k = 0) AS n_no_context,
    count(*) FILTER (k > 0 AND k < a) AS n_context_first,
    count(*) FILTER (no_reference) AS n_no_reference,
    count(*) FILTER (a > 0 AND k > a AND NOT (not_one OR no_input OR no_question OR no_reference))
        AS n_clean
FROM defects
GROUP BY dataset_id
