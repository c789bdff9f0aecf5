WITH keys AS (
    SELECT run_id, record_index FROM saved_answers
    UNION SELECT run_id, record_index FROM answer_scores
    UNION SELECT run_id, line FROM bad_responses
),
traces AS (
    SELECT *,
        EXISTS (FROM saved_answers WHERE run_id = k.run_id AND record_index = k.record_index)
            AS saved,
        EXISTS (FROM bad_responses WHERE run_id = k.run_id AND line = k.record_index) AS dead,
        (
            SELECT count(*) FROM answer_scores
            WHERE run_id = k.run_id AND record_index IS NOT DISTINCT FROM k.record_index
        ) AS n_verdicts
    FROM keys AS k
)
SELECT run_id,
    count(record_index) AS n_records,
    count(record_index) FILTER (n_verdicts > 0 AND NOT dead) AS n_scored,
    count(record_index) FILTER (n_verdicts = 0 AND dead) AS n_dead,
    count(record_index) FILTER (n_verdicts > 0 AND dead) AS n_both,
    count(record_index) FILTER (n_verdicts = 0 AND NOT dead) AS n_silent,
    count(record_index) FILTER (NOT saved) AS n_without_answer_row,
    count(record_index) FILTER (n_verdicts > 1) AS n_judged_twice,
    coalesce(max(n_verdicts) FILTER (record_index IS NULL), 0) AS n_keyless_verdicts
FROM traces
GROUP BY run_id
