WITH saved AS (
    SELECT run_id FROM saved_answers
    UNION SELECT run_id FROM answer_scores
    UNION SELECT run_id FROM bad_responses
),
counts AS (
    SELECT run_id,
        (SELECT count(*) FROM saved_answers WHERE run_id = saved.run_id) AS n_records,
        (SELECT count(*) FROM answer_scores WHERE run_id = saved.run_id) AS n_successes,
        (SELECT count(*) FROM bad_responses WHERE run_id = saved.run_id) AS n_failed
    FROM saved
)
SELECT counts.*,
    100 * n_successes / nullif(n_records, 0) AS success_pct,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
    elapsed_seconds / nullif(n_records, 0) AS seconds_per_record
FROM counts LEFT JOIN eval_runs USING (run_id)
