WITH observations AS (
    SELECT pv_deployment AS judge, candidate, score,
        length(CASE candidate
            WHEN 'reference_answer' THEN ckp_answer
            WHEN 'base_answer' THEN o4_pv_answer
            ELSE o4_ft_answer
        END) AS size
    FROM {{candidate_scores}}
    JOIN saved_answers USING (run_id, record_index)
    JOIN eval_runs USING (run_id)
)
SELECT judge, candidate,
    count(*) AS n,
    avg(size) AS mean_length,
    avg(score) AS mean_score,
    CASE WHEN count(DISTINCT size) > 1 AND count(DISTINCT score) > 1 THEN corr(score, size) END
        AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(score, size) END AS slope
FROM observations
WHERE size > 0 AND score BETWEEN 0 AND 1
GROUP BY judge, candidate
