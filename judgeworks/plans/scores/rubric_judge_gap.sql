SELECT run_id, candidate,
    count(*) AS n,
    avg(score - total) AS mean_gap,
    avg(abs(score - total)) AS mean_abs_gap,
    count(*) FILTER (score > cap) AS n_over_cap
FROM {{rubric_scores}} JOIN {{candidate_scores}} USING (verdict_id, candidate)
WHERE total IS NOT NULL AND score BETWEEN 0 AND 1
GROUP BY run_id, candidate
