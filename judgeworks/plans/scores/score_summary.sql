SELECT run_id, candidate,
    count(*) AS n,
    avg(score) AS mean,
    stddev_samp(score) AS std,
    min(score) AS minimum,
    quantile_cont(score, 0.25) AS q25,
    quantile_cont(score, 0.5) AS median,
    quantile_cont(score, 0.75) AS q75,
    max(score) AS maximum
FROM {{candidate_scores}}
WHERE score IS NOT NULL
GROUP BY run_id, candidate
