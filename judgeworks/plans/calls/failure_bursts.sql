WITH gaps AS (
    SELECT *,
        epoch_us(started_at)
            - lag(epoch_us(started_at)) OVER (PARTITION BY deployment ORDER BY started_at) AS gap
    FROM (SELECT DISTINCT * FROM model_calls WHERE NOT success)
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 60000000) OVER (PARTITION BY deployment ORDER BY started_at) AS burst
    FROM gaps
)
SELECT deployment,
    make_timestamp(epoch_us(min(started_at))) AS first_at,
    make_timestamp(epoch_us(max(started_at))) AS last_at,
    count(*) AS n_calls,
    count(DISTINCT run_id) AS n_runs,
    count(*) FILTER (contains(error, '429')) AS n_rate_limited
FROM numbered
GROUP BY deployment, burst
HAVING count(*) >= 3
