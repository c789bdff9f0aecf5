WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, record_id, stage ORDER BY attempt, call_id) AS nth
    FROM (SELECT DISTINCT * FROM model_calls)
),
chains AS (
    SELECT stage,
        arg_min(deployment, nth) AS deployment,
        count(*) AS n_calls,
        min(nth) FILTER (success) AS calls_to_success,
        arg_min(epoch_us(started_at), nth) FILTER (success) - arg_min(epoch_us(started_at), nth)
            AS micros
    FROM numbered
    GROUP BY run_id, record_id, stage
    HAVING NOT arg_min(success, nth)
)
SELECT deployment, stage,
    count(*) AS n_chains,
    count(*) FILTER (n_calls > 1) AS n_retried,
    count(calls_to_success) AS n_recovered,
    avg(calls_to_success) AS mean_calls,
    avg(micros) / 1e6 AS mean_seconds
FROM chains
GROUP BY deployment, stage
