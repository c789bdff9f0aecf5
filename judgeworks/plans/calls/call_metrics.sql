SELECT run_id,
    count(*) AS n_calls,
    count(*) FILTER (NOT success) AS n_failed,
    count(DISTINCT record_id) AS n_records,
    n_failed / n_calls AS failed_ratio,
    (max(epoch_us(started_at) + 1000 * greatest(latency_ms::BIGINT, 0)) - min(epoch_us(started_at)))
        / 6e7 AS active_minutes,
    n_records / nullif(active_minutes, 0) AS records_per_minute
FROM (SELECT DISTINCT * FROM model_calls)
GROUP BY run_id
