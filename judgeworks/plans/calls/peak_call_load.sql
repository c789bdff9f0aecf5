-- Both peaks are reached at the start of some call, so it is enough to count at those instants.
WITH calls AS (
    SELECT deployment, epoch_us(started_at) AS opens, opens + 1000 * latency_ms::BIGINT AS closes
    FROM (SELECT DISTINCT * FROM model_calls)
),
loads AS (
    SELECT deployment, opens,
        (
            SELECT count(*) FROM calls
            WHERE deployment = c.deployment AND opens <= c.opens AND closes > c.opens
        ) AS in_flight,
        count(*) OVER (
            PARTITION BY deployment ORDER BY opens RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS per_minute
    FROM calls AS c
)
SELECT deployment,
    max(in_flight) AS peak_in_flight,
    make_timestamp(first(opens ORDER BY in_flight DESC, opens) FILTER (in_flight > 0)) AS peak_at,
    max(per_minute) AS peak_per_minute
FROM loads
GROUP BY deployment
