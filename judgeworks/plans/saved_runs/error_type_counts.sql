SELECT *,
    (sum(n) OVER (PARTITION BY run_id))::BIGINT AS n_total,
    (row_number() OVER (PARTITION BY run_id ORDER BY n DESC, error_type))::INT AS place
FROM (
    SELECT run_id, coalesce(left(error, 50), 'Unknown error') AS error_type, count(*) AS n
    FROM bad_responses
    GROUP BY ALL
)
