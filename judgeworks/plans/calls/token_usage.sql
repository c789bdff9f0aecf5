WITH calls AS (
    SELECT *,
        coalesce(prompt_tokens, 0)::BIGINT AS sent,
        coalesce(completion_tokens, 0)::BIGINT AS received,
        success AND (prompt_tokens IS NULL OR completion_tokens IS NULL) AS unmetered,
        row_number() OVER (
            PARTITION BY run_id, record_id, stage ORDER BY attempt DESC, call_id DESC
        ) > 1 AS superseded
    FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT run_id, stage,
    count(*) AS n_calls,
    sum(sent)::BIGINT AS prompt_tokens,
    sum(received)::BIGINT AS completion_tokens,
    sum(if(superseded, sent + received, 0))::BIGINT AS superseded_tokens,
    count(*) FILTER (received >= 32678) AS n_at_limit,
    count(*) FILTER (unmetered) AS n_unmetered
FROM calls
GROUP BY run_id, stage
