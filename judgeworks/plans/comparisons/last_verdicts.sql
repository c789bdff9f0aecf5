-- The last saved verdict of each known run and record.
SELECT *
FROM {{finite_scores}} JOIN eval_runs USING (run_id)
WHERE record_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, record_index ORDER BY verdict_id DESC) = 1
