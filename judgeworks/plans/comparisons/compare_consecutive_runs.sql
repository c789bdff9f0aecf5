WITH verdicts AS {{last_verdicts}},
successions AS (
    SELECT run_id, dataset_id,
        lag(run_id) OVER (PARTITION BY dataset_id ORDER BY started_at, run_id) AS previous_run_id
    FROM eval_runs
    WHERE run_id IN (SELECT run_id FROM verdicts)
),
changes AS (
    SELECT s.*, later.fine_tuned - earlier.fine_tuned AS change
    FROM successions AS s
    JOIN verdicts AS later ON later.run_id = s.run_id
    LEFT JOIN verdicts AS earlier
        ON earlier.run_id = s.previous_run_id AND earlier.record_index = later.record_index
    WHERE s.previous_run_id IS NOT NULL
)
SELECT run_id, previous_run_id, dataset_id,
    count(change) AS n_common,
    count(*) FILTER (change > 0) AS n_better,
    count(*) FILTER (change < 0) AS n_worse,
    count(*) FILTER (change = 0) AS n_same,
    avg(change) AS mean_change
FROM changes
GROUP BY run_id, previous_run_id, dataset_id
