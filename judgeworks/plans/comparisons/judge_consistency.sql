WITH used AS (SELECT * FROM {{last_verdicts}} WHERE reference BETWEEN 0 AND 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, dataset_id,
    count(*) AS n_common,
    a.pv_deployment = b.pv_deployment AS same_judge,
    avg(b.reference - a.reference) AS mean_shift,
    avg(abs(b.reference - a.reference)) AS mean_abs_diff,
    100 * count(*) FILTER ((a.reference >= 0.8) = (b.reference >= 0.8)) / count(*) AS agree_pct
FROM used AS a JOIN used AS b USING (dataset_id, record_index)
WHERE a.run_id < b.run_id
GROUP BY ALL
