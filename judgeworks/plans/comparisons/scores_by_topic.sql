WITH tagged AS (
    SELECT reference, base, fine_tuned,
        ft_deployment AS model,
        coalesce(nullif(lower(trim(topic, ' ')), ''), 'unknown') AS tag
    FROM {{finite_scores}}
    JOIN eval_runs USING (run_id)
    LEFT JOIN saved_answers USING (run_id, record_index)
)
SELECT
    CASE grouping(model, tag) WHEN 0 THEN 'topic' WHEN 1 THEN 'deployment' ELSE 'all' END AS grain,
    coalesce(model, '') AS ft_deployment,
    coalesce(tag, '') AS topic,
    count(*) AS n_verdicts,
    avg(reference) AS mean_reference,
    avg(base) AS mean_base,
    avg(fine_tuned) AS mean_fine_tuned,
    100 * count(*) FILTER (fine_tuned > base) / count(*) AS win_pct
FROM tagged
GROUP BY ROLLUP (model, tag)
HAVING count(*) > 0
