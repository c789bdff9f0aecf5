SELECT *, (row_number() OVER (ORDER BY win_pct DESC, ft_deployment))::INT AS place
FROM (
    SELECT ft_deployment,
        count(DISTINCT run_id) AS n_runs,
        count(*) AS n_verdicts,
        avg(fine_tuned) AS mean_score,
        avg(fine_tuned - base) AS mean_gain,
        100 * count(*) FILTER (fine_tuned > base) / count(*) AS win_pct
    FROM {{finite_scores}} JOIN eval_runs USING (run_id)
    GROUP BY ft_deployment
)
