SELECT run_id, pair, count(difference) AS n, avg(difference) AS mean_diff
FROM (
    SELECT run_id,
        unnest(['reference_minus_base', 'reference_minus_fine_tuned', 'base_minus_fine_tuned'])
            AS pair,
        unnest([reference - base, reference - fine_tuned, base - fine_tuned]) AS difference
    FROM {{finite_scores}}
)
GROUP BY run_id, pair
