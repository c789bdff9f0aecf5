WITH ranked AS (
    SELECT pv_deployment AS judge, best_answer,
        list(candidate ORDER BY list_position(['reference_answer', 'base_answer'], candidate))
            FILTER (score = greatest(reference, base, fine_tuned)) AS top,
        count(score) AS n_scores
    FROM {{finite_scores}}
    JOIN {{candidate_scores}} USING (verdict_id, run_id)
    JOIN eval_runs USING (run_id)
    GROUP BY verdict_id, judge, best_answer
)
SELECT judge, top[1] AS first_shown, top[2] AS second_shown,
    count(*) AS n_ties,
    100 * count(*) FILTER (best_answer = top[1]) / n_ties AS first_pct,
    (first_pct / 100 - 0.5) / sqrt(0.25 / n_ties) AS z
FROM ranked
WHERE n_scores = 3 AND len(top) = 2 AND list_contains(top, best_answer)
GROUP BY judge, top
