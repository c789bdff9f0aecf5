WITH axes AS (
    SELECT run_id,
        if(count(reference) > 0, 'reference_answer', 'base_answer') AS x_candidate,
        if(count(reference) > 0 AND count(base) > 0, 'base_answer', 'fine_tuned_answer')
            AS y_candidate
    FROM {{finite_scores}}
    GROUP BY run_id
),
points AS (
    SELECT run_id, x_candidate, y_candidate,
        if(x_candidate = 'reference_answer', reference, base) AS x,
        if(y_candidate = 'base_answer', base, fine_tuned) AS y
    FROM {{finite_scores}} JOIN axes USING (run_id)
)
SELECT *, count(*) AS n, sign(y - x)::INT AS side
FROM points
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY run_id, x_candidate, y_candidate, x, y
