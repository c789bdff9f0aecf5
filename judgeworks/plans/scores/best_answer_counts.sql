WITH totals AS (
    SELECT run_id, count(*) AS n_all, count(best_answer) AS n_labelled
    FROM answer_scores
    GROUP BY run_id
)
SELECT run_id, best_answer,
    count(*) AS n,
    100 * count(*) / n_all AS pct_of_all,
    100 * count(*) / n_labelled AS pct_of_labelled,
    (row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, best_answer))::INT AS place
FROM answer_scores JOIN totals USING (run_id)
WHERE best_answer IS NOT NULL
GROUP BY run_id, best_answer, n_all, n_labelled
