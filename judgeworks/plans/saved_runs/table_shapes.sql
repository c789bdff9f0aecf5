WITH filled AS (
    SELECT run_id, 'saved_answers' AS table_name, count(*) AS n_rows,
        count(COLUMNS(* EXCLUDE run_id)) AS "\0"
    FROM saved_answers GROUP BY run_id
    UNION ALL BY NAME
    SELECT run_id, 'answer_scores' AS table_name, count(*) AS n_rows,
        count(COLUMNS(* EXCLUDE run_id)) AS "\0"
    FROM answer_scores GROUP BY run_id
    UNION ALL BY NAME
    SELECT run_id, 'bad_responses' AS table_name, count(*) AS n_rows,
        count(COLUMNS(* EXCLUDE run_id)) AS "\0"
    FROM bad_responses GROUP BY run_id
)
SELECT run_id, table_name, n_rows, (count(*) FILTER (n_values > 0))::INT AS n_columns
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (run_id, table_name, n_rows)) INTO NAME name VALUE n_values
)
GROUP BY run_id, table_name, n_rows
