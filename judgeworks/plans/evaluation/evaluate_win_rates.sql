SELECT dataset_id,
    count(*) FILTER (status = 'ok') AS n_verdicts,
    count(*) FILTER (reference_answer_score >= 0.8) AS n_high_quality,
    count(*) FILTER (fine_tuned_answer_score > base_answer_score) AS n_wins,
    100 * n_high_quality / nullif(n_verdicts, 0) AS high_quality_pct,
    100 * n_wins / nullif(n_verdicts, 0) AS win_pct
FROM {{rehearsed_outcomes}}
GROUP BY dataset_id
