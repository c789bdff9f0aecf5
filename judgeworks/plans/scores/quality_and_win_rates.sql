SELECT run_id,
    count(*) AS n_verdicts,
    count(*) FILTER (reference >= 0.8) AS n_high_quality,
    count(*) FILTER (fine_tuned > base) AS n_wins,
    100 * n_high_quality / n_verdicts AS high_quality_pct,
    100 * n_wins / n_verdicts AS win_pct
FROM {{finite_scores}}
GROUP BY run_id
