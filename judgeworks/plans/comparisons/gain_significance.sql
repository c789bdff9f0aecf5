SELECT run_id,
    count(*) AS n_pairs,
    count(*) FILTER (fine_tuned > base) AS n_wins,
    count(*) FILTER (fine_tuned < base) AS n_losses,
    avg(fine_tuned - base) AS mean_gain,
    stddev_samp(fine_tuned - base) / sqrt(count(*)) AS std_error,
    mean_gain - 1.96 * std_error AS ci_low,
    mean_gain + 1.96 * std_error AS ci_high,
    (n_wins - n_losses) / sqrt(nullif(n_wins + n_losses, 0)) AS sign_z
FROM {{finite_scores}}
WHERE base BETWEEN 0 AND 1 AND fine_tuned BETWEEN 0 AND 1
GROUP BY run_id
