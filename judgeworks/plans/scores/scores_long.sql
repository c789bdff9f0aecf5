SELECT verdict_id, candidate, run_id, record_index, score
FROM {{candidate_scores}}
QUALIFY count(score) OVER (PARTITION BY run_id, candidate) > 0
