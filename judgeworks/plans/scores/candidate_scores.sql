-- A row per verdict and candidate.
SELECT verdict_id, run_id, record_index,
    unnest(['reference_answer', 'base_answer', 'fine_tuned_answer']) AS candidate,
    unnest([reference, base, fine_tuned]) AS score
FROM {{finite_scores}}
