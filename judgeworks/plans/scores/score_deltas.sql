SELECT verdict_id, run_id, record_index,
    reference - fine_tuned AS reference_minus_fine_tuned,
    fine_tuned - base AS fine_tuned_minus_base,
    reference - base AS reference_minus_base
FROM {{finite_scores}}
