-- A row per score and per score difference that is present.
SELECT * FROM (
    SELECT run_id,
        unnest([
            'reference_answer', 'base_answer', 'fine_tuned_answer',
            'reference_minus_fine_tuned', 'fine_tuned_minus_base', 'reference_minus_base'
        ]) AS series,
        unnest([
            reference, base, fine_tuned,
            reference - fine_tuned, fine_tuned - base, reference - base
        ]) AS v
    FROM {{finite_scores}}
)
WHERE v IS NOT NULL
