SELECT run_id, record_id, record_index
FROM eval_runs JOIN {{index_records}} USING (dataset_id)
QUALIFY CASE
    WHEN max_records > 0 THEN record_index < max_records
    WHEN max_records < 0 THEN record_index < count(*) OVER (PARTITION BY run_id) + max_records
    ELSE true
END
