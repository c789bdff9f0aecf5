SELECT record_id, dataset_id,
    row_number() OVER (PARTITION BY dataset_id ORDER BY record_id) - 1 AS record_index
FROM question_records
