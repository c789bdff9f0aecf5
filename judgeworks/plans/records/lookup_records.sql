SELECT dataset_id, record_index, record_id, prompt, full_message
FROM {{index_records}} JOIN {{prepare_records}} USING (record_id, dataset_id)
WHERE record_index IN (0, 20)
