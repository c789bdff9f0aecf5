SELECT record_id, r.dataset_id, messages, reference_answer,
    nullif(r.topic, '') AS topic,
    nullif(extracted_question, '') AS extracted_question,
    nullif(full_message, '') AS full_message
FROM question_records AS r JOIN {{prepare_records}} USING (record_id)
