SELECT run_id, record_index, extracted_question,
    EXISTS (FROM bad_responses WHERE run_id = a.run_id AND line = a.record_index) AS has_dead_letter
FROM saved_answers AS a
WHERE coalesce(o4_pv_answer, '') = ''
