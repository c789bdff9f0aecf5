SELECT run_id, line, error, ft_response, pv_response, evaluation_response FROM bad_responses
