SELECT row_id AS request_id, feature_no, feature_name, feature_value, was_missing
FROM {{encoded(request_inputs)}} JOIN {{current_run}} USING (run_id)
WHERE kind != 'cat' OR feature_value = 1
