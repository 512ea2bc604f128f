-- The model inputs of each valid request.
SELECT * FROM {{derived_inputs(request_amounts)}}
UNION ALL
SELECT request_id, column_name, num_value, text_value
FROM {{request_fields}} SEMI JOIN {{valid_requests}} USING (request_id)
ANTI JOIN {{derived_inputs(request_amounts)}} USING (column_name)
