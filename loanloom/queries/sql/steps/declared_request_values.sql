-- Every declared field of each valid request, null where it is missing.
SELECT request_id, sent_at, column_name, rule,
    CASE WHEN column_name = 'days_employed' THEN nullif(num_value, 365243) WHEN rule != 'text' THEN num_value
    END AS num_value,
    if(rule = 'text', text_value, NULL) AS text_value
FROM {{valid_requests}} JOIN {{declared_request_fields}} ON column_name != 'application_id'
LEFT JOIN {{request_fields}} USING (request_id, column_name)
