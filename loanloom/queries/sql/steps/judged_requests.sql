-- Each request once, with its outcome.
WITH failures AS (
    SELECT request_id, string_agg(column_name, ',' ORDER BY column_name) AS failed_fields
    FROM {{request_fields}} JOIN {{declared_request_fields}} USING (column_name)
    WHERE CASE rule
        WHEN 'text' THEN text_value IS NOT NULL
        WHEN 'number' THEN num_value IS NOT NULL
        WHEN 'score' THEN num_value BETWEEN 0 AND 1
        ELSE num_value = floor(num_value)
    END IS NOT TRUE
    GROUP BY request_id)
SELECT r.*, failed_fields, text_value AS application_id,
    CASE WHEN payload IS NULL THEN 'malformed' WHEN failed_fields IS NULL THEN 'valid' ELSE 'invalid'
    END AS outcome
FROM {{request_objects}} r
LEFT JOIN failures USING (request_id)
LEFT JOIN (SELECT * FROM {{request_fields}} WHERE column_name = 'application_id') USING (request_id)
