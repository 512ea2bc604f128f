-- Each request once, with its payload only if that is a JSON object.
SELECT DISTINCT * REPLACE (
    CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS payload)
FROM score_requests
