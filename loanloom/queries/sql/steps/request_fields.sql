-- The last occurrence of each top-level field of each request, unless it is null.
WITH last_occurrences AS (
    SELECT request_id, lower(f.key) AS column_name, f.type, f.value ->> '$' AS content
    FROM {{request_objects}}, json_each(payload) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY request_id, lower(f.key)))
SELECT request_id, column_name,
    CASE
        WHEN type = 'BOOLEAN' THEN (content = 'true')::INT
        WHEN regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN content::DOUBLE
    END AS num_value,
    if(type = 'VARCHAR', content, NULL) AS text_value
FROM last_occurrences WHERE type != 'NULL'
