WITH known AS (
    SELECT column_name, min(num_value) AS lowest, max(num_value) AS highest,
        list(DISTINCT text_value) AS levels
    FROM {{clean_cells(labelled_cells)}} GROUP BY column_name)
SELECT request_id, column_name AS field_name,
    CASE
        WHEN num_value < lowest THEN 'below'
        WHEN num_value > highest THEN 'above'
        WHEN NOT list_contains(coalesce(levels, []), text_value) THEN 'unseen'
    END AS finding,
    num_value AS number_value, text_value
FROM {{declared_request_values}} LEFT JOIN known USING (column_name)
WHERE finding IS NOT NULL
