-- The accepted records, each with a map from column name to its value as text.
SELECT table_name, file_id, line_no, map(list(column_name), list(typed)) AS cells
FROM {{typed_cells}} GROUP BY ALL
