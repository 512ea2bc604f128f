-- Every declared cell of the accepted records. `typed` is its value as text, if it fits its type.
SELECT table_name, file_id, line_no, column_name, column_type, max_length, cell,
    CASE
        WHEN column_type = 'VARCHAR' THEN cell
        WHEN number IS NULL OR isinf(number) THEN NULL
        WHEN column_type = 'DOUBLE' THEN number::VARCHAR
        WHEN column_type LIKE 'DECIMAL%' THEN TRY_CAST(cell AS DECIMAL(15, 2))::VARCHAR
        WHEN number != floor(number) THEN NULL
        WHEN column_type = 'SMALLINT' THEN TRY_CAST(cell AS SMALLINT)::VARCHAR
        WHEN column_type = 'INTEGER' THEN TRY_CAST(cell AS INTEGER)::VARCHAR
        ELSE TRY_CAST(cell AS BIGINT)::VARCHAR
    END AS typed
FROM {{csv_records}}
JOIN {{delivery_sources}} USING (file_name)
JOIN {{declared_columns}} USING (table_name)
LEFT JOIN {{raw_cells}} USING (file_id, line_no, column_name)
WHERE NOT is_rejected
