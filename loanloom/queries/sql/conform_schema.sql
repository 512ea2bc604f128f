SELECT d.table_name, d.column_name, count(file_id) AS n_rows,
    count(file_id) - count(cell) AS n_missing, count(cell) - count(typed) AS n_unfit,
    count(*) FILTER (length(cell) > d.max_length) AS n_too_long
FROM {{declared_columns}} d LEFT JOIN {{typed_cells}} USING (table_name, column_name)
GROUP BY ALL
