-- The delivered applications in long form.
SELECT row_id, sk_id_curr, column_name,
    if(column_type = 'VARCHAR', NULL, typed)::DOUBLE AS num_value,
    if(column_type = 'VARCHAR', typed, NULL) AS text_value
FROM {{typed_cells}} JOIN {{delivered_applications}} ON row_id = (file_id, line_no)
WHERE column_name != 'sk_id_curr'
