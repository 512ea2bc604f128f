-- The model inputs of all applications.
SELECT sk_id_curr AS row_id, column_name, num_value, text_value FROM {{clean_cells(feature_cells)}}
