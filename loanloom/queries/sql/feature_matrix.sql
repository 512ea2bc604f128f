SELECT sk_id_curr, column_name, num_value, text_value FROM {{feature_cells}} WHERE label IN (0, 1)
