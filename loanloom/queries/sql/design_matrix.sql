SELECT sk_id_curr, feature_no, split_name, feature_name,
    CASE
        WHEN num_value IS NULL AND text_value IS NULL THEN fill_value
        WHEN kind = 'num' THEN num_value
        WHEN kind = 'bin' THEN coalesce(list_position(levels, text_value), 0) - 1
        ELSE list_contains(levels, text_value)::INT
    END AS feature_value
FROM {{clean_cells(feature_cells)}}
JOIN {{stratified_split}} USING (sk_id_curr)
JOIN {{fitted_features}} ON input_column = column_name
WHERE kind != 'cat' OR feature_value = 1
