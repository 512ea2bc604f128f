-- Every run's features for each row of some model inputs.
SELECT r.row_id, run_id, feature_no, feature_name, kind,
    if(kind = 'num', num_value IS NULL, text_value IS NULL) AS was_missing,
    CASE
        WHEN was_missing THEN fill_value
        WHEN kind = 'num' THEN num_value
        WHEN kind = 'bin' THEN coalesce(list_position(levels, text_value), 0) - 1
        ELSE list_contains(levels, text_value)::INT
    END AS feature_value
FROM (SELECT DISTINCT row_id FROM $rows) r JOIN model_features ON true
LEFT JOIN $rows c ON c.row_id = r.row_id AND column_name = input_column
