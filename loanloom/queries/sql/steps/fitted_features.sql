-- The encoding that is learned from the train split.
SELECT row_number() OVER (ORDER BY list_position(['num', 'bin', 'cat'], kind), position, part) - 1
        AS feature_no,
    * EXCLUDE (position, part)
FROM (
    SELECT 'num__' || column_name AS feature_name, 'num' AS kind, column_name AS input_column,
        median(num_value) AS fill_value, []::VARCHAR[] AS levels, position, 0 AS part
    FROM {{train_cells}} WHERE NOT is_text GROUP BY ALL
    UNION ALL
    SELECT 'bin__' || column_name, 'bin', column_name, mode_code, list(text_value ORDER BY code),
        list_position(['code_gender', 'flag_own_car', 'flag_own_realty', 'emergencystate_mode'], column_name), 0
    FROM {{binary_codes(train_cells)}} GROUP BY column_name, mode_code
    UNION ALL
    SELECT feature_name, 'cat', column_name, bool_or(level = 'Unknown')::INT, list(level ORDER BY level),
        position, indicator_no
    FROM {{indicators(train_cells)}} GROUP BY feature_name, column_name, position, indicator_no)
