SELECT sk_id_curr, c.column_name, indicator_no, feature_name,
    (SELECT count(DISTINCT indicator_no)::INT FROM {{indicators(labelled_cells)}}
        WHERE column_name = c.column_name) AS n_indicators
FROM {{application_cells}} c
LEFT JOIN {{indicators(labelled_cells)}} i
    ON i.column_name = c.column_name AND level = coalesce(text_value, 'Unknown')
WHERE is_text
    AND c.column_name NOT IN ('code_gender', 'flag_own_car', 'flag_own_realty', 'emergencystate_mode')
