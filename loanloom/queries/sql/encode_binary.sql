WITH coded AS (
    SELECT sk_id_curr, column_name, coalesce(if(text_value IS NULL, m.mode_code, code), -1) AS code
    FROM {{application_cells}}
    LEFT JOIN {{binary_codes(labelled_cells)}} USING (column_name, text_value)
    LEFT JOIN (SELECT DISTINCT column_name, mode_code FROM {{binary_codes(labelled_cells)}}) m
        USING (column_name))
SELECT * FROM coded PIVOT (
    first(code) FOR column_name IN ('code_gender', 'flag_own_car', 'flag_own_realty', 'emergencystate_mode'))
