WITH delivered AS (
    SELECT * FROM {{delivered_application_cells}} WHERE sk_id_curr IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sk_id_curr))
SELECT sk_id_curr, column_name,
    CASE
        WHEN d.row_id IS NULL THEN h.num_value
        WHEN column_name = 'target' THEN coalesce(d.num_value, h.num_value)
        ELSE d.num_value
    END AS num_value,
    if(d.row_id IS NULL, h.text_value, d.text_value) AS text_value,
    CASE WHEN d.row_id IS NULL THEN 'kept' WHEN h.sk_id_curr IS NULL THEN 'inserted' ELSE 'updated'
    END AS merge_action
FROM {{application_cells}} h FULL JOIN delivered d USING (sk_id_curr, column_name)
