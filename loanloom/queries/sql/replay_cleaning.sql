SELECT sk_id_curr, column_name,
    if(column_name = 'days_employed', nullif(num_value, 365243), num_value) AS num_value, text_value
FROM {{union_applications}}
WHERE column_name NOT IN (SELECT column_name FROM {{drop_sparse_columns}} WHERE is_dropped)
UNION ALL
SELECT sk_id_curr, 'days_employed_anom', if(num_value = 365243, 1, 0), NULL
FROM {{union_applications}} WHERE column_name = 'days_employed'
