SELECT sk_id_curr, column_name,
    coalesce(num_value, median(num_value) FILTER (label IN (0, 1)) OVER (PARTITION BY column_name))
        AS num_value
FROM {{clean_cells(application_cells)}}
WHERE NOT is_text AND column_name NOT IN ('target', 'days_employed_anom')
