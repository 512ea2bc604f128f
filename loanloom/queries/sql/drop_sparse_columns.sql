SELECT column_name,
    count(*) FILTER (label IN (0, 1) AND num_value IS NULL AND text_value IS NULL) AS n_missing,
    n_missing / nullif(count(*) FILTER (label IN (0, 1)), 0) AS missing_share,
    coalesce(missing_share > 0.6, false) AS is_dropped
FROM {{clean_cells(application_cells)}}
WHERE column_name NOT IN ('target', 'days_employed_anom') GROUP BY column_name
