-- The model inputs that are computed from other values of the same row.
SELECT row_id, column_name, num_value, NULL::VARCHAR AS text_value
FROM (
    SELECT row_id, COLUMNS('ext_source_[a-z].*|.*_ratio|credit_term'),
        if(days_employed = 365243, 1, 0) AS days_employed_anom,
        nullif(days_employed, 365243) AS days_employed
    FROM {{with_domain_features($rows)}})
UNPIVOT INCLUDE NULLS (num_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
