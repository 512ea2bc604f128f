-- The last delivered report of each credit.
SELECT * EXCLUDE (file_id, line_no) FROM {{delivered_bureau}} WHERE sk_id_bureau IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY file_id DESC, line_no DESC) = 1
