-- The fields of each valid request from which domain features are derived.
SELECT * FROM (
    SELECT request_id AS row_id, column_name, num_value
    FROM {{valid_requests}} LEFT JOIN {{request_fields}} USING (request_id))
PIVOT (first(num_value) FOR column_name IN ('ext_source_1', 'ext_source_2', 'ext_source_3', 'amt_credit',
    'amt_income_total', 'amt_annuity', 'amt_goods_price', 'days_birth', 'days_employed'))
