-- The columns of the delivered applications from which domain features are derived.
SELECT (file_id, line_no) AS row_id,
    cells['sk_id_curr']::BIGINT AS sk_id_curr, cells['target']::SMALLINT AS target,
    cells['ext_source_1']::DOUBLE AS ext_source_1, cells['ext_source_2']::DOUBLE AS ext_source_2,
    cells['ext_source_3']::DOUBLE AS ext_source_3, cells['amt_credit']::DOUBLE AS amt_credit,
    cells['amt_income_total']::DOUBLE AS amt_income_total, cells['amt_annuity']::DOUBLE AS amt_annuity,
    cells['amt_goods_price']::DOUBLE AS amt_goods_price, cells['days_birth']::INT AS days_birth,
    cells['days_employed']::INT AS days_employed
FROM {{typed_records}} WHERE table_name = 'applications'
