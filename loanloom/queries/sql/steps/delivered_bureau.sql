-- The delivered bureau reports with their declared types.
SELECT file_id, line_no,
    cells['sk_id_bureau']::BIGINT AS sk_id_bureau,
    cells['sk_id_curr']::BIGINT AS sk_id_curr,
    cells['credit_active'] AS credit_active,
    cells['credit_currency'] AS credit_currency,
    cells['days_credit']::INT AS days_credit,
    cells['credit_day_overdue']::INT AS credit_day_overdue,
    cells['days_credit_enddate']::DOUBLE AS days_credit_enddate,
    cells['days_enddate_fact']::DOUBLE AS days_enddate_fact,
    cells['amt_credit_max_overdue']::DOUBLE AS amt_credit_max_overdue,
    cells['cnt_credit_prolong']::INT AS cnt_credit_prolong,
    cells['amt_credit_sum']::DOUBLE AS amt_credit_sum,
    cells['amt_credit_sum_debt']::DOUBLE AS amt_credit_sum_debt,
    cells['amt_credit_sum_limit']::DOUBLE AS amt_credit_sum_limit,
    cells['amt_credit_sum_overdue']::DOUBLE AS amt_credit_sum_overdue,
    cells['credit_type'] AS credit_type,
    cells['days_credit_update']::INT AS days_credit_update,
    cells['amt_annuity']::DOUBLE AS amt_annuity
FROM {{typed_records}} WHERE table_name = 'bureau'
