-- Any rows that have the nine input columns, with the domain features added.
SELECT * EXCLUDE (e1, e2, e3),
    e2 * e3 AS ext_source_prod23,
    e1 * e2 * e3 AS ext_source_prod123,
    (e1 + e2 + e3) / 3 AS ext_source_mean,
    list_stddev_samp([e1, e2, e3]) AS ext_source_std,
    amt_credit::DOUBLE / nullif(amt_income_total::DOUBLE + 1, 0) AS credit_income_ratio,
    amt_annuity::DOUBLE / nullif(amt_income_total::DOUBLE + 1, 0) AS annuity_income_ratio,
    amt_annuity::DOUBLE / nullif(amt_credit::DOUBLE + 1, 0) AS credit_term,
    amt_goods_price::DOUBLE / nullif(amt_credit::DOUBLE + 1, 0) AS goods_credit_ratio,
    days_employed::DOUBLE / nullif(days_birth::DOUBLE + 1, 0) AS employed_to_age_ratio
FROM (
    SELECT *, if(isnan(ext_source_1), NULL, ext_source_1) AS e1,
        if(isnan(ext_source_2), NULL, ext_source_2) AS e2,
        if(isnan(ext_source_3), NULL, ext_source_3) AS e3
    FROM $rows)
