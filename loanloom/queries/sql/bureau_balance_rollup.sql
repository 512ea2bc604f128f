SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS bb_credit_count, count(months_balance) AS bb_count,
    min(months_balance) AS bb_months_balance_min, avg(level) AS bb_dpd_mean, max(level) AS bb_dpd_max
FROM (SELECT *, if(regexp_full_match(status, '[0-5]'), status, NULL)::INT AS level FROM bureau_balance)
JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
