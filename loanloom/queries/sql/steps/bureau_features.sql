SELECT sk_id_curr,
    count(sk_id_bureau) AS bureau_count,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
    count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
    max(days_credit) AS bureau_days_credit_max,
    avg(days_credit) AS bureau_days_credit_mean,
    max(if(isnan(days_credit_enddate), NULL, days_credit_enddate)) AS bureau_days_enddate_max,
    max(credit_day_overdue) AS bureau_days_overdue_max,
    coalesce(sum(if(isnan(amt_credit_sum), NULL, amt_credit_sum)), 0) AS bureau_amt_credit_sum,
    avg(if(isnan(amt_credit_sum), NULL, amt_credit_sum)) AS bureau_amt_credit_mean,
    coalesce(sum(if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt)), 0) AS bureau_amt_debt_sum,
    max(if(isnan(amt_credit_sum_overdue), NULL, amt_credit_sum_overdue)) AS bureau_amt_overdue_max,
    bureau_active_count / nullif(bureau_count, 0) AS bureau_active_ratio
FROM $rows WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
