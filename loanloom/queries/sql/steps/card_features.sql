SELECT sk_id_curr,
    count(months_balance) AS cc_count,
    max(used) AS cc_utilisation_max,
    avg(used) AS cc_utilisation_mean,
    max(if(isnan(amt_balance), NULL, amt_balance)) AS cc_amt_balance_max,
    avg(if(isnan(amt_balance), NULL, amt_balance)) AS cc_amt_balance_mean,
    avg(if(isnan(amt_drawings_current), NULL, amt_drawings_current)) AS cc_amt_drawings_mean,
    max(sk_dpd) AS cc_sk_dpd_max,
    avg(sk_dpd) AS cc_sk_dpd_mean
FROM (
    SELECT *, amt_balance / nullif(amt_credit_limit_actual + 1e-9, 0) AS ratio,
        if(isnan(ratio), NULL, ratio) AS used
    FROM $rows)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
