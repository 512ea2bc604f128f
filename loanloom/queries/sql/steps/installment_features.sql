SELECT sk_id_curr,
    count(num_instalment_number) AS inst_count,
    max(late) AS inst_days_late_max,
    avg(late) AS inst_days_late_mean,
    coalesce(sum(late), 0) AS inst_days_late_sum,
    avg(diff) AS inst_payment_diff_mean,
    min(diff) AS inst_payment_diff_min,
    coalesce(sum(if(isnan(amt_payment), NULL, amt_payment)), 0) AS inst_amt_payment_sum,
    coalesce(sum(if(isnan(amt_instalment), NULL, amt_instalment)), 0) AS inst_amt_instalment_sum,
    inst_amt_payment_sum / nullif(inst_amt_instalment_sum + 1e-9, 0) AS inst_payment_ratio
FROM (
    SELECT *, amt_payment - amt_instalment AS gap, if(isnan(gap), NULL, gap) AS diff,
        days_entry_payment - days_instalment AS delay,
        CASE WHEN NOT isnan(delay) THEN greatest(delay, 0) END AS late
    FROM $rows)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
