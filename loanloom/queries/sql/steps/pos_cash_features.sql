SELECT sk_id_curr,
    count(months_balance) AS pos_count,
    min(months_balance) AS pos_months_balance_min,
    max(sk_dpd) AS pos_sk_dpd_max,
    avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max,
    count(*) FILTER (name_contract_status = 'Completed') AS pos_completed_count,
    count(*) FILTER (name_contract_status = 'Active') AS pos_active_count,
    pos_completed_count / nullif(pos_count, 0) AS pos_completed_ratio
FROM $rows WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
