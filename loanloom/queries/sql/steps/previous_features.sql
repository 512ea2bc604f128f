SELECT sk_id_curr,
    count(sk_id_prev) AS prev_count,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
    avg(if(isnan(amt_credit), NULL, amt_credit)) AS prev_amt_credit_mean,
    max(if(isnan(amt_credit), NULL, amt_credit)) AS prev_amt_credit_max,
    max(days_decision) AS prev_days_decision_max,
    avg(days_decision) AS prev_days_decision_mean,
    avg(if(isnan(cnt_payment), NULL, cnt_payment)) AS prev_cnt_payment_mean,
    prev_approved_count / nullif(prev_count, 0) AS prev_approval_rate
FROM $rows WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
