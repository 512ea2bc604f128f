SELECT sk_id_prev, sk_id_curr, num_instalment_number,
    if(isnan(gap), NULL, gap) AS payment_diff,
    CASE WHEN NOT isnan(delay) THEN greatest(delay, 0) END AS days_late
FROM (
    SELECT *, amt_payment - amt_instalment AS gap, days_entry_payment - days_instalment AS delay
    FROM installments_payments)
