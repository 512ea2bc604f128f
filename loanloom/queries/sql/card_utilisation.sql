SELECT sk_id_prev, sk_id_curr, months_balance,
    if(isnan(used), NULL, used) AS utilisation
FROM (SELECT *, amt_balance / nullif(amt_credit_limit_actual + 1e-9, 0) AS used FROM credit_card_balance)
