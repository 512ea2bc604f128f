WITH payments AS (
    SELECT * REPLACE (if(isnan(days_entry_payment), NULL, days_entry_payment) AS days_entry_payment)
    FROM installments_payments
    WHERE num_instalment_number IN (1, 2, 3) AND NOT isnan(days_instalment)),
instalments AS (
    SELECT sk_id_prev, greatest(max(coalesce(days_entry_payment, 0) - days_instalment), 0) AS delay,
        bool_and(days_entry_payment IS NOT NULL) AS is_paid
    FROM payments GROUP BY sk_id_prev, num_instalment_number)
SELECT sk_id_prev, sk_id_curr, count(delay)::INT AS n_instalments,
    (count(*) FILTER (delay >= 3))::INT AS n_late, max(delay) AS max_days_late,
    (CASE WHEN n_late > 0 THEN 1 WHEN n_instalments = 3 AND bool_and(is_paid) THEN 0 END)::SMALLINT AS target
FROM (SELECT DISTINCT sk_id_prev FROM installments_payments WHERE sk_id_prev IS NOT NULL)
LEFT JOIN instalments USING (sk_id_prev)
LEFT JOIN previous_applications USING (sk_id_prev)
GROUP BY sk_id_prev, sk_id_curr
