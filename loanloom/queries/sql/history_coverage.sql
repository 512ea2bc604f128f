WITH history AS (
    SELECT 'bureau' AS history_table, sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_applications', sk_id_curr FROM previous_applications
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance),
names AS (
    SELECT unnest(['bureau', 'previous_applications', 'installments_payments', 'pos_cash_balance',
        'credit_card_balance']) AS history_table),
counted AS (
    SELECT n.history_table, a.sk_id_curr, if(target IN (0, 1), target, NULL) AS label,
        count(h.sk_id_curr) AS n_rows, n_rows > 0 AS has_history
    FROM applications a JOIN names n ON true
    LEFT JOIN history h ON h.sk_id_curr = a.sk_id_curr AND h.history_table = n.history_table
    GROUP BY 1, 2, 3)
SELECT history_table, has_history, count(sk_id_curr) AS n_applications,
    coalesce(sum(n_rows), 0)::BIGINT AS n_history_rows, coalesce(max(n_rows), 0) AS max_history_rows,
    count(label) AS n_labelled, avg(label) AS default_rate
FROM (SELECT history_table, unnest([true, false]) AS has_history FROM names)
LEFT JOIN counted USING (history_table, has_history)
GROUP BY ALL
