WITH declared_keys AS (
    SELECT table_name, column_name,
        if((table_name, column_name) IN (
            ('applications', 'sk_id_curr'), ('bureau', 'sk_id_bureau'),
            ('previous_applications', 'sk_id_prev')), 'primary', 'foreign') AS key_kind
    FROM {{declared_columns}} WHERE starts_with(column_name, 'sk_id_')),
all_rows AS (
    SELECT 'applications' AS table_name, COLUMNS('sk_id_') FROM applications
    UNION ALL BY NAME SELECT 'bureau' AS table_name, COLUMNS('sk_id_') FROM bureau
    UNION ALL BY NAME SELECT 'bureau_balance' AS table_name, COLUMNS('sk_id_') FROM bureau_balance
    UNION ALL BY NAME
    SELECT 'previous_applications' AS table_name, COLUMNS('sk_id_') FROM previous_applications
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, COLUMNS('sk_id_') FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, COLUMNS('sk_id_') FROM installments_payments
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, COLUMNS('sk_id_') FROM credit_card_balance),
judged AS (
    SELECT *, count(*) FILTER (key_kind = 'primary') OVER (PARTITION BY column_name, id) AS n_parents,
        id IS NOT NULL AND if(key_kind = 'primary', n_parents > 1, n_parents = 0) AS is_bad
    FROM all_rows UNPIVOT INCLUDE NULLS (id FOR column_name IN (sk_id_curr, sk_id_bureau, sk_id_prev))
    JOIN declared_keys USING (table_name, column_name))
SELECT table_name, column_name, key_kind, count(is_bad) AS n_rows, n_rows - count(id) AS n_null,
    count(DISTINCT id) FILTER (is_bad) AS n_bad_keys, count(*) FILTER (is_bad) AS n_bad_rows
FROM declared_keys LEFT JOIN judged USING (table_name, column_name, key_kind)
GROUP BY table_name, column_name, key_kind
