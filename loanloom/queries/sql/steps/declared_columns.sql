-- Every column of the seven loan tables, with its type and, for text, its declared length.
SELECT table_name, column_name, column_type,
    CASE
        WHEN column_type != 'VARCHAR' THEN NULL
        WHEN column_name IN ('code_gender', 'flag_own_car', 'flag_own_realty') THEN 1
        WHEN column_name = 'flag_last_appl_per_contract' THEN 5
        WHEN column_name IN ('emergencystate_mode', 'status') THEN 10
        WHEN column_name IN ('weekday_appr_process_start', 'credit_currency') THEN 20
        WHEN column_name IN (
            'name_contract_type', 'name_contract_status', 'credit_active', 'code_reject_reason',
            'name_client_type', 'name_portfolio', 'name_product_type', 'name_yield_group') THEN 50
        ELSE 100
    END AS max_length
FROM (
    SELECT 'applications' AS table_name, * FROM (DESCRIBE applications)
    UNION ALL SELECT 'bureau', * FROM (DESCRIBE bureau)
    UNION ALL SELECT 'bureau_balance', * FROM (DESCRIBE bureau_balance)
    UNION ALL SELECT 'previous_applications', * FROM (DESCRIBE previous_applications)
    UNION ALL SELECT 'pos_cash_balance', * FROM (DESCRIBE pos_cash_balance)
    UNION ALL SELECT 'installments_payments', * FROM (DESCRIBE installments_payments)
    UNION ALL SELECT 'credit_card_balance', * FROM (DESCRIBE credit_card_balance))
