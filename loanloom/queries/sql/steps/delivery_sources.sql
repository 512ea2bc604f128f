-- The eight file names of a delivery and the tables that they feed.
SELECT * FROM (VALUES
    (1, 'application_train.csv', 'applications', 'replace'),
    (2, 'application_test.csv', 'applications', 'append'),
    (3, 'bureau.csv', 'bureau', 'replace'),
    (4, 'bureau_balance.csv', 'bureau_balance', 'replace'),
    (5, 'previous_application.csv', 'previous_applications', 'replace'),
    (6, 'POS_CASH_balance.csv', 'pos_cash_balance', 'replace'),
    (7, 'installments_payments.csv', 'installments_payments', 'replace'),
    (8, 'credit_card_balance.csv', 'credit_card_balance', 'replace')
) AS sources(step_no, file_name, table_name, load_mode)
