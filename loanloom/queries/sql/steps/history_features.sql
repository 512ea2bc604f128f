-- The 46 history features of everyone who has any history.
SELECT * FROM {{bureau_rollup}}
FULL JOIN {{previous_rollup}} USING (sk_id_curr)
FULL JOIN {{installment_rollup}} USING (sk_id_curr)
FULL JOIN {{pos_cash_rollup}} USING (sk_id_curr)
FULL JOIN {{card_rollup}} USING (sk_id_curr)
