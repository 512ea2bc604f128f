SELECT * FROM {{installment_features(installments_payments)}}
