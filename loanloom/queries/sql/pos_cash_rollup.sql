SELECT * FROM {{pos_cash_features(pos_cash_balance)}}
