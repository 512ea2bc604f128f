SELECT * FROM {{card_features(credit_card_balance)}}
