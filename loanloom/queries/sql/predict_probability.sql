SELECT row_id AS sk_id_curr, margin, default_probability, risk_band, run_id AS model_run_id
FROM {{current_scores(book_inputs)}}
