SELECT sk_id_curr, code_gender, a.default_probability, a.risk_band,
    f.default_probability AS flipped_probability, f.risk_band AS flipped_band,
    a.risk_band != f.risk_band AS band_changed
FROM {{scored_applications}} a JOIN {{current_scores(flipped_inputs)}} f ON row_id = sk_id_curr
WHERE code_gender IN ('F', 'M')
