SELECT row_id.scenario AS part, s.margin, s.default_probability, label,
    abs(s.default_probability - a.default_probability) AS change, s.risk_band != a.risk_band AS moved
FROM {{current_scores(withheld_inputs)}} s JOIN {{scored_applications}} a ON sk_id_curr = row_id.id
