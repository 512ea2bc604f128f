SELECT request_id, driver_rank, application_id, round(default_probability, 6) AS default_probability,
    risk_band, run_id AS model_run_id, feature_name, round(a.shap_value, 6) AS shap_value,
    if(a.shap_value > 0, 'INCREASES_RISK', 'DECREASES_RISK') AS direction
FROM score_requests JOIN {{scored_requests}} USING (request_id)
JOIN {{attributions(request_inputs)}} a USING (row_id)
WHERE driver_rank <= 10
