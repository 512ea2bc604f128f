SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY shap_value, driver_rank)::INT AS bar_no,
    replace(regexp_replace(feature_name, '^(num|cat|bin)__', ''), '_', ' ') AS driver_label,
    if(shap_value < 0, '-', '+') || printf('%.3f', round(abs(shap_value), 3)) AS value_text,
    round(100 * default_probability, 1) AS probability_percent, risk_band, run_id[:8] AS run_label
FROM {{scored_requests}} JOIN {{attributions(request_inputs)}} USING (row_id)
WHERE driver_rank <= 10
